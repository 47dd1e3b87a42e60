"""Writers for text reports, Parquet directories and commit-based tables."""
