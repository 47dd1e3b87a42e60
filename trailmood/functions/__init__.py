"""Column expressions for geospatial data, timestamps, tokenization and text fields."""
