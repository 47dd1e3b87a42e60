"""Path-based batch entry points for file-to-file jobs and ingesting deliveries into tables."""
