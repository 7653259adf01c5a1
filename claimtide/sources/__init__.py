"""Data sources: Parquet directories, JDBC databases and their declared schemas."""
