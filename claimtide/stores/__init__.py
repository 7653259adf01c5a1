"""Storage for results and job state: Parquet tables, watermarks, JSON files and a search index."""
