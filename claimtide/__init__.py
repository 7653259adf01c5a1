"""PySpark incremental loads, nested documents and reports for a health-claims exchange."""
