"""Data quality checks for rows that the jobs drop, duplicate or misattribute."""
