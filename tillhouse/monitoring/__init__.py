"""Monitoring and data quality checks for pipeline runs, loads and stored values."""
