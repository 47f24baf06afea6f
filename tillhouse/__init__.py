"""Retail sales ingestion, warehouse maintenance and reporting on PySpark."""

__version__ = "0.1.0"
