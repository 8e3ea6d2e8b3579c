"""A daily retail data warehouse on PySpark: ingestion, staging, history, marts and quality checks."""

__version__ = "0.1.0"
