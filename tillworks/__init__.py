"""Retail lakehouse jobs for PySpark: ingestion, marts, live metrics and churn scoring."""

__version__ = "0.1.0"
