"""Ingest, store, maintain and analyse news articles on Apache Spark."""

__version__ = "0.1.0"
