"""Spark jobs that build queryable property graphs from proteomics and metabolomics results."""

__version__ = "0.1.0"
