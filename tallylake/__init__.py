"""Loads, merges, audits and settlement reports for changing data, built on vanilla Apache Spark and Parquet."""

__version__ = "0.1.0"
