"""Readers and writers: input tables, JSON feeds, partitioned Parquet, and catalog tables and views."""
