"""Taxi trips: monthly file ingestion, schema evolution, table maintenance, and fare and tip analysis."""
