"""Pipelines for the smaller tables: film permits, code changes and application logs."""
