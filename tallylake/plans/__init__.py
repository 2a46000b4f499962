"""Batch jobs by domain. Each module defines its DataFrame transformations, then the jobs that apply them to tables."""
