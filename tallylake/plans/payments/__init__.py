"""Payments pipeline: from the daily feed to the event log, transaction state, change history and reports."""
