"""Helpers for joining a batch with a table bucketed by the join key. Only the batch is shuffled, regardless of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.tables.versioned import VersionedTable

# Above this many rows per bucket, a batch hits every bucket, so filtering on its keys would prune nothing.
_ROWS_PER_BUCKET = 4


def align_to_buckets(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Co-partition `df` with the table's buckets. For an unbucketed table, partitioning is left to the join."""
    return table.buckets.deal(df) if table.buckets else df


def read_candidate_rows(
    table: VersionedTable, batch_df: DataFrame, batch_row_count: int | None = None
) -> DataFrame:
    """Return a bucketed scan that includes at least every stored row whose key is in the batch.

    A small batch's keys are pushed down, so the scan opens only the matching buckets and skips most of their data.
    Pass `batch_row_count` if it is already known, to avoid reading a large batch just to check its size.
    """
    stored_df = table.read_buckets(table.head.folders)
    if not table.buckets or not table.head.folders:
        return stored_df
    bucket_key = table.buckets.key
    max_pushdown_keys = _ROWS_PER_BUCKET * table.buckets.number
    if batch_row_count is not None and batch_row_count > max_pushdown_keys:
        return stored_df
    key_values = [
        row[0] for row in batch_df.select(bucket_key).take(max_pushdown_keys + 1)
    ]
    return (
        stored_df
        if len(key_values) > max_pushdown_keys
        else stored_df.filter(F.col(bucket_key).isin(key_values))
    )
