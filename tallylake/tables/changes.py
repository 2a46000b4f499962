"""Copy-on-write row-level operations. Each is a single commit that rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame

from tallylake.operators.merge import delete_where, update_where
from tallylake.tables.maintenance import totals_by_partition
from tallylake.tables.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]


def _rewrite_matching(
    table: VersionedTable, predicate: Column, operation: str, transform: Transform
) -> VersionedTable:
    """Apply `transform` to the partitions that contain rows matching the predicate.

    Finding them reads only the predicate's columns, and Parquet statistics let the scan skip most of that data.
    """
    affected = list(totals_by_partition(table, predicate))
    return table.swap(
        operation,
        affected,
        [table.write(transform(table.read_folders(affected)))] if affected else [],
    )


def delete_rows(table: VersionedTable, predicate: Column) -> VersionedTable:
    """Delete the rows that match the predicate."""
    return _rewrite_matching(
        table, predicate, "delete", lambda df: delete_where(df, predicate)
    )


def update_rows(
    table: VersionedTable, predicate: Column, assignments: Mapping[str, Column]
) -> VersionedTable:
    """Apply the column assignments to the rows that match the predicate."""
    return _rewrite_matching(
        table, predicate, "update", lambda df: update_where(df, predicate, assignments)
    )


def rewrite_affected_partitions(
    table: VersionedTable,
    affected_df: DataFrame,
    operation: str,
    transform: Transform,
    **properties: Any,
) -> VersionedTable:
    """Apply `transform` to the partitions that the rows of `affected_df` map to. Other partitions are not read."""
    partitions = table.partitions_of(affected_df)
    return table.swap(
        operation,
        partitions,
        [table.write(transform(table.read_folders(partitions)))],
        **properties,
    )
