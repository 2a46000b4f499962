"""A merge-on-read keyed table, where upsert cost scales with the batch size rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from tallylake.sizing import estimated_bytes
from tallylake.tables.versioned import VersionedTable

# Compaction skips the base (first) folder while it is at least this many times the size of all later folders combined.
_SIZE_IMBALANCE_RATIO = 8


@dataclass
class MergeOnReadTable:
    """A table that appends batches and uses `reduce` to merge them to one row per key on read or compaction.

    `reduce` must be independent of input order and partial aggregation, like taking the latest row or a sum.
    Keys are unique within each folder, so a table with one folder is plain Parquet that any engine can read.
    """

    stored: VersionedTable
    keys: Sequence[str]
    reduce: Callable[[DataFrame, Sequence[str]], DataFrame]
    max_folders: int = 16

    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce a DataFrame with the table's schema to one row per key."""
        return self.reduce(df, self.keys)

    def read(self, version_number: int | None = None) -> DataFrame:
        """Return one row per key at the head or an earlier version. A table bucketed by its key needs no shuffle."""
        version = (
            self.stored.head
            if version_number is None
            else self.stored.version(version_number)
        )
        if len(version.folders) <= 1:
            return self.stored.read(version_number)
        return self.merge(self.stored.read_buckets(version.folders))

    def upsert(self, df: DataFrame, **properties: Any) -> None:
        """Merge a batch into the table in one commit."""
        self.stored.append(self.merge(df), **properties)
        self.compact_if_due()

    def compact(self) -> None:
        """Rewrite the table as one folder so that reads do not need to merge."""
        if len(self.stored.head.folders) > 1:
            self.stored.overwrite(self.read(), "compact")

    def compact_if_due(self) -> None:
        """Compact once `max_folders` is exceeded. Only the deltas are rewritten if they are much smaller than the base."""
        stored = self.stored
        folders = self.stored.head.folders
        if len(folders) > self.max_folders:
            base_bytes, delta_bytes = (
                estimated_bytes(stored.read_folders(group))
                for group in (folders[:1], folders[1:])
            )
            unchanged_folders = (
                folders[:1] if base_bytes >= _SIZE_IMBALANCE_RATIO * delta_bytes else ()
            )
            merged_df = self.merge(
                stored.read_buckets(folders[len(unchanged_folders) :])
            )
            stored.commit(
                "compact", folders=(*unchanged_folders, stored.write(merged_df))
            )
