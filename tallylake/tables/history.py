"""Change history storage, and a keyed table that is kept in sync with its history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.errors import ConflictError, VersionError
from tallylake.functions.times import timestamp_or_now
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.history import (
    apply_changes,
    collapse_history,
    compare_batches,
    state_at_batch,
)
from tallylake.operators.joins import filter_by_keys
from tallylake.schemas import LONG, STRING, TIMESTAMP, columns
from tallylake.session import run_concurrently
from tallylake.sources.parquet import PartitionField
from tallylake.tables.changes import rewrite_affected_partitions
from tallylake.tables.versioned import VersionedTable


@dataclass
class HistoryTable:
    """The change log of a keyed table. Appends are idempotent per batch id, so retries add no duplicates."""

    stored: VersionedTable
    keys: Sequence[str]

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> HistoryTable:
        """Create the history for a table with the given schema, or open it if it already exists."""
        history_schema = columns(schema, op=STRING, batch_id=LONG, loaded_at=TIMESTAMP)
        return cls(
            VersionedTable.create(
                spark,
                root,
                history_schema,
                last_batch=None,
                oldest_batch=None,
                sources={},
            ),
            keys,
        )

    @property
    def last_batch(self) -> int | None:
        return self.stored.head.properties["last_batch"]

    @property
    def next_batch(self) -> int:
        return 1 if self.last_batch is None else self.last_batch + 1

    @property
    def sources(self) -> Mapping[str, int]:
        """A mapping from each recorded source, such as a stage, to its batch id."""
        return self.stored.head.properties["sources"]

    def read(self) -> DataFrame:
        """Return the changes from all retained batches."""
        return self.stored.read()

    def changes_after(self, batch_id: int | None) -> DataFrame:
        """Return the changes after `batch_id`, pruning the folders of earlier batches."""
        if batch_id is None:
            return self.read()
        self._require_retained(batch_id)
        folders = [
            folder
            for folder in self.stored.head.folders
            if folder.label is None or int(folder.label) > batch_id
        ]
        return self.stored.read_folders(folders).filter(F.col("batch_id") > batch_id)

    def state_at(self, batch_id: int) -> DataFrame:
        """Return the table state just after `batch_id`, which must not have expired."""
        self._require_retained(batch_id)
        return state_at_batch(self.read(), self.keys, batch_id)

    def changes_back_to(self, batch_id: int) -> DataFrame:
        """Return the changes that roll the current state back to `batch_id`. Only keys changed since are shuffled."""
        affected_df = filter_by_keys(
            self.read(), self.changes_after(batch_id), self.keys
        )
        return compare_batches(
            affected_df, self.keys, self.last_batch, batch_id
        ).select(*self.keys, "new.*", "op")

    def import_rows(self, history_df: DataFrame) -> HistoryTable:
        """Import the batches newer than `last_batch` from another history in a single commit."""
        new_batches_df = self._unseen(history_df)
        folder, max_batch_id = run_concurrently(
            self.stored.spark,
            lambda: self.stored.write(new_batches_df),
            lambda: new_batches_df.agg(F.max("batch_id")).first()[0],
        )
        if max_batch_id is not None:
            self.stored.add(folder, last_batch=max_batch_id)
        return self

    def append(
        self,
        changes: DataFrame,
        batch_id: int,
        at: datetime | None = None,
        source: str | None = None,
    ) -> None:
        """Append one batch of changes. Raises `ConflictError` if `source` is recorded under another batch id."""
        sources = self._with_source(source, batch_id)
        if self.last_batch is None or batch_id > self.last_batch:
            folder = self.stored.write(
                changes.withColumns(
                    {"batch_id": F.lit(batch_id), "loaded_at": timestamp_or_now(at)}
                )
            )
            self.stored.add(
                folder._replace(label=str(batch_id)),
                last_batch=batch_id,
                sources=sources,
            )

    def append_batches(
        self, history_df: DataFrame, sources: Mapping[int, str] | None = None
    ) -> None:
        """Write multiple batches in one Spark job, then commit each one in order."""
        batch_folders = self.stored.write_parts(self._unseen(history_df), "batch_id")
        for batch_id in sorted(map(int, batch_folders)):
            updated_sources = self._with_source((sources or {}).get(batch_id), batch_id)
            self.stored.add(
                batch_folders[str(batch_id)],
                last_batch=batch_id,
                sources=updated_sources,
            )

    def restore(
        self,
        target_batch_id: int,
        batch_id: int | None = None,
        at: datetime | None = None,
    ) -> None:
        """Append a batch that reverts every change after `target_batch_id`. All earlier states remain readable."""
        self.append(
            self.changes_back_to(target_batch_id),
            self.next_batch if batch_id is None else batch_id,
            at,
        )

    def expire(self, older_than: datetime, retain_last: int = 1) -> list[str]:
        """Collapse batches loaded before `older_than` into the oldest retained one, keeping the last `retain_last`.

        Folders of later batches are not rewritten. Returns the result of `VersionedTable.expire`.
        """
        load_times_df = (
            self.read().groupBy("batch_id").agg(F.max("loaded_at").alias("at"))
        )
        first_unexpired_df = (
            load_times_df.filter(F.col("at") >= F.lit(older_than))
            .orderBy("batch_id")
            .limit(1)
        )
        latest_batches_df = load_times_df.orderBy(F.desc("batch_id")).limit(
            max(retain_last, 1)
        )
        retained_batches = (
            first_unexpired_df.union(latest_batches_df)
            .select("batch_id", F.unix_micros("at"))
            .collect()
        )
        if not retained_batches:
            return []
        oldest_batch, loaded_at_micros = min(retained_batches)
        newer_folders = [
            folder
            for folder in self.stored.head.folders
            if folder.label is not None and int(folder.label) > oldest_batch
        ]
        older_df = self.stored.read_folders(
            folder for folder in self.stored.head.folders if folder not in newer_folders
        )
        base_folder = self.stored.write(
            collapse_history(
                older_df,
                self.keys,
                oldest_batch,
                F.timestamp_micros(F.lit(loaded_at_micros)),
            )
        )
        return self.stored.commit(
            "collapse",
            {"oldest_batch": oldest_batch},
            folders=(base_folder, *newer_folders),
        ).expire()

    def _unseen(self, history_df: DataFrame) -> DataFrame:
        return (
            history_df
            if self.last_batch is None
            else history_df.filter(F.col("batch_id") > self.last_batch)
        )

    def _with_source(self, source: str | None, batch_id: int) -> Mapping[str, int]:
        if self.sources.get(source, batch_id) != batch_id:
            raise ConflictError(
                f"{source} has already been published as batch {self.sources[source]}"
            )
        return self.sources if source is None else {**self.sources, source: batch_id}

    def _require_retained(self, batch_id: int) -> None:
        oldest_batch = self.stored.head.properties["oldest_batch"]
        if oldest_batch is not None and batch_id < oldest_batch:
            raise VersionError(
                f"batch {batch_id} has expired; the oldest that can be read is {oldest_batch}"
            )


@dataclass
class TrackedTable:
    """A keyed table that uses its change history as a write-ahead log.

    The state is only updated from the history, so a job that fails between the two writes loses no data.
    Each state row stores the `batch_id` that last wrote it, which is null for rows from the initial snapshot.
    """

    state: VersionedTable
    history: HistoryTable

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> TrackedTable:
        """Create the state and history tables under `root`, or open them if they already exist."""
        state = VersionedTable.create(
            spark, f"{root}/state", columns(schema, batch_id=LONG), last_batch=None
        )
        return cls(state, HistoryTable.create(spark, f"{root}/history", schema, keys))

    def start_from(self, path: str) -> TrackedTable:
        """If there is no state yet, register existing Parquet files in place as the state as of the last batch."""
        if not self.state.head.folders:
            self.state.attach(path, last_batch=self.history.last_batch)
        return self

    def catch_up(self) -> None:
        """Apply all pending batches to the state by rewriting the partitions that contain changed keys.

        The first change hash-partitions the state by key, with a partition count based on its size.
        """
        last_applied_batch = self.state.head.properties["last_batch"]
        keys = self.history.keys
        if last_applied_batch == self.history.last_batch:
            return
        pending_df = self.history.changes_after(last_applied_batch)
        if not self.state.head.layout:
            combined_df = self.state.read().unionByName(
                pending_df, allowMissingColumns=True
            )
            self.state.head = replace(
                self.state.head, layout=(PartitionField.by_key(combined_df, keys[0]),)
            )
        apply_pending = partial(
            apply_changes,
            changes=latest_per_key(pending_df, keys, ["batch_id"]),
            keys=keys,
        )
        rewrite_affected_partitions(
            self.state,
            pending_df,
            "overwrite",
            apply_pending,
            last_batch=self.history.last_batch,
        )

    def apply(
        self, changes: DataFrame, at: datetime | None = None, source: str | None = None
    ) -> int:
        """Record changes as the next batch, publish the updated state, and return the batch id."""
        batch_id = self.history.next_batch
        self.history.append(changes, batch_id, at, source)
        self.catch_up()
        return batch_id
