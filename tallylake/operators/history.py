"""Time travel for a keyed table, backed by a plain append-only change log.

A change record has the key, the new values (null for a delete) and `op`: 'insert', 'update' or 'delete'. A history
table adds the commit's `batch_id` and `loaded_at`. A key has at most one row per batch, so a window over one key is
bounded by the number of commits, regardless of the number of source events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.merge import join_old_and_new

METADATA_COLUMNS = ("op", "batch_id", "loaded_at")


def is_live() -> Column:
    """Return a predicate that is true for changes other than deletes."""
    return F.col("op") != "delete"


def batch_order_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by key and ordered by `batch_id`."""
    return Window.partitionBy(*keys).orderBy("batch_id")


def _classify_changes(joined: DataFrame) -> DataFrame:
    op = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.filter("NOT old <=> new").withColumn("op", op)


def compare_states(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that differ between two states, with `old` and `new` structs and the change type in `op`."""
    return _classify_changes(join_old_and_new(before, after, keys))


def record_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change records that transform `before` into `after`."""
    return compare_states(before, after, keys).select(*keys, "new.*", "op")


def record_upserts(
    state: DataFrame, upserts: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Compute the change records for a sequence of upserts to a state, in a single shuffle.

    `upserts` must have the state's columns and a non-null ordering column `seq_col` that is unique within each key.
    """
    values = F.struct(*(name for name in state.columns if name not in keys))
    combined = state.unionByName(upserts, allowMissingColumns=True)
    combined = combined.withColumn(
        "_previous", F.lag(values).over(Window.partitionBy(*keys).orderBy(seq_col))
    )
    diff = combined.filter(
        F.isnotnull(seq_col) & ~F.col("_previous").eqNullSafe(values)
    )
    return diff.select(
        *state.columns,
        F.when(F.isnull("_previous"), "insert").otherwise("update").alias("op"),
        seq_col,
    )


def apply_changes(
    state: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply change records to a state by removing all changed keys, then appending the inserts and updates."""
    unchanged = state.join(changes.select(*keys).distinct(), list(keys), "left_anti")
    return unchanged.select(*state.columns).union(
        changes.filter(is_live()).select(*state.columns)
    )


def current_state(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest values and `batch_id`. Deletes are filtered last so older versions do not reappear."""
    return (
        latest_per_key(history, keys, ["batch_id"])
        .filter(is_live())
        .drop("op", "loaded_at")
    )


def state_at_batch(
    history: DataFrame, keys: Sequence[str], batch_id: int | None
) -> DataFrame:
    """Return the state immediately after a batch, or an empty state if `batch_id` is None."""
    return current_state(history.filter(F.col("batch_id") <= F.lit(batch_id)), keys)


def state_at_time(
    history: DataFrame, keys: Sequence[str], as_of: datetime
) -> DataFrame:
    """Return the state visible to readers at `as_of`, based on load time rather than event time."""
    return current_state(history.filter(F.col("loaded_at") <= F.lit(as_of)), keys)


def compare_batches(
    history: DataFrame,
    keys: Sequence[str],
    from_batch: int | None,
    to_batch: int | None,
) -> DataFrame:
    """Diff the states at two batches, in either order, like `compare_states` but with one scan and one shuffle."""
    values = F.when(
        is_live(),
        F.struct(
            *(
                name
                for name in history.columns
                if name not in (*keys, *METADATA_COLUMNS)
            )
        ),
    )
    batch = F.col("batch_id")
    from_batch = F.lit(from_batch)
    to_batch = F.lit(to_batch)
    old_and_new = (
        history.filter((batch <= from_batch) | (batch <= to_batch))
        .groupBy(*keys)
        .agg(
            F.max_by(values, F.when(batch <= from_batch, batch)).alias("old"),
            F.max_by(values, F.when(batch <= to_batch, batch)).alias("new"),
        )
    )
    return _classify_changes(old_and_new)


def build_validity_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build SCD Type 2 rows: numbered versions with the period [valid_from, valid_to) in which each was current."""
    window = batch_order_window(keys)
    versions = history.withColumns(
        {
            "version_no": F.count_if(is_live()).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "valid_from": F.col("loaded_at"),
            "valid_to": F.lead("loaded_at").over(window),
        }
    )
    return (
        versions.filter(is_live())
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("op", "loaded_at")
    )


def count_changes(history: DataFrame) -> DataFrame:
    """Count the rows inserted, updated and deleted by each batch."""
    names = {
        "insert": "inserted_rows",
        "update": "updated_rows",
        "delete": "deleted_rows",
    }
    return history.groupBy("batch_id").agg(
        *(F.count_if(F.col("op") == op).alias(name) for op, name in names.items())
    )


def audit_history(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, per batch, the changes that are inconsistent with the previous change to the same key.

    Violations are inserts of existing keys, updates or deletes of missing keys, no-op updates, and changes loaded
    earlier than their predecessor. `passed` is true for batches with no violations.
    """
    values = F.struct(
        *(name for name in history.columns if name not in (*keys, *METADATA_COLUMNS))
    )
    window = batch_order_window(keys)
    with_previous = history.withColumns(
        {
            "_before": F.lag(F.when(is_live(), values)).over(window),
            "_loaded_before": F.lag("loaded_at").over(window),
        }
    )
    violations = {
        "inserts_of_present_keys": (F.col("op") == "insert") & F.isnotnull("_before"),
        "changes_to_absent_keys": (F.col("op") != "insert") & F.isnull("_before"),
        "empty_updates": (F.col("op") == "update") & (F.col("_before") == values),
        "loaded_out_of_order": F.col("loaded_at") < F.col("_loaded_before"),
    }
    counts = (
        F.count_if(predicate).alias(name) for name, predicate in violations.items()
    )
    per_batch = with_previous.groupBy("batch_id").agg(
        F.count("*").alias("changes"), *counts
    )
    return per_batch.withColumn("passed", F.greatest(*violations) == 0)


def collapse_history(
    history: DataFrame, keys: Sequence[str], batch_id: int, loaded_at: Column
) -> DataFrame:
    """Compact all batches through `batch_id` into one snapshot batch of inserts. Later states are unaffected."""
    snapshot = state_at_batch(history, keys, batch_id).withColumns(
        {
            "op": F.lit("insert"),
            "batch_id": F.lit(batch_id).cast("long"),
            "loaded_at": loaded_at,
        }
    )
    return history.filter(F.col("batch_id") > batch_id).unionByName(snapshot)
