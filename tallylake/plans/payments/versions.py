"""Read, compare, restore and expire earlier versions of the transaction state."""

from __future__ import annotations

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.times import format_epoch_millis
from tallylake.jobs import job
from tallylake.operators import history as histories
from tallylake.operators.audits import require_equal
from tallylake.operators.ordering import number_rows
from tallylake.plans.payments.model import KEY
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.tables.history import HistoryTable, TrackedTable


class TaggedBatches(NamedTuple):
    """Batch IDs of the first and last commits with a given tag and of the latest commit overall; None if absent."""

    first: int | None
    last: int | None
    newest_commit: int | None


def find_tagged_batches(commits: DataFrame, tag: str, value: str) -> TaggedBatches:
    """Find commits by a summary entry. Batch IDs are collected as literals for predicate pushdown in history scans."""
    tagged_id = F.when(
        F.try_element_at("summary", F.lit(tag)) == value, F.col("batch_id")
    )
    return TaggedBatches(
        *commits.agg(F.min(tagged_id), F.max(tagged_id), F.max("batch_id")).first()
    )


def describe_differences(differences: DataFrame) -> DataFrame:
    """Format a state diff as a report with the change type, changed fields, and before and after values."""
    changed_fields = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in schemas.STATE.names[1:]
    )
    report_fields = {
        "status": "status",
        "amount": "amount",
        "updated_at": "last_updated_at",
    }
    return differences.selectExpr(
        *KEY,
        "op AS change_type",
        f"if(op = 'update', concat_ws(',', {changed_fields}), NULL) AS changed_fields",
        *(f"old.{field} AS before_{name}" for name, field in report_fields.items()),
        *(f"new.{field} AS after_{name}" for name, field in report_fields.items()),
    )


def find_replay_drift(history: DataFrame, state: DataFrame) -> DataFrame:
    """Diff the published state against a replay of the history. A consistent history produces no rows."""
    replayed = histories.current_state(history, KEY).drop("batch_id")
    return describe_differences(histories.compare_states(state, replayed, KEY))


def count_transitions(history: DataFrame) -> DataFrame:
    """Count transitions between consecutive statuses, and how many changed the merchant or were backdated."""
    live_row = F.when(
        histories.is_live(), F.struct("status", "merchant_id", "last_updated_at")
    )
    with_previous = history.withColumn(
        "earlier", F.lag(live_row).over(histories.batch_order_window(KEY))
    )
    return (
        with_previous.filter(histories.is_live() & F.isnotnull("earlier"))
        .groupBy(
            F.col("earlier.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct(*KEY).alias("transactions"),
            F.expr(
                "count_if(NOT merchant_id <=> earlier.merchant_id) AS merchant_changes"
            ),
            F.expr("count_if(last_updated_at < earlier.last_updated_at) AS backdated"),
        )
    )


def create_tracked_state(spark: SparkSession, data_dir: str, root: str) -> TrackedTable:
    """Create a writable table under `root` from the input state and a copy of its history."""
    table = TrackedTable.create(spark, root, schemas.STATE, KEY)
    table.history.import_rows(read_input(spark, data_dir, "transaction_history"))
    return table.start_from(input_path(data_dir, "transaction_state"))


def create_history_table(spark: SparkSession, data_dir: str, root: str) -> HistoryTable:
    """Copy the input history to a table under `root` that jobs can append to or expire versions from."""
    table = HistoryTable.create(spark, f"{root}/history", schemas.STATE, KEY)
    return table.import_rows(read_input(spark, data_dir, "transaction_history"))


@job
def state_as_of_time(
    spark: SparkSession,
    data_dir: str,
    *,
    at: datetime = datetime(2025, 12, 25, 6, 49, 31, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the full published state as of a timestamp."""
    return histories.state_at_time(
        read_input(spark, data_dir, "transaction_history"), KEY, at
    )


@job
def state_as_of_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    tag: str = "source.day",
    value: str = "2025-12-15",
) -> DataFrame:
    """Reconstruct the state as of the last commit with a given summary entry. Return no rows if no commit matches."""
    batch_id = find_tagged_batches(
        read_input(spark, data_dir, "table_commits"), tag, value
    ).last
    return histories.state_at_batch(
        read_input(spark, data_dir, "transaction_history"), KEY, batch_id
    )


@job
def version_diff(
    spark: SparkSession, data_dir: str, *, reader: str = "warehouse"
) -> DataFrame:
    """List the transactions that differ between a reader's first and last pinned versions."""
    pinned_batches = find_tagged_batches(
        read_input(spark, data_dir, "table_commits"), "pinned.by", reader
    )
    history = read_input(spark, data_dir, "transaction_history")
    return describe_differences(
        histories.compare_batches(
            history, KEY, pinned_batches.first, pinned_batches.last
        )
    )


@job
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transaction status transitions across the full history."""
    return count_transitions(read_input(spark, data_dir, "transaction_history"))


@job
def history_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of each transaction with its validity period (SCD Type 2)."""
    periods = histories.build_validity_periods(
        read_input(spark, data_dir, "transaction_history"), KEY
    )
    return periods.select(
        *KEY,
        "batch_id",
        "version_no",
        "merchant_id",
        "status",
        "amount",
        "valid_from",
        "valid_to",
        "is_current",
    )


@job
def audit_history_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per batch that each recorded change is consistent with the previous one, so past states are reliable."""
    return histories.audit_history(
        read_input(spark, data_dir, "transaction_history"), KEY
    )


@job
def recovered_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the differences between the published state and a replay of the history recovered after a failure."""
    history, state = (
        read_input(spark, data_dir, name)
        for name in ("recovered_history", "transaction_state")
    )
    return find_replay_drift(history, state)


@job
def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the state table's commits in order, with formatted timestamps and changed row counts."""
    commits = number_rows(
        read_input(spark, data_dir, "table_commits"), ["batch_id"], "position"
    )
    counts = histories.count_changes(read_input(spark, data_dir, "transaction_history"))
    return commits.join(counts, "batch_id", "left").select(
        "batch_id",
        (F.col("position") - 1).alias("commit_no"),
        "parent_batch_id",
        format_epoch_millis("committed_ms").alias("committed_utc"),
        "operation",
        F.try_element_at("summary", F.lit("wap.id")).alias("stage_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in counts.columns[1:]),
    )


@job
def restore_state(
    spark: SparkSession,
    data_dir: str,
    *,
    reader: str = "warehouse",
    output: str | None = None,
) -> DataFrame:
    """Roll the state back to a reader's last pinned version, and return the batch that reverts all later changes."""
    pinned_batches = find_tagged_batches(
        read_input(spark, data_dir, "table_commits"), "pinned.by", reader
    )
    history = create_history_table(spark, data_dir, work_folder(spark, output))
    latest_batch = history.last_batch
    if pinned_batches.last is not None and latest_batch is not None:
        batch_id = max(latest_batch, pinned_batches.newest_commit) + 1
        history.restore(pinned_batches.last, batch_id)
        mismatch_count = history.changes_back_to(pinned_batches.last).count()
        require_equal(
            "transactions that differ from the restored version", mismatch_count, 0
        )
    return history.changes_after(latest_batch).drop("loaded_at")


@job
def expire_history(
    spark: SparkSession,
    data_dir: str,
    *,
    older_than: datetime = datetime(2025, 12, 20, tzinfo=UTC),
    retain_last: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Expire versions before `older_than` in a copy of the history, and return the retained rows."""
    history = create_history_table(spark, data_dir, work_folder(spark, output))
    history.expire(older_than, retain_last)
    return history.read()
