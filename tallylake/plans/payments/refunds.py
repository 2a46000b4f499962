"""Manual refunds: validate requests, apply them to the state table, and report the resulting changes.

Manual refunds bypass the event log, so the state table's versions and history are their only audit trail.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions import is_true
from tallylake.functions.times import timestamp_or_now
from tallylake.jobs import job
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.history import compare_states
from tallylake.operators.joins import lookup_join, filter_by_keys
from tallylake.plans.payments import model
from tallylake.plans.payments.loader import STORED_STATE, open_state, state_table
from tallylake.plans.payments.model import KEY
from tallylake.plans.payments.versions import describe_differences
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.tables.history import TrackedTable
from tallylake.tables.keyed import read_candidate_rows
from tallylake.tables.merged import MergeOnReadTable
from tallylake.tables.versioned import VersionedTable

REFUND_RUN_TIME = datetime(2026, 1, 1, 6, tzinfo=UTC)


def build_refund_changes(
    state: DataFrame, requests: DataFrame, refunded_at: datetime | None
) -> DataFrame:
    """Build updates that mark the requested transactions as refunded, skipping rows already refunded at that time."""
    refund_ts = timestamp_or_now(refunded_at)
    requested = state.join(requests.select(*KEY).distinct(), list(KEY), "left_semi")
    pending = requested.filter(
        ~is_true(
            (F.col("status") == "REFUNDED") & (F.col("last_updated_at") == refund_ts)
        )
    )
    return pending.withColumns(
        {
            "status": F.lit("REFUNDED"),
            "last_updated_at": refund_ts,
            "op": F.lit("update"),
        }
    )


def apply_refunds_to_state(
    state: MergeOnReadTable, requests: DataFrame, refunded_at: datetime | None = None
) -> int:
    """Upsert refunds into the state table maintained by the daily load, and return the new version number.

    Only changed rows are written. Replaying already loaded days preserves them, but a later day's delivery
    overwrites them.
    """
    current = state.merge(
        filter_by_keys(read_candidate_rows(state.stored, requests), requests, KEY)
    )
    changes = build_refund_changes(current, requests, refunded_at).drop("op")
    state.upsert(
        changes.withColumn("correction_no", F.coalesce("correction_no", F.lit(0)) + 1)
    )
    return state.stored.head.number


def compare_versions(
    spark: SparkSession, root: str, before: int, after: int | None = None
) -> DataFrame:
    """Return the transactions that differ between two versions of the state table under `root`.

    `after` defaults to the latest version. Only keys in folders that belong to exactly one version are compared.
    """
    state = open_state(spark, root)
    table = state.stored
    versions = table.version(before), (
        table.head if after is None else table.version(after)
    )
    candidates = table.read_folders(set(versions[0].folders) ^ set(versions[1].folders))
    snapshots = (
        state.merge(filter_by_keys(table.read(version.number), candidates, KEY))
        for version in versions
    )
    return describe_differences(
        compare_states(*(df.select(*schemas.STATE.names) for df in snapshots), KEY)
    )


def triage_requests(requests: DataFrame, state: DataFrame) -> DataFrame:
    """Return each request with the ID, status and amount of its matching transaction, and a verdict.

    IDs without an exact match fall back to their trimmed, lowercase form. The first applicable verdict is used:
    'unknown', 'misspelled', 'repeated' (duplicates a request with a lower `request_id`), 'already_corrected',
    'not_a_sale' or 'refundable'. Transaction IDs are deduplicated before the lookup.
    """
    requested = (
        model.filter_with_transaction_id(requests)
        .groupBy(*KEY)
        .agg(F.min("request_id").alias("first_request"))
    )
    id_variants = F.array_distinct(
        F.array("transaction_id", F.lower(F.trim("transaction_id")))
    )
    transactions = state.selectExpr("transaction_id AS matched_id", "status", "amount")
    candidates = requested.withColumn("matched_id", F.explode(id_variants)).join(
        transactions, "matched_id"
    )
    matches = latest_per_key(
        candidates.withColumn("exact", F.expr("matched_id = transaction_id")),
        KEY,
        ["exact"],
    )

    verdict = (
        F.when(F.isnull("matched_id"), "unknown")
        .when(~F.col("exact"), "misspelled")
        .when(F.col("request_id") > F.col("first_request"), "repeated")
        .when(model.is_correction(), "already_corrected")
        .when(model.is_sale(), "refundable")
        .otherwise("not_a_sale")
    )
    enriched = lookup_join(requests, matches, KEY)
    return enriched.select(
        "request_id", *KEY, "matched_id", "status", "amount", verdict.alias("verdict")
    )


@job
def triage_refund_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify open refund requests as refundable or requiring manual review."""
    requests = read_input(spark, data_dir, "correction_requests")
    return triage_requests(requests, read_input(spark, data_dir, "transaction_state"))


@job
def apply_manual_refunds(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REFUND_RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Commit the requested refunds as a new state version, record them in the history, and return the new state."""
    table = TrackedTable.create(spark, work_folder(spark, output), schemas.STATE, KEY)
    table.start_from(input_path(data_dir, "transaction_state"))
    requests = read_input(spark, data_dir, "correction_requests")
    table.apply(build_refund_changes(table.state.read(), requests, run_time), run_time)
    return table.state.read().drop("batch_id")


@job
def refund_before_after(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = REFUND_RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Apply the requested refunds and return the diff between the table versions before and after."""
    root = work_folder(spark, output)
    table = VersionedTable.create_new(spark, f"{root}/state", STORED_STATE)
    before = table.attach(input_path(data_dir, "transaction_state")).head.number
    after = apply_refunds_to_state(
        state_table(table), read_input(spark, data_dir, "correction_requests"), run_time
    )
    return compare_versions(spark, root, before, after)
