"""Recipes for row-level changes. Each returns either the resulting table or the change set."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.numbers import safe_ratio
from tallylake.jobs import job
from tallylake.operators import history, merge
from tallylake.operators.schema import conform_to_schema
from tallylake.plans.payments import model
from tallylake.plans.payments.merges import upsert_by_arrival
from tallylake.plans.payments.model import KEY
from tallylake.plans.payments.quality import get_last_logged_events
from tallylake.plans.payments.refunds import REFUND_RUN_TIME, build_refund_changes
from tallylake.plans.trips.evolution import FARE_RATIO_COLUMN, with_fare_ratio
from tallylake.plans.trips.loading import DROPOFF, PICKUP, read_trips
from tallylake.sources.folders import scratch_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables.changes import update_rows
from tallylake.tables.staging import StagingTable
from tallylake.tables.versioned import VersionedTable


def _state_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.to_state_rows(
        conform_to_schema(
            get_last_logged_events(read_input(spark, data_dir, "event_log")),
            schemas.EVENT,
        )
    )


@job
def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw deliveries into the log. As in SQL, existing IDs are skipped but duplicates of new IDs are inserted."""
    log = conform_to_schema(read_input(spark, data_dir, "event_log"), schemas.EVENT)
    return merge.merge_insert_only(
        log, read_input(spark, data_dir, "payment_events").drop("dt"), ["event_id"]
    )


@job
def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the state by upserting a full row for each transaction in the log."""
    state = read_input(spark, data_dir, "transaction_state")
    return merge.merge_upsert(
        state, _state_from_log(spark, data_dir), KEY, source_is_unique=True
    )


@job
def upsert_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that an upsert from the log would insert or update, excluding unchanged rows."""
    state = read_input(spark, data_dir, "transaction_state")
    return merge.classify_upsert(state, _state_from_log(spark, data_dir), KEY).filter(
        "outcome != 'unchanged'"
    )


@job
def update_where(
    spark: SparkSession, data_dir: str, *, run_time: datetime = REFUND_RUN_TIME
) -> DataFrame:
    """Normalise status whitespace and case in a state table, setting `last_updated_at` on the updated rows.

    The table is partitioned by status, so only the partitions with malformed statuses are rewritten.
    """
    normalised = F.upper(F.trim("status"))
    needs_update = ~model.has_known_status() & normalised.isin(*model.STATUSES)
    state = read_input(spark, data_dir, "transaction_state")
    table = VersionedTable.create_as(
        state, scratch_folder(spark), [PartitionField("status", "value")]
    )
    return update_rows(
        table, needs_update, {"status": normalised, "last_updated_at": F.lit(run_time)}
    ).read()


@job
def backfill_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a float column for the fare per mile and backfill it for every trip."""
    trips = read_trips(spark, data_dir).select(
        "vendorid", PICKUP, "fare_amount", "trip_distance"
    )
    evolved = conform_to_schema(
        trips, with_fare_ratio(trips.schema, after="trip_distance")
    )
    return merge.backfill_column(
        evolved, FARE_RATIO_COLUMN, safe_ratio("fare_amount", "trip_distance")
    )


@job
def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete voided trips and trips that end before they start. Rows where the predicate is null are kept."""
    trips = read_trips(spark, data_dir).select(
        "vendorid", PICKUP, DROPOFF, "total_amount"
    )
    return merge.delete_where(
        trips, (F.col("total_amount") < 0) | (F.col(DROPOFF) < F.col(PICKUP))
    )


@job
def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net state changes from loading all deliveries as a single history batch."""
    state = read_input(spark, data_dir, "transaction_state")
    return history.record_changes(
        state,
        upsert_by_arrival(state, read_input(spark, data_dir, "payment_events")),
        KEY,
    )


@job
def stage_changes(
    spark: SparkSession, data_dir: str, *, run_time: datetime = REFUND_RUN_TIME
) -> DataFrame:
    """Stage the requested refunds against the current batch for auditing, without publishing them."""
    state, requests = (
        read_input(spark, data_dir, name)
        for name in ("transaction_state", "correction_requests")
    )
    current_batch = (
        read_input(spark, data_dir, "transaction_history")
        .agg(F.max("batch_id"))
        .first()[0]
    )
    staging = StagingTable.create(spark, scratch_folder(spark), schemas.STATE)
    staging.stage(
        build_refund_changes(state, requests, run_time),
        "manual_refunds",
        current_batch or 0,
        run_time,
    )
    return staging.read("manual_refunds")
