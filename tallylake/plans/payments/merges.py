"""Bulk merges of multiple days of deliveries into an existing event log and state table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.times import timestamp_or_now
from tallylake.jobs import job
from tallylake.operators.audits import require_unique
from tallylake.operators.history import record_upserts
from tallylake.operators.merge import merge_upsert
from tallylake.operators.schema import add_columns
from tallylake.plans.payments import model
from tallylake.session import run_concurrently
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.tables.history import HistoryTable
from tallylake.tables.versioned import VersionedTable


def upsert_by_arrival(state: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries in arrival order, as a day-by-day load would, and add an `outcome` column."""
    return merge_upsert(
        state,
        model.to_state_rows(model.get_latest_deliveries(deliveries)),
        model.KEY,
        source_is_unique=True,
    )


def upsert_by_event_time(state: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries, replacing a row only with a strictly newer event, and add an `outcome` column."""

    def is_newer(target: Column, source: Column) -> Column:
        target_time = target["last_updated_at"]
        source_time = source["last_updated_at"]
        return source_time.isNotNull() & (
            target_time.isNull() | (source_time > target_time)
        )

    candidates = model.to_state_rows(
        model.get_latest_deliveries(deliveries, model.EVENT_TIME_ORDER)
    )
    return merge_upsert(
        state, candidates, model.KEY, guard=is_newer, source_is_unique=True
    )


@job
def merge_new_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append new events to a copy of the event log in one commit, and flag them as `is_new` in the result."""
    log = VersionedTable.create_as(
        read_input(spark, data_dir, "event_log"),
        f"{work_folder(spark, output)}/event_log",
    )
    existing_events = log.evolve(
        add_columns(log.head.schema, schemas.BANK_FIELDS)
    ).read()

    log.append(
        model.find_unlogged_events(
            existing_events, read_input(spark, data_dir, "payment_events")
        ).drop("dt")
    )
    new_events = log.read_folders(log.head.folders[-1:])
    return existing_events.withColumn("is_new", F.lit(False)).union(
        new_events.withColumn("is_new", F.lit(True))
    )


@job
def latest_event_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily batch to the latest event per transaction, and count the superseded events."""
    deliveries = model.filter_with_transaction_id(
        read_input(spark, data_dir, "payment_events")
    )
    keys = [*model.KEY, "dt"]
    superseded = deliveries.groupBy(*keys).agg(
        (F.count_distinct("event_id") - 1).alias("superseded_events")
    )
    latest_rows = model.to_state_rows(
        model.get_latest_daily_deliveries(deliveries), "dt"
    )
    return latest_rows.join(superseded, keys).select(
        "dt", *schemas.STATE.names, "superseded_events"
    )


@job
def backfill_state(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert all daily batches into the state in one commit, with the same result as loading them sequentially."""
    root = work_folder(spark, output)
    deliveries = read_input(spark, data_dir, "payment_events")
    merged = upsert_by_arrival(
        read_input(spark, data_dir, "transaction_state"), deliveries
    )

    table = VersionedTable.create(spark, f"{root}/state", merged.schema.toNullable())
    uncommitted_folder, _ = run_concurrently(
        spark,
        lambda: table.write(merged),
        lambda: VersionedTable.create_as(
            deliveries.filter("transaction_id IS NULL"), f"{root}/unkeyed_deliveries"
        ),
    )
    require_unique(table.read_folders([uncommitted_folder]), model.KEY)
    return table.commit("backfill", folders=(uncommitted_folder,)).read()


@job
def upsert_state_event_time(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert deliveries into the state by event time, so that a late-arriving event never overwrites a newer one."""
    state = read_input(spark, data_dir, "transaction_state")
    deliveries = read_input(spark, data_dir, "payment_events")
    merged = upsert_by_event_time(state, deliveries)
    return VersionedTable.create_as(
        merged, f"{work_folder(spark, output)}/state"
    ).read()


@job
def record_state_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store every change that the daily merges make to the state, so that each day's state can be rebuilt.

    The batch ID is the number of days since the Unix epoch. A retried day has the same ID, so the history skips it.
    """
    upserts = model.to_state_rows(
        model.get_latest_daily_deliveries(
            read_input(spark, data_dir, "payment_events")
        ),
        "dt",
    )
    changes = record_upserts(
        read_input(spark, data_dir, "transaction_state"), upserts, model.KEY, "dt"
    )
    batches = changes.withColumns(
        {"batch_id": F.unix_date("dt"), "loaded_at": timestamp_or_now(run_time)}
    ).drop("dt")

    history = HistoryTable.create(
        spark, f"{work_folder(spark, output)}/history", schemas.STATE, model.KEY
    )
    history.append_batches(batches)
    batch_date = F.date_from_unix_date(F.col("batch_id").cast("int"))
    return history.read().select(*schemas.STATE.names, "op", batch_date.alias("dt"))
