"""Recovery from failed loads: backfill unmerged days and deduplicate repeated appends."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.times import utc_date
from tallylake.jobs import job
from tallylake.operators.audits import require_equal
from tallylake.operators.dedupe import earliest_per_key
from tallylake.operators.joins import filter_by_keys
from tallylake.operators.merge import classify_upsert
from tallylake.operators.schema import conform_to_schema
from tallylake.plans.payments import model
from tallylake.plans.payments.model import KEY
from tallylake.plans.payments.versions import create_tracked_state
from tallylake.sources.folders import checkpoint, work_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables.changes import rewrite_affected_partitions
from tallylake.tables.history import TrackedTable
from tallylake.tables.versioned import VersionedTable


def find_missed_events(
    log: DataFrame, commits: DataFrame, history: DataFrame
) -> DataFrame:
    """Return each transaction's latest event from the days (`dt`) that were logged but never committed to the state.

    An event is flagged as `superseded` if its transaction was changed or deleted on a later day.
    """
    merged_days = (
        commits.select(F.try_element_at("summary", F.lit("source.day")).alias("day"))
        .dropna()
        .distinct()
    )
    events = (
        conform_to_schema(log, schemas.EVENT)
        .withColumn("dt", utc_date("ingested_at"))
        .filter("dt IS NOT NULL")
    )
    missed = events.filter(
        ~F.col("dt").cast("string").isin([day for (day,) in merged_days.collect()])
    )
    changed = (
        filter_by_keys(history, missed, KEY)
        .groupBy(*KEY)
        .agg(utc_date(F.max("loaded_at")).alias("changed_on"))
    )
    latest_events = model.get_latest_deliveries(missed).join(changed, list(KEY), "left")
    return latest_events.withColumn(
        "superseded", F.expr("(changed_on > dt) IS TRUE")
    ).drop("changed_on")


def upsert_missed_events(
    table: TrackedTable, missed: DataFrame, loaded_at: datetime | None = None
) -> None:
    """Upsert the non-superseded events from `find_missed_events` as one batch containing only changed rows."""
    state = filter_by_keys(table.state.read().drop("batch_id"), missed, KEY)
    classified = classify_upsert(
        state, model.to_state_rows(missed.filter("NOT superseded")), KEY
    )
    op = F.when(F.col("outcome") == "inserted", "insert").otherwise("update")
    table.apply(
        classified.filter("outcome != 'unchanged'")
        .withColumn("op", op)
        .drop("outcome"),
        loaded_at,
    )


def remove_duplicate_events(log: VersionedTable) -> None:
    """Deduplicate events that were appended more than once, rewriting only the partitions that contain duplicates."""
    duplicates = checkpoint(
        log.read().groupBy("event_id", "ingested_at").count().filter("count > 1")
    )
    if not duplicates.isEmpty():
        deduplicate = partial(
            earliest_per_key, keys=["event_id"], order_by=["ingested_at"]
        )
        rewrite_affected_partitions(log, duplicates, "repair", deduplicate)


def _summarise_ingestion_days(log: VersionedTable) -> DataFrame:
    """Return the row, distinct event and duplicated event counts and the first file name for each ingestion day."""
    per_event = log.read().groupBy(utc_date("ingested_at").alias("day"), "event_id")
    return checkpoint(
        per_event.agg(
            F.count("*").alias("rows"), F.min("_metadata.file_name").alias("file")
        )
        .groupBy("day")
        .agg(
            *map(
                F.expr,
                (
                    "sum(rows) rows",
                    "count(*) events",
                    "count_if(rows > 1) repeated",
                    "min(file) file",
                ),
            )
        )
    )


@job
def recover_unmerged_days(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill days that were logged but never merged into the state, preserving later loads and manual edits.

    Returns each transaction with an event on those days, its recovery outcome, and its resulting state row.
    """
    inputs = (
        read_input(spark, data_dir, name)
        for name in ("event_log", "table_commits", "transaction_history")
    )
    missed = checkpoint(find_missed_events(*inputs))
    table = create_tracked_state(spark, data_dir, work_folder(spark, output))
    upsert_missed_events(table, missed)

    before = read_input(spark, data_dir, "transaction_state").select(
        *KEY, F.lit(True).alias("was_stored")
    )
    outcome = (
        F.when(F.col("superseded"), "superseded")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    after = table.state.read().select(
        *KEY, "merchant_id", "status", "amount", "last_updated_at"
    )
    return (
        missed.join(filter_by_keys(before, missed, KEY), list(KEY), "left")
        .select(
            *KEY, F.col("dt").alias("missed_day"), "event_id", outcome.alias("outcome")
        )
        .join(filter_by_keys(after, missed, KEY), list(KEY), "left")
    )


@job
def repair_doubled_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the event log partitioned by ingestion day, deduplicate it, and report the results per day."""
    root = f"{work_folder(spark, output)}/event_log"
    partition_by = [PartitionField("ingested_at", "day")]
    log = VersionedTable.create_as(
        read_input(spark, data_dir, "event_log"), root, partition_by
    )
    before = _summarise_ingestion_days(log).alias("before")
    remove_duplicate_events(log)
    days = before.join(
        _summarise_ingestion_days(log).alias("after"),
        F.expr("before.day <=> after.day"),
        "left",
    )
    invalid_days = days.filter(
        "NOT (after.events <=> before.events AND after.repeated <=> 0)"
    )
    require_equal(
        "days that have lost an event or still repeat one", invalid_days.count(), 0
    )
    return days.selectExpr(
        "before.day AS ingested_day",
        "before.rows AS rows_before",
        "after.rows AS rows_after",
        "before.repeated AS repeated_events",
        "before.file != after.file AS rewritten",
    )
