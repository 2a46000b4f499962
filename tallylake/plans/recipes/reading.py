"""Recipes for reading and writing files and tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.errors import TallylakeError
from tallylake.jobs import job
from tallylake.plans.payments.feed import JsonFeed, select_accepted
from tallylake.plans.records import logs
from tallylake.plans.records.permits import round_trip_json
from tallylake.plans.trips.loading import PICKUP, REPORT_COLUMN_SOURCES, read_trips
from tallylake.sources import parquet
from tallylake.sources.catalog import NamedTable, create_namespace
from tallylake.sources.folders import scratch_folder, work_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables.versioned import VersionedTable


def scratch_table_name(spark: SparkSession, table_name: str) -> str:
    """Create a scratch namespace and return a qualified table name. Its files last for the application's lifetime."""
    return f"{create_namespace(spark, scratch_folder(spark))}.{table_name}"


@job
def read_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every daily JSON folder of the payment feed, and return the accepted records as typed events."""
    feed = JsonFeed.from_lines(read_input(spark, data_dir, "payment_lines"))
    return select_accepted(feed.read(feed.days))


@job
def read_multiline_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the permits through multiline JSON, preserving all values."""
    return round_trip_json(read_input(spark, data_dir, "film_permits"))


@job
def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly trip files, and return the row count and actual pickup time range per source month."""
    by_month = read_trips(spark, data_dir).groupBy("source_month")
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


@job
def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan a catalog table of logs for warnings and errors, with predicate pushdown and column pruning."""
    schema = schemas.INPUT_TABLES["app_logs"]
    path = input_path(data_dir, "app_logs")
    logs = NamedTable.register(
        spark, scratch_table_name(spark, "logs"), schema, path
    ).read()
    return logs.filter(F.col("level").isin("warning", "error")).select(
        "level", "event_time", "message"
    )


@job
def create_table_as(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a catalog table from the refund requests (CTAS), and read it back."""
    requests = read_input(spark, data_dir, "correction_requests")
    return NamedTable.create_as(requests, scratch_table_name(spark, "requests")).read()


@job
def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the event log by name to a table with a different column order and two extra columns. Keeps duplicates."""
    schema = schemas.columns(schemas.BANK_FIELDS, schemas.BASE_EVENT)
    table = NamedTable.create(spark, scratch_table_name(spark, "events"), schema)
    table.append(read_input(spark, data_dir, "event_log"))
    return table.read()


@job
def insert_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert five trip columns by position into a table with different column names."""
    schema = schemas.columns(
        **{
            name: schemas.TRIP[source].dataType
            for name, source in REPORT_COLUMN_SOURCES.items()
        }
    )
    table = NamedTable.create(spark, scratch_table_name(spark, "trip_report"), schema)
    table.insert(read_trips(spark, data_dir).select(*REPORT_COLUMN_SOURCES.values()))
    return table.read()


@job
def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a permits table by overwriting it with its distinct rows."""
    table = VersionedTable.create_as(
        read_input(spark, data_dir, "film_permits"), scratch_folder(spark)
    )
    return table.overwrite(table.read().distinct()).read()


@job
def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log partitioned by UTC ingestion day, and count rows per partition with a plain Parquet read."""
    path = f"{scratch_folder(spark)}/events"
    by_day = PartitionField("ingested_at", "day")
    parquet.write_parquet(read_input(spark, data_dir, "event_log"), path, [by_day])
    events = spark.read.schema(
        schemas.columns(schemas.BASE_EVENT, **{by_day.name: by_day.data_type})
    ).parquet(path)
    return events.groupBy(by_day.name).agg(F.count("*").alias("row_count"))


@job
def scan_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2026, 1, 29, 9, 30, tzinfo=UTC),
) -> DataFrame:
    """Write the logs partitioned by hour and read from `start` onwards, pruning earlier partitions."""
    logs = read_input(spark, data_dir, "app_logs").drop("call_stack")
    table = VersionedTable.create_as(
        logs, scratch_folder(spark), [PartitionField("event_time", "hour")]
    )
    return table.read_time_range("event_time", start)


@job
def enforce_schema(
    spark: SparkSession,
    data_dir: str,
    *,
    on_null: str = "quarantine",
    output: str | None = None,
) -> DataFrame:
    """Load the log files with schema enforcement, and return the stored records.

    Files with an unknown, missing or mistyped column are rejected. Records that violate a not-null constraint are
    quarantined, or fail the write if `on_null` is 'fail'. In both modes, a rejected write leaves the table empty.
    """
    if on_null not in ("quarantine", "fail"):
        raise TallylakeError("on_null must be 'quarantine' or 'fail'")
    records = logs.read_log_records(spark, data_dir)
    root = work_folder(spark, output)
    table = logs.create_empty_log_table(spark, root, layout=())
    table = (
        table.append(records)
        if on_null == "fail"
        else logs.append_or_quarantine(records, root)
    )
    return table.read().select(
        "level",
        "event_time",
        "message",
        F.array_size("call_stack").alias("stack_depth"),
    )
