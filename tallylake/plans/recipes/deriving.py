"""Recipes for derived columns: timestamps, ratios, conditional amounts, arrays and maps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions import numbers, times
from tallylake.functions.json_values import with_json_object
from tallylake.functions.money import Money
from tallylake.jobs import job
from tallylake.plans.payments import model
from tallylake.plans.payments.refunds import REFUND_RUN_TIME
from tallylake.plans.recipes.reading import scratch_table_name
from tallylake.plans.trips.loading import PICKUP, read_trips
from tallylake.sizing import repartition_small_scan
from tallylake.sources.catalog import NamedTable
from tallylake.sources.inputs import read_input


@job
def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed event timestamp for every feed line that has one."""
    lines = repartition_small_scan(read_input(spark, data_dir, "payment_lines"))
    parsed = with_json_object(lines, "object", "line", {"event_timestamp": "string"})
    raw_timestamps = parsed.select(
        "dt", F.col("object.event_timestamp").alias("written")
    ).dropna()
    return raw_timestamps.withColumn("event_timestamp", times.parse_instant("written"))


@job
def format_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history batch's load time as epoch milliseconds (the format commits use) and as a UTC string."""
    batches = read_input(spark, data_dir, "transaction_history").groupBy("batch_id")
    load_times = batches.agg(F.unix_millis(F.max("loaded_at")).alias("loaded_ms"))
    return load_times.withColumn("loaded_utc", times.format_epoch_millis("loaded_ms"))


@job
def stamp_time(
    spark: SparkSession, data_dir: str, *, run_time: datetime | None = REFUND_RUN_TIME
) -> DataFrame:
    """Add the processing timestamp and the wait time in seconds to each refund request."""
    requests = read_input(spark, data_dir, "correction_requests")
    timestamped = requests.select(
        "request_id",
        "requested_at",
        times.timestamp_or_now(run_time).alias("handled_at"),
    )
    return timestamped.withColumn(
        "waited_seconds", times.seconds_between("requested_at", "handled_at")
    )


@job
def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries by the UTC day and hour of their event timestamp."""
    day = times.utc_date("event_timestamp")
    hour = times.utc_hour("event_timestamp")
    buckets = read_input(spark, data_dir, "payment_events").groupBy(
        day.alias("event_day"), hour.alias("event_hour")
    )
    return buckets.agg(F.count("*").alias("deliveries"))


@job
def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's fare per mile and tip per mile, or null when the distance is zero or unknown."""
    return read_trips(spark, data_dir).select(
        PICKUP,
        "trip_distance",
        numbers.safe_ratio("fare_amount", "trip_distance").alias("fare_per_mile"),
        numbers.safe_ratio("tip_amount", "trip_distance").alias("tip_per_mile"),
    )


@job
def conditional_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the settlement line items: each transaction's contribution to the completed and corrected amounts."""
    return read_input(spark, data_dir, "transaction_state").select(
        *model.KEY,
        "merchant_id",
        Money.of("amount", model.is_sale()).amount().alias("completed_amount"),
        Money.of("amount", model.is_correction()).amount().alias("corrected_amount"),
    )


@job
def build_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each incomplete delivery to a catalog table with an array of its null field names, and read it back."""
    null_fields = F.array_compact(
        F.array(
            *(F.when(F.isnull(name), name) for name in schemas.PAYMENT_FIELDS.names)
        )
    )
    events = read_input(spark, data_dir, "payment_events").select(
        "event_id", "dt", null_fields.alias("empty_fields")
    )
    return NamedTable.create_as(
        events.filter("size(empty_fields) > 0"), scratch_table_name(spark, "incomplete")
    ).read()


@job
def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per batch, and look up the application ID and source day in each commit's summary map."""
    batches = (
        read_input(spark, data_dir, "transaction_history")
        .groupBy("batch_id")
        .agg(F.count("*").alias("changes"))
    )
    tags = read_input(spark, data_dir, "table_commits").select(
        "batch_id",
        F.try_element_at("summary", F.lit("app.id")).alias("app_id"),
        F.try_element_at("summary", F.lit("source.day")).alias("source_day"),
    )
    return batches.join(tags, "batch_id", "left")
