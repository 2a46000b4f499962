"""Daily trends by payment method and merchant."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.numbers import safe_ratio
from tallylake.functions.times import utc_date
from tallylake.jobs import job
from tallylake.operators.sketches import distinct_sketch, estimate_distinct
from tallylake.plans.payments import model
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.tables.versioned import VersionedTable

_SKETCH_COLUMNS = {"customers": "customer_id", "transactions": "transaction_id"}


def compute_method_shares(events: DataFrame) -> DataFrame:
    """Compute each payment method's share of events per ingestion day, and count those with both bank fields set."""
    counts = events.groupBy(
        utc_date("ingested_at").alias("ingested_day"), "payment_method"
    ).agg(
        F.count("*").alias("event_count"),
        F.expr("count(bank_reference_number, routing_details) AS with_bank_fields"),
    )
    share = F.col("event_count") / F.sum("event_count").over(
        Window.partitionBy("ingested_day")
    )
    return counts.select(
        "ingested_day",
        "payment_method",
        "event_count",
        share.alias("share"),
        "with_bank_fields",
    )


def compute_weekly_correction_rates(events: DataFrame) -> DataFrame:
    """Compute each merchant's sales, corrections and correction rate over a rolling window of seven calendar days.

    Only days on which the merchant had a sale or correction produce a row.
    """
    relevant = events.filter(
        (model.is_sale() | model.is_correction()) & F.isnotnull("event_timestamp")
    )
    daily = relevant.groupBy(
        "merchant_id", utc_date("event_timestamp").alias("event_day")
    ).agg(
        F.count_if(model.is_sale()).alias("sales"),
        F.count_if(model.is_correction()).alias("corrections"),
    )
    window = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-6, Window.currentRow)
    )
    weekly = daily.select(
        "merchant_id",
        "event_day",
        *(
            F.sum(name).over(window).alias(f"{name}_7d")
            for name in ("sales", "corrections")
        ),
    )
    return weekly.withColumn(
        "correction_rate", safe_ratio("corrections_7d", "sales_7d")
    )


def build_daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Build mergeable distinct-count sketches of customers and transactions per merchant and day."""
    sketches = (
        distinct_sketch(column).alias(name) for name, column in _SKETCH_COLUMNS.items()
    )
    return deliveries.groupBy("merchant_id", "dt").agg(*sketches)


def estimate_reach(
    sketches: DataFrame, first_day: date = date.min, last_day: date = date.max
) -> DataFrame:
    """Count active days and estimate distinct customers and transactions per merchant.

    Only the output of `build_daily_sketches` is needed.
    """
    estimates = (estimate_distinct(name).alias(name) for name in _SKETCH_COLUMNS)
    in_range = sketches.filter(F.col("dt").between(str(first_day), str(last_day)))
    return in_range.groupBy("merchant_id").agg(
        F.count("*").alias("active_days"), *estimates
    )


@job
def payment_rail_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each payment method's daily share and bank field completeness across the schema change."""
    log = read_input(spark, data_dir, "event_log")
    deliveries = read_input(spark, data_dir, "payment_events")
    return compute_method_shares(model.get_known_events(log, deliveries))


@job
def merchant_correction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each merchant's refunds and chargebacks per sale over a rolling seven-day window."""
    return compute_weekly_correction_rates(
        model.deduplicate_deliveries(read_input(spark, data_dir, "payment_events"))
    )


@job
def approx_merchant_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store compact daily sketches and use them to estimate each merchant's distinct customers and transactions."""
    sketches = build_daily_sketches(read_input(spark, data_dir, "payment_events"))
    return estimate_reach(
        VersionedTable.create_as(
            sketches, f"{work_folder(spark, output)}/merchant_days"
        ).read()
    )
