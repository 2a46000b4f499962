"""Analyze on-time, late, duplicate and out-of-order event arrivals and their impact on payment metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.money import Money
from tallylake.functions.times import seconds_between, utc_date
from tallylake.jobs import job
from tallylake.operators.joins import filter_by_keys
from tallylake.operators.sketches import sketch_quantiles
from tallylake.plans.payments import model
from tallylake.sources.folders import checkpoint
from tallylake.sources.inputs import read_input

# A redelivery is a harmless duplicate if these columns match. Ingestion time is excluded because it always differs.
_REDELIVERY_COLUMNS = [
    name for name in schemas.BASE_EVENT.names if name not in ("event_id", "ingested_at")
]


def arrival_classes(deliveries: DataFrame) -> DataFrame:
    """Count distinct events per day and arrival class.

    The classes are 'correction' (reverses an earlier day's sale), 'lagged', 'same_day' and 'other'.
    """
    lag_days = F.datediff("dt", utc_date("event_timestamp"))
    timing = (
        F.when(lag_days > 0, "lagged")
        .when(lag_days == 0, "same_day")
        .otherwise("other")
    )
    # Pre-aggregate so the window sees only a few rows per transaction and day, regardless of the event count.
    daily_counts = (
        model.deduplicate_deliveries(deliveries)
        .groupBy(
            *model.KEY,
            "dt",
            timing.alias("timing"),
            model.is_reversal().alias("undoes"),
        )
        .agg(
            F.count("*").alias("events"),
            F.max(lag_days).alias("lag"),
            F.bool_or(model.is_sale()).alias("sold"),
        )
    )
    first_sale_date = F.min(F.when(F.col("sold"), F.col("dt"))).over(
        Window.partitionBy(*model.KEY)
    )
    is_correction = (
        F.col("undoes")
        & F.isnotnull("transaction_id")
        & (first_sale_date < F.col("dt"))
    )
    class_counts = (
        daily_counts.withColumn(
            "arrival_class",
            F.when(is_correction, "correction").otherwise(F.col("timing")),
        )
        .groupBy("dt", "arrival_class")
        .agg(F.sum("events").alias("event_count"), F.max("lag").alias("max_lag_days"))
    )
    share = F.col("event_count") / F.sum("event_count").over(Window.partitionBy("dt"))
    return class_counts.select(
        "dt", "arrival_class", "event_count", share.alias("share"), "max_lag_days"
    )


def find_redeliveries(deliveries: DataFrame, event_log: DataFrame) -> DataFrame:
    """Find delivered events that are duplicated or already logged, and flag those with conflicting payloads.

    Duplicates are detected from event IDs and dates alone, so payloads are compared for only a small subset of rows.
    """
    all_events = deliveries.unionByName(event_log, allowMissingColumns=True)
    daily_counts = all_events.groupBy("event_id", "dt").agg(F.count("dt").alias("rows"))
    delivery_stats = daily_counts.groupBy("event_id").agg(
        F.sum("rows").alias("deliveries"),
        F.count("dt").alias("delivery_days"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.bool_or(F.isnull("dt")).alias("already_logged"),
    )
    duplicates = checkpoint(
        delivery_stats.filter("deliveries > 1 OR deliveries = 1 AND already_logged")
    )

    payload = F.struct(*_REDELIVERY_COLUMNS)
    duplicate_groups = filter_by_keys(all_events, duplicates, ["event_id"]).groupBy(
        "event_id"
    )
    return duplicates.join(
        duplicate_groups.agg((F.min(payload) != F.max(payload)).alias("conflicting")),
        "event_id",
    )


def find_stale_overwrites(deliveries: DataFrame) -> DataFrame:
    """Find transactions whose last-arriving event is not the latest by event time, and compute the payout error."""
    latest_events = (
        model.filter_with_transaction_id(deliveries)
        .withColumn("effect", F.struct("event_id", "status", "amount"))
        .groupBy(*model.KEY)
        .agg(
            F.max_by("effect", F.struct(*model.ARRIVAL_ORDER)).alias("applied"),
            F.max_by("effect", F.struct(*model.EVENT_TIME_ORDER)).alias("newest"),
        )
    )
    applied_payout, newest_payout = (
        model.payout(f"{side}.status", f"{side}.amount")
        for side in ("applied", "newest")
    )
    return latest_events.filter("applied.event_id != newest.event_id").select(
        *model.KEY,
        F.col("applied.event_id").alias("applied_event_id"),
        F.col("applied.status").alias("applied_status"),
        F.col("newest.event_id").alias("newest_event_id"),
        F.col("newest.status").alias("newest_status"),
        (applied_payout - newest_payout).amount().alias("payout_error"),
    )


def compute_restatements(deliveries: DataFrame) -> DataFrame:
    """Compute the added, cumulative and outstanding sales amounts per event date and arrival date."""
    sales = model.deduplicate_deliveries(deliveries).filter(
        model.is_sale() & F.isnotnull("event_timestamp")
    )
    daily_sales = sales.groupBy(
        utc_date("event_timestamp").alias("event_day"), "dt"
    ).agg(
        F.count("*").alias("event_count"),
        Money.of("amount").sum().stored().alias("added"),
    )
    day_window = Window.partitionBy("event_day")
    cumulative = Money.at("added").sum(day_window.orderBy("dt"))
    total = Money.at("added").sum(day_window)
    amounts = {
        "added_amount": Money.at("added"),
        "known_amount": cumulative,
        "outstanding_amount": total - cumulative,
    }
    return daily_sales.withColumns(
        {name: money.amount() for name, money in amounts.items()}
    ).drop("added")


def compute_cutoff_losses(deliveries: DataFrame) -> DataFrame:
    """For each payment method and lag in days, compute the sales with that lag and those a cutoff there would miss.

    Events are deduplicated to their first arrival. Sales with a null timestamp are excluded, and early arrivals count
    as on time.
    """
    sales = model.deduplicate_deliveries(deliveries).filter(
        model.is_sale() & F.isnotnull("event_timestamp")
    )
    days_late = F.greatest(F.datediff("dt", utc_date("event_timestamp")), F.lit(0))
    sales_by_lag = sales.groupBy("payment_method", days_late.alias("wait_days")).agg(
        F.count("*").alias("arrived_sales"),
        Money.of("amount").sum().stored().alias("arrived"),
    )
    method_window = Window.partitionBy("payment_method")
    cumulative_window = method_window.orderBy("wait_days")
    sales = F.sum("arrived_sales")
    amount = Money.at("arrived")
    missed_sales = sales.over(method_window) - sales.over(cumulative_window)
    return sales_by_lag.select(
        "payment_method",
        "wait_days",
        "arrived_sales",
        missed_sales.alias("missed_sales"),
        (amount.sum(method_window) - amount.sum(cumulative_window))
        .amount()
        .alias("missed_amount"),
        (missed_sales / sales.over(method_window)).alias("missed_share"),
    )


def estimate_lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 and the exact maximum of each day's arrival lag, in seconds."""
    lags = deliveries.select(
        "dt", seconds_between("event_timestamp", "ingested_at").alias("lag")
    )
    daily_quantiles = sketch_quantiles(
        lags, ["dt"], "lag", {"p50_lag": 0.5, "p95_lag": 0.95, "p99_lag": 0.99}
    )
    return daily_quantiles.withColumnsRenamed(
        {"value_count": "deliveries", "max_value": "max_lag"}
    )


@job
def classify_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's traffic into same-day events, lagged events and corrections of earlier sales."""
    return arrival_classes(read_input(spark, data_dir, "payment_events"))


@job
def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events delivered more than once, distinguishing harmless duplicates from conflicting ones."""
    return find_redeliveries(
        read_input(spark, data_dir, "payment_events"),
        read_input(spark, data_dir, "event_log"),
    )


@job
def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions where a late-arriving event overwrote a newer one, with the impact on payouts."""
    return find_stale_overwrites(read_input(spark, data_dir, "payment_events"))


@job
def late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each day's completed volume grew as late events arrived."""
    return compute_restatements(read_input(spark, data_dir, "payment_events"))


@job
def late_cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many sales each payment method would miss with a late-arrival cutoff of N days."""
    return compute_cutoff_losses(read_input(spark, data_dir, "payment_events"))


@job
def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency between event time and ingestion time."""
    return estimate_lag_quantiles(read_input(spark, data_dir, "payment_events"))
