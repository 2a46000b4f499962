"""Recipes for aggregations, statistics and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.numbers import finite_or_null
from tallylake.jobs import job
from tallylake.operators import stats
from tallylake.operators.audits import audit_column_values
from tallylake.operators.merge import union_all
from tallylake.plans.records.permits import REMAINING_BOROUGHS, WITHDRAWN_BOROUGH
from tallylake.plans.trips.loading import PICKUP, read_trips
from tallylake.schemas import INPUT_TABLES
from tallylake.sources.inputs import read_input


@job
def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table using the Parquet footers."""
    return union_all(
        read_input(spark, data_dir, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in INPUT_TABLES
    )


@job
def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the permits per borough and category."""
    permits = read_input(spark, data_dir, "film_permits")
    return permits.groupBy("borough", "category").agg(F.count("*").alias("permit_cnt"))


@job
def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct merchant IDs in the payment events."""
    return (
        read_input(spark, data_dir, "payment_events").select("merchant_id").distinct()
    )


@job
def population_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population standard deviation of tips per payment type."""
    by_payment_type = read_trips(spark, data_dir).groupBy("payment_type")
    return by_payment_type.agg(
        F.stddev_pop(finite_or_null("tip_amount")).alias("tip_stddev")
    )


@job
def join_scalar_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the global mean and standard deviation of tips onto every tip row."""
    tips = read_trips(spark, data_dir).select(PICKUP, "tip_amount")
    finite_tip = finite_or_null("tip_amount")
    return stats.with_statistics(
        tips, tip_mean=F.avg(finite_tip), tip_stddev=F.stddev_pop(finite_tip)
    )


@job
def zscore_filter(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Keep the transactions whose amount is positive and within `limit` standard deviations of the mean."""
    amounts = read_input(spark, data_dir, "transaction_state").select(
        "transaction_id", "amount"
    )
    return stats.zscore_filter(amounts, "amount", limit)


@job
def stddev_cutoff(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Keep the trips whose tip is above 0 and below `limit` standard deviations."""
    return stats.stddev_cutoff(
        read_trips(spark, data_dir).select(PICKUP, "tip_amount"), "tip_amount", limit
    )


@job
def histogram(spark: SparkSession, data_dir: str, *, bins: int = 20) -> DataFrame:
    """Compute a histogram of payment amounts, with equal-width bins between the minimum and maximum."""
    return stats.histogram(
        read_input(spark, data_dir, "payment_events"), "amount", bins
    )


@job
def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every payment event column to measure the feed's completeness."""
    return stats.profile_columns(read_input(spark, data_dir, "payment_events"))


@job
def audit_value_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the permits' boroughs against the five expected values, and label each as ok, missing or unexpected."""
    permits = read_input(spark, data_dir, "film_permits")
    return audit_column_values(
        permits, "borough", (WITHDRAWN_BOROUGH, *REMAINING_BOROUGHS)
    )
