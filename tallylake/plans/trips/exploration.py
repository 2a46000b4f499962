"""Profiling, outlier filtering and histograms of fares and tips, for a table too large to analyse on one machine."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.jobs import job
from tallylake.operators import stats
from tallylake.operators.sketches import sketch_columns
from tallylake.plans.trips.loading import PICKUP, read_trips, split_first_month
from tallylake.session import create_small_dataframe
from tallylake.sources.folders import work_folder
from tallylake.tables.versioned import VersionedTable

EXPLORATION_START = datetime(2021, 5, 1, tzinfo=UTC)


def _label_histogram(stage: str, histogram: DataFrame) -> DataFrame:
    return histogram.select(F.lit(stage).alias("stage"), "*").withColumnRenamed(
        "row_count", "trips"
    )


def fare_histograms(trips: DataFrame, bins: int = 10) -> DataFrame:
    """Compute histograms of all fares ('raw') and positive fares within 3 standard deviations of the mean ('clean')."""
    fare_stats = stats.compute_column_stats(trips, "fare_amount")
    inliers = stats.zscore_filter(trips, "fare_amount", spread=fare_stats)
    raw_histogram = stats.histogram(trips, "fare_amount", bins, fare_stats)
    return _label_histogram("raw", raw_histogram).union(
        _label_histogram("clean", stats.histogram(inliers, "fare_amount", bins))
    )


def tip_histograms(
    trips: DataFrame, raw_bins: int = 22, trimmed_bins: int = 50
) -> DataFrame:
    """Drop fare outliers, then compute histograms of 'all' tips and tips between 0 and 3 standard deviations ('cut')."""
    fare_inliers = stats.zscore_filter(trips, "fare_amount")
    tip_stats = stats.compute_column_stats(fare_inliers, "tip_amount")
    trimmed = stats.stddev_cutoff(fare_inliers, "tip_amount", spread=tip_stats)
    raw_histogram = stats.histogram(fare_inliers, "tip_amount", raw_bins, tip_stats)
    return _label_histogram("all", raw_histogram).union(
        _label_histogram("cut", stats.histogram(trimmed, "tip_amount", trimmed_bins))
    )


@job
def fare_outlier_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = EXPLORATION_START,
    output: str | None = None,
) -> DataFrame:
    """Load the trips into a table, and compute fare histograms from `start` onwards, with and without outliers."""
    first_month, later_months = split_first_month(read_trips(spark, data_dir))
    table = VersionedTable.create_as(
        first_month, f"{work_folder(spark, output)}/trips"
    ).append(later_months)
    return fare_histograms(table.read_time_range(PICKUP, start))


@job
def tip_outlier_histograms(
    spark: SparkSession, data_dir: str, *, start: datetime = EXPLORATION_START
) -> DataFrame:
    """Compute tip histograms before and after trimming tips at 3 standard deviations, excluding fare outliers."""
    return tip_histograms(
        read_trips(spark, data_dir).filter(F.col(PICKUP) >= F.lit(start))
    ).drop("upper_edge")


@job
def fare_zscore_filter(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Keep the trips whose fare is positive and less than `limit` standard deviations from the mean."""
    trips = read_trips(spark, data_dir).select(
        "vendorid", PICKUP, "trip_distance", "fare_amount"
    )
    return stats.zscore_filter(trips, "fare_amount", limit)


@job
def fare_sigma_clipping(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Apply sigma clipping to fares until no outliers remain, and report statistics for each iteration."""
    iterations = stats.sigma_clip(read_trips(spark, data_dir), "fare_amount", limit)
    schema = "round_no int, rows_in long, mean_fare double, stddev_fare double, rows_removed long"
    return create_small_dataframe(spark, iterations, schema)


@job
def taxi_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every trip column: data type, non-null count and, for doubles, summary statistics."""
    return stats.profile_columns(read_trips(spark, data_dir))


@job
def approx_trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and quartiles of each numeric trip column in a single pass with bounded memory."""
    trips = read_trips(spark, data_dir)
    return sketch_columns(trips, stats.double_columns(trips))
