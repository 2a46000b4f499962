"""Data file maintenance for trip tables: file inventory, file-level statistics and compaction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import Money
from tallylake.functions.times import utc_date
from tallylake.jobs import job
from tallylake.operators.audits import require_equal
from tallylake.operators.stats import double_columns
from tallylake.plans.trips.loading import (
    BY_PICKUP_DAY,
    BY_SOURCE_MONTH,
    PICKUP,
    append_months,
    create_empty_trip_table,
    read_trips,
)
from tallylake.sizing import MIB
from tallylake.sources.folders import work_folder
from tallylake.tables.maintenance import (
    SMALL_FILE_RATIO,
    column_bounds,
    compact_files,
    file_totals,
    list_files,
)
from tallylake.tables.versioned import VersionedTable

logger = logging.getLogger(__name__)


def summarise_months(trips: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and sum of `total_amount` for each source month."""
    distinct_trips = trips.groupBy(*trips.columns).agg(F.count("*").alias("copies"))
    return distinct_trips.groupBy("source_month").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        (Money.of("total_amount") * F.col("copies")).sum().amount().alias("total_sum"),
    )


@job
def taxi_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    load_file_bytes: int = 5 * MIB,
    target_file_bytes: int = 50 * MIB,
    output: str | None = None,
) -> DataFrame:
    """Load all months as small files, compact them, expire the old version, and return a monthly summary."""
    trips = read_trips(spark, data_dir)
    table = create_empty_trip_table(spark, output)
    source_stats = file_totals(trips)
    rows_per_file = max(
        1, load_file_bytes * source_stats.records // max(source_stats.size_bytes, 1)
    )
    table.add(
        table.write(trips.toDF(*table.head.schema.names), rows_per_file=rows_per_file)
    )

    stats_before = compact_files(table, target_file_bytes)
    compacted = table.read()
    stats_after = file_totals(compacted)
    logger.info("compacted %s into %s", stats_before, stats_after)
    require_equal("rows after compaction", stats_after.records, stats_before.records)
    table.expire(retain_last=1)

    file_counts = {"files_before": stats_before.files, "files_after": stats_after.files}
    return summarise_months(compacted).withColumns(
        {name: F.lit(count).cast("long") for name, count in file_counts.items()}
    )


@job
def taxi_file_statistics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store per-file row counts, null counts and min/max bounds for the trip table, and aggregate them by partition."""
    root = work_folder(spark, output)
    trips = (
        create_empty_trip_table(spark, root, BY_SOURCE_MONTH)
        .append(read_trips(spark, data_dir))
        .read()
    )
    files = list_files(
        trips,
        column_bounds(double_columns(trips)).alias("columns"),
        partitions=["source_month"],
    )
    file_stats = VersionedTable.create_as(files, f"{root}/file_statistics").read()

    column_stats = file_stats.select(
        "source_month",
        "record_count",
        F.explode("columns").alias("column_name", "figures"),
    )
    return column_stats.groupBy("source_month", "column_name").agg(
        F.sum("record_count").alias("record_count"),
        F.sum("figures.null_count").alias("null_count"),
        F.sum("figures.nan_count").alias("nan_count"),
        F.min("figures.lower_bound").alias("lower_bound"),
        F.max("figures.upper_bound").alias("upper_bound"),
    )


@job
def data_file_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    target_file_bytes: int = 50 * MIB,
    output: str | None = None,
) -> DataFrame:
    """List the day-partitioned trip table's data files with sizes and row counts, and flag compaction candidates.

    A file is small if it is under 75% of the target size, and a candidate if its partition has another small file.
    """
    table = create_empty_trip_table(spark, output, BY_PICKUP_DAY)
    append_months(table, read_trips(spark, data_dir))
    files = list_files(table.read(), partitions=[utc_date(PICKUP).alias("pickup_day")])
    flagged = files.withColumn(
        "is_small", F.col("size_bytes") < SMALL_FILE_RATIO * target_file_bytes
    )
    return flagged.selectExpr(
        "*",
        "is_small AND count_if(is_small) OVER (PARTITION BY pickup_day) > 1 AS should_compact",
    )
