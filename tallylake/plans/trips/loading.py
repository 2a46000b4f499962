"""Ingestion of monthly trip files into partitioned tables, repartitioning and partition evolution."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.money import sum_amounts
from tallylake.functions.times import utc_date, utc_hour
from tallylake.jobs import job
from tallylake.operators.ordering import number_rows
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables.maintenance import change_partitioning, list_partitions
from tallylake.tables.versioned import VersionedTable

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
BY_PICKUP_DAY = PartitionField(PICKUP, "day")
BY_PICKUP_HOUR = PartitionField(PICKUP, "hour")
BY_VENDOR = PartitionField("vendorid", "value")
BY_SOURCE_MONTH = PartitionField("source_month", "value")

# Maps each column alias used in views and exports to its source column.
REPORT_COLUMN_SOURCES = {
    "vendor_id": "vendorid",
    "pickup_date": PICKUP,
    "dropoff_date": DROPOFF,
    "distance": "trip_distance",
    "total": "total_amount",
}


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips from all monthly files."""
    return read_input(spark, data_dir, "taxi_trips")


def create_empty_trip_table(
    spark: SparkSession, output: str | None, *layout: PartitionField
) -> VersionedTable:
    """Create `trips` with the declared schema. Trips have no key, so reloading an existing table would duplicate them."""
    return VersionedTable.create_new(
        spark, f"{work_folder(spark, output)}/trips", schemas.TRIP, layout
    )


def split_first_month(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trips into the earliest source month and all later months."""
    is_first_month = F.col("source_month") == F.lit(
        trips.agg(F.min("source_month")).first()[0]
    )
    return trips.filter(is_first_month), trips.filter(~is_first_month)


def append_months(table: VersionedTable, trips: DataFrame) -> None:
    """Append each source month as a separate commit, in order. The input is scanned only once."""
    for month, folder in table.write_parts(trips, "source_month", gather=False).items():
        table.add(folder, last_month=month)


@job
def taxi_daily_partition_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append the monthly files to a table partitioned by pickup day, and summarise its partitions."""
    table = create_empty_trip_table(spark, output, BY_PICKUP_DAY)
    append_months(table, read_trips(spark, data_dir))
    return list_partitions(
        table.read(),
        [utc_date(PICKUP).alias("pickup_day")],
        F.size(F.collect_set("source_month")).cast("long").alias("source_months"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


@job
def taxi_repartition_hourly(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Repartition a stored trip table from daily to hourly, and summarise the new partitions."""
    table = create_empty_trip_table(spark, output, BY_PICKUP_DAY).append(
        read_trips(spark, data_dir)
    )
    change_partitioning(table, BY_PICKUP_HOUR)
    pickup_hour = utc_hour(PICKUP).alias("pickup_hour")
    return list_partitions(
        table.read(), [pickup_hour], sum_amounts("total_amount").alias("total_sum")
    )


@job
def taxi_partition_evolution(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Partition later months by vendor without rewriting the first, and count each vendor's rows in both layouts."""
    first_month, later_months = split_first_month(read_trips(spark, data_dir))
    table = (
        create_empty_trip_table(spark, output)
        .append(first_month)
        .partition_by(BY_VENDOR)
        .append(later_months)
    )

    is_partitioned = F.col("_metadata.file_path").contains(f"/{BY_VENDOR.name}=")
    trips_by_vendor = table.read().groupBy("vendorid")
    return trips_by_vendor.agg(
        F.count_if(~is_partitioned).alias("old_layout_rows"),
        F.count_if(is_partitioned).alias("new_layout_rows"),
        sum_amounts("total_amount").alias("total_sum"),
    )


@job
def taxi_time_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2021, 5, 1, tzinfo=UTC),
    end: datetime = datetime(2021, 5, 8, 12, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Write trips partitioned by pickup day, and read those picked up in [start, end) using partition pruning."""
    table = create_empty_trip_table(spark, output, BY_PICKUP_DAY).append(
        read_trips(spark, data_dir)
    )
    output_columns = (
        "vendorid",
        PICKUP,
        DROPOFF,
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return table.read_time_range(PICKUP, start, end).select(*output_columns)


@job
def trips_sorted_export(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all trips as range-partitioned files, globally sorted by distance and with row numbers."""
    trips = read_trips(spark, data_dir).selectExpr(
        *(f"{source} AS {alias}" for alias, source in REPORT_COLUMN_SOURCES.items())
    )
    numbered = number_rows(
        trips,
        ["distance", "total", "pickup_date", "dropoff_date", "vendor_id"],
        "row_no",
    )
    root = f"{work_folder(spark, output)}/sorted_trips"
    return VersionedTable.create_as(
        numbered.select("row_no", *REPORT_COLUMN_SOURCES), root
    ).read()
