"""Schema evolution, row-level updates and deletes, and rollback for the trip table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tallylake.errors import SchemaError
from tallylake.functions.money import sum_amounts
from tallylake.functions.numbers import safe_ratio
from tallylake.jobs import job
from tallylake.operators import schema as evolve
from tallylake.operators.audits import require_equal
from tallylake.operators.merge import backfill_column, delete_where, union_all
from tallylake.plans.trips.loading import (
    BY_VENDOR,
    DROPOFF,
    PICKUP,
    append_months,
    create_empty_trip_table,
    read_trips,
)
from tallylake.tables.changes import delete_rows
from tallylake.tables.versioned import VersionedTable

FARE_RATIO_COLUMN = "fare_per_distance_unit"
# Trips that exceed either threshold are deleted.
MAX_FARE_PER_MILE, MAX_MILES = 4.0, 2.0


def with_short_names(schema: StructType) -> StructType:
    """Rename columns to `fare` and `distance`, then widen `distance` to double, comment it and move it after `fare`."""
    schema = evolve.rename_columns(
        schema, {"fare_amount": "fare", "trip_distance": "distance"}
    )
    schema = evolve.widen_column(schema, "distance", DoubleType())
    schema = evolve.set_column_comment(
        schema, "distance", "Length of the trip in miles, as the meter measured it"
    )
    return evolve.move_column_after(schema, "distance", after="fare")


def with_fare_ratio(schema: StructType, after: str) -> StructType:
    """Return the schema with a fare-per-mile column added after the given column."""
    return evolve.move_column_after(
        evolve.add_columns(schema, [StructField(FARE_RATIO_COLUMN, FloatType())]),
        FARE_RATIO_COLUMN,
        after,
    )


def is_expensive_or_long(distance_column: str) -> Column:
    """Return a predicate matching trips that exceed the fare-per-mile or distance threshold."""
    return (F.col(FARE_RATIO_COLUMN) > MAX_FARE_PER_MILE) | (
        F.col(distance_column) > MAX_MILES
    )


def append_with_short_names(table: VersionedTable, trips: DataFrame) -> DataFrame:
    """Apply the short column names, merge in any new columns from `trips`, append the trips, and return all rows.

    Existing files are not rewritten, and lossy type changes are rejected.
    """
    schema = with_short_names(table.head.schema)
    return (
        table.evolve(evolve.union_by_name(schema, with_short_names(trips.schema)))
        .append(trips)
        .read()
    )


def overwrite_with_schema_evolution(
    table: VersionedTable, df: DataFrame
) -> VersionedTable:
    """Overwrite a table. On a schema mismatch, which leaves the table intact, merge the schemas by name and retry."""
    try:
        return table.overwrite(df)
    except SchemaError:
        return table.evolve(
            evolve.union_by_name(table.head.schema, df.schema)
        ).overwrite(df)


def summarise_versions(table: VersionedTable) -> DataFrame:
    """Return the row count, non-null fare ratio count and total fare of each version after table creation."""
    return union_all(
        table.read_folders(version.folders).agg(
            F.lit(version.number).alias("version"),
            F.lit(version.operation).alias("operation"),
            F.count("*").alias("row_count"),
            F.count(FARE_RATIO_COLUMN).alias("rows_with_ratio"),
            sum_amounts("fare_amount").alias("fare_sum"),
        )
        for version in table.versions()
        if version.number > 0
    )


@job
def taxi_evolve_and_prune(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the trips, evolve the schema, backfill the fare per mile, and delete expensive, long and null-ratio trips.

    The schema changes are metadata-only, and the backfill and both deletes are applied in a single rewrite.
    """
    table = create_empty_trip_table(spark, output).append(read_trips(spark, data_dir))
    table.evolve(with_fare_ratio(with_short_names(table.head.schema), after="distance"))

    backfilled = backfill_column(
        table.read(), FARE_RATIO_COLUMN, safe_ratio("fare", "distance")
    )
    table.overwrite(
        delete_where(
            delete_where(backfilled, is_expensive_or_long("distance")),
            F.isnull(FARE_RATIO_COLUMN),
        ),
        "prune",
    )
    table.partition_by(BY_VENDOR)
    return table.read().select(
        "vendorid", PICKUP, DROPOFF, "fare", "distance", FARE_RATIO_COLUMN
    )


@job
def taxi_rollback(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Commit a backfill and two deletes to the trip table, roll back to the initial load, and summarise each version."""
    table = create_empty_trip_table(spark, output).overwrite(
        read_trips(spark, data_dir), "load"
    )
    load_version = table.head.number

    schema = with_fare_ratio(table.head.schema, after="trip_distance")
    backfilled = backfill_column(
        evolve.conform_to_schema(table.read(), schema),
        FARE_RATIO_COLUMN,
        safe_ratio("fare_amount", "trip_distance"),
    )
    table.overwrite(backfilled, "update", schema)
    for predicate in (
        is_expensive_or_long("trip_distance"),
        F.isnull(FARE_RATIO_COLUMN),
    ):
        delete_rows(table, predicate)
    return summarise_versions(table.rollback(load_version))


@job
def tip_per_mile_feature(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Add a `tip_per_mile` column to the trip table for use as a training target."""
    trips = read_trips(spark, data_dir)
    table = create_empty_trip_table(spark, output)
    append_months(table, trips)
    loaded_trips = table.read()
    require_equal("rows read back after the load", loaded_trips.count(), trips.count())

    overwrite_with_schema_evolution(
        table,
        loaded_trips.withColumn(
            "tip_per_mile", safe_ratio("tip_amount", "trip_distance")
        ),
    )
    return table.read().select(
        "vendorid",
        PICKUP,
        "pulocationid",
        "trip_distance",
        "tip_amount",
        "tip_per_mile",
    )
