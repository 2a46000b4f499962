"""Persistent views of outlier trips. Views do not guarantee row order, so rows are ranked at read time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallylake.jobs import job
from tallylake.operators.ordering import rank_rows
from tallylake.plans.trips.loading import (
    BY_PICKUP_DAY,
    REPORT_COLUMN_SOURCES,
    read_trips,
    split_first_month,
)
from tallylake.schemas import TRIP
from tallylake.sources.catalog import (
    NamedTable,
    ViewColumn,
    create_namespace,
    replace_view,
)
from tallylake.sources.folders import work_folder
from tallylake.sources.inputs import input_path

_COLUMN_COMMENTS = {
    "vendor_id": "Provider of the record",
    "distance": "Miles travelled",
    "total": "Whole amount charged",
}


def _view_columns(*leading_columns: str) -> list[ViewColumn]:
    """Return the report column definitions with `leading_columns` first."""
    names = [
        *leading_columns,
        *(name for name in REPORT_COLUMN_SOURCES if name not in leading_columns),
    ]
    return [
        ViewColumn(name, REPORT_COLUMN_SOURCES[name], _COLUMN_COMMENTS.get(name))
        for name in names
    ]


def create_long_trips_view(
    table: NamedTable, name: str, min_distance: float | None = None
) -> None:
    """Create or replace a view of trips longer than `min_distance`, or of all trips if it is None."""
    if min_distance is None:
        replace_view(table, name, _view_columns())
    else:
        replace_view(
            table,
            name,
            _view_columns("distance", "total"),
            f"trip_distance > {float(min_distance)}D",
        )


@job
def long_distances_view(
    spark: SparkSession,
    data_dir: str,
    *,
    min_distance: float = 35.0,
    namespace: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create a view of long trips over the first month, append the later months, and rank the view's rows."""
    namespace = create_namespace(spark, work_folder(spark, output), namespace)
    first_month, later_months = split_first_month(read_trips(spark, data_dir))
    table = NamedTable.create_as(first_month, f"{namespace}.trips", [BY_PICKUP_DAY])

    view_name = f"{namespace}.long_distances"
    create_long_trips_view(table, view_name)
    create_long_trips_view(table, view_name, min_distance)
    table.append(later_months)
    return rank_rows(spark.table(view_name), ["total", "distance"], "sort_rank")


@job
def negative_amounts_view(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Create a view of negative-total trips over an external table of the trip files, and rank by ascending total."""
    namespace = create_namespace(spark, work_folder(spark, output), namespace)
    table = NamedTable.register(
        spark, f"{namespace}.trip_files", TRIP, input_path(data_dir, "taxi_trips")
    )
    view_name = f"{namespace}.negative_amounts"
    replace_view(
        table, view_name, _view_columns("total", "distance"), "total_amount < 0"
    )
    return rank_rows(spark.table(view_name), ["total"], "sort_rank")
