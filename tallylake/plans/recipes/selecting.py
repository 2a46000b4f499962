"""Recipes for projections, filters, sorting and unions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.numbers import safe_ratio
from tallylake.jobs import job
from tallylake.operators import dedupe, merge
from tallylake.operators.joins import filter_by_keys
from tallylake.operators.ordering import number_rows
from tallylake.operators.schema import conform_to_schema
from tallylake.plans.payments import model
from tallylake.plans.payments.lookups import DISPUTED_TIME, look_up
from tallylake.plans.payments.model import KEY
from tallylake.plans.recipes.reading import scratch_table_name
from tallylake.plans.trips.loading import PICKUP, read_trips
from tallylake.plans.trips.views import create_long_trips_view
from tallylake.sources.catalog import NamedTable
from tallylake.sources.inputs import input_path, read_input

_TRANSACTION_SUMMARY = (*KEY, "status", "amount", "last_updated_at")
_TRIP_SUMMARY = ("vendorid", PICKUP, "trip_distance", "fare_amount", "tip_amount")


@job
def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the payment event columns to match the state table's schema."""
    return model.to_state_rows(read_input(spark, data_dir, "payment_events"))


@job
def pad_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the legacy event log to the current event schema, with typed nulls in the bank columns."""
    return conform_to_schema(read_input(spark, data_dir, "event_log"), schemas.EVENT)


@job
def lookup_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    transactions: Sequence[str] | None = None,
    at: datetime = DISPUTED_TIME,
) -> DataFrame:
    """Look up current and point-in-time state by transaction ID. Defaults to the ID with the most refund requests."""
    if transactions is None:
        request_counts = (
            model.filter_with_transaction_id(
                read_input(spark, data_dir, "correction_requests")
            )
            .groupBy(*KEY)
            .count()
        )
        transactions = [
            row.transaction_id
            for row in request_counts.orderBy(F.desc("count"), *KEY).take(1)
        ]
    state, history = (
        read_input(spark, data_dir, name)
        for name in ("transaction_state", "transaction_history")
    )
    return look_up(state, history, transactions, at)


@job
def requested_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the state of every transaction with a refund request, using a single join."""
    state = read_input(spark, data_dir, "transaction_state").select(
        *_TRANSACTION_SUMMARY
    )
    return filter_by_keys(
        state, read_input(spark, data_dir, "correction_requests"), KEY
    )


@job
def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initiated and failed transactions, for which no funds have been transferred."""
    state = read_input(spark, data_dir, "transaction_state")
    return state.filter(F.col("status").isin("INITIATED", "FAILED")).select(
        *_TRANSACTION_SUMMARY
    )


@job
def filter_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspicious trips: those with a negative fare, or with a tip that exceeds a positive fare."""
    fare = F.col("fare_amount")
    is_suspicious = (fare < 0) | ((fare > 0) & (F.col("tip_amount") > fare))
    return read_trips(spark, data_dir).filter(is_suspicious).select(*_TRIP_SUMMARY)


@job
def filter_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose fare per mile is null."""
    return (
        read_trips(spark, data_dir)
        .filter(safe_ratio("fare_amount", "trip_distance").isNull())
        .select(*_TRIP_SUMMARY)
    )


@job
def filter_like(
    spark: SparkSession, data_dir: str, *, pattern: str = "% AVENUE FROM %"
) -> DataFrame:
    """Return the permits whose streets match a LIKE pattern. The default matches avenue closures."""
    permits = read_input(spark, data_dir, "film_permits")
    return permits.filter(F.col("streets").like(pattern)).select(
        "permit_id", "borough", "streets"
    )


@job
def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the code changes, keeping the most recently loaded record per ID."""
    return dedupe.latest_per_key(
        read_input(spark, data_dir, "code_commits"), ["id"], ["load_no"]
    )


@job
def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all transactions by update time, descending, and assign row numbers."""
    state = read_input(spark, data_dir, "transaction_state").select(
        *_TRANSACTION_SUMMARY
    )
    return number_rows(state, [F.desc("last_updated_at"), *KEY], "row_no")


@job
def limit_rows(spark: SparkSession, data_dir: str, *, count: int = 100) -> DataFrame:
    """Return the most recent corrections. Each task keeps only its top `count` rows, which avoids a full sort."""
    corrections = read_input(spark, data_dir, "transaction_state").filter(
        model.is_correction()
    )
    return (
        corrections.select(*_TRANSACTION_SUMMARY)
        .orderBy(F.desc("last_updated_at"), *KEY)
        .limit(count)
    )


@job
def long_trips_view(
    spark: SparkSession, data_dir: str, *, min_distance: float = 35.0
) -> DataFrame:
    """Count long trips per vendor using a catalog view over the trip files."""
    name = scratch_table_name(spark, "trips")
    table = NamedTable.register(
        spark, name, schemas.TRIP, input_path(data_dir, "taxi_trips")
    )
    create_long_trips_view(table, f"{name}_long", min_distance)
    return (
        spark.table(f"{name}_long")
        .groupBy("vendor_id")
        .agg(F.count("*").alias("long_trips"))
    )


@job
def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event log and the new payment events, keeping duplicates."""
    dfs = (
        read_input(spark, data_dir, name) for name in ("event_log", "payment_events")
    )
    return merge.union_all(df.select(*schemas.BASE_EVENT.names) for df in dfs)
