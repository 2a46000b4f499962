"""Recipes for schema evolution, partitioning and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallylake import schemas
from tallylake.functions.times import utc_hour
from tallylake.jobs import job
from tallylake.operators import schema as evolve
from tallylake.plans.payments import model
from tallylake.plans.recipes.reading import scratch_table_name
from tallylake.sizing import MIB
from tallylake.sources.catalog import NamedTable
from tallylake.sources.folders import scratch_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables import maintenance
from tallylake.tables.versioned import VersionedTable


def create_table_from_input(
    spark: SparkSession, data_dir: str, input_name: str
) -> VersionedTable:
    """Create a versioned table that references an input's existing files."""
    table = VersionedTable.create(
        spark, scratch_folder(spark), schemas.INPUT_TABLES[input_name]
    )
    return table.attach(input_path(data_dir, input_name))


@job
def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the bank columns to the event log, append payment events, and count non-null values per payment method."""
    table = NamedTable.create_as(
        read_input(spark, data_dir, "event_log"), scratch_table_name(spark, "events")
    )
    table.add_columns(schemas.BANK_FIELDS)
    table.append(read_input(spark, data_dir, "payment_events").drop("dt"))
    non_null_counts = (
        F.count(name).alias(f"with_{name}") for name in schemas.BANK_FIELDS.names
    )
    return (
        table.read()
        .groupBy("payment_method")
        .agg(F.count("*").alias("row_count"), *non_null_counts)
    )


@job
def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the event log's columns to match the state table, then union the two."""
    columns = (
        "transaction_id",
        "status",
        "amount",
        "last_event_type",
        "last_updated_at",
    )
    events = read_input(spark, data_dir, "event_log").withColumnsRenamed(
        model.STATE_COLUMN_RENAMES
    )
    return events.select(*columns).unionByName(
        read_input(spark, data_dir, "transaction_state").select(*columns)
    )


@job
def widen_column(
    spark: SparkSession, data_dir: str, *, column: str = "load_no", to: str = "bigint"
) -> DataFrame:
    """Migrate the code changes to a catalog table with a widened column type. Lossy type changes are rejected."""
    commits = read_input(spark, data_dir, "code_commits")
    schema = evolve.widen_column(commits.schema, column, DataType.fromDDL(to))
    return NamedTable.create_as(
        evolve.conform_to_schema(commits, schema),
        scratch_table_name(spark, "code_changes"),
    ).read()


@job
def place_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the event log and payment events, with the bank columns moved after `payment_method` and commented."""
    schema = schemas.EVENT
    for name in reversed(schemas.BANK_FIELDS.names):
        schema = evolve.move_column_after(schema, name, after="payment_method")
    event_log, payment_events = (
        read_input(spark, data_dir, name).drop("dt")
        for name in ("event_log", "payment_events")
    )
    events = evolve.conform_to_schema(event_log, schema).union(
        evolve.conform_to_schema(payment_events, schema)
    )
    for name in schemas.BANK_FIELDS.names:
        events = events.withMetadata(
            name, {"comment": "Set only for instant bank transfers"}
        )
    return events


@job
def union_schema_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the payment event schema into the event log's by name, append the events, and return all rows."""
    table = create_table_from_input(spark, data_dir, "event_log")
    events = read_input(spark, data_dir, "payment_events")
    return (
        table.evolve(evolve.union_by_name(table.head.schema, events.schema))
        .append(events)
        .read()
    )


@job
def compact_files(
    spark: SparkSession, data_dir: str, *, target_file_bytes: int = 50 * MIB
) -> DataFrame:
    """Compact the small files of a history table written per batch, and return its unchanged rows."""
    history = read_input(spark, data_dir, "transaction_history")
    table = VersionedTable.create(
        spark, scratch_folder(spark), history.schema
    ).replace_parts(history, "batch_id")
    maintenance.compact_files(table, target_file_bytes)
    return table.read()


@job
def change_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the unpartitioned logs into hourly partitions, and count the rows per partition."""
    table = create_table_from_input(spark, data_dir, "app_logs")
    maintenance.change_partitioning(table, PartitionField("event_time", "hour"))
    return (
        table.read()
        .groupBy(utc_hour("event_time").alias("event_hour"))
        .agg(F.count("*").alias("row_count"))
    )


@job
def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each payment event file with its size, row count, and the null count and bounds of `amount`."""
    bounds = maintenance.column_bounds(["amount"])["amount"].alias("amount")
    files = maintenance.list_files(
        read_input(spark, data_dir, "payment_events"), bounds
    )
    return files.select("file_path", "size_bytes", "record_count", "amount.*")


@job
def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the permits partitioned by borough, and return the row and file counts per partition."""
    permits = read_input(spark, data_dir, "film_permits")
    table = VersionedTable.create_as(
        permits, scratch_folder(spark), [PartitionField("borough", "value")]
    )
    return maintenance.list_partitions(table.read(), [F.col("borough")])
