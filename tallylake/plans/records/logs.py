"""Application logs: schema and not-null enforcement, partitioning by hour and level, and error triage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import utc_hour
from tallylake.jobs import job
from tallylake.operators.audits import count_violations
from tallylake.operators.schema import (
    conform_to_schema,
    enforce_schema,
    find_schema_mismatches,
    null_violation_predicates,
)
from tallylake.schemas import LOG_RECORD
from tallylake.session import run_concurrently, create_small_dataframe
from tallylake.sources.catalog import NamedTable
from tallylake.sources.folders import checkpoint, work_folder
from tallylake.sources.inputs import input_path, read_with_merged_schema, read_input
from tallylake.sources.parquet import Layout, PartitionField
from tallylake.tables.versioned import VersionedTable

LOG_LAYOUT = (PartitionField("event_time", "hour"), PartitionField("level", "value"))


def is_invalid() -> Column:
    """Return a predicate matching records with a null required field or a null stack frame."""
    return reduce(or_, null_violation_predicates(LOG_RECORD).values())


def read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input logs with their merged file schema, which may differ from the declared schema."""
    return read_with_merged_schema(spark, input_path(data_dir, "app_logs"))


def get_or_create_log_table(
    spark: SparkSession, root: str, layout: Layout = LOG_LAYOUT
) -> VersionedTable:
    """Return the `logs` table under `root`, creating it if it does not exist."""
    return VersionedTable.create(spark, f"{root}/logs", LOG_RECORD, layout)


def create_empty_log_table(
    spark: SparkSession, root: str, layout: Layout = LOG_LAYOUT
) -> VersionedTable:
    """Create the `logs` table, failing if already loaded. Records have no key, so a rerun would duplicate them."""
    return VersionedTable.create_new(spark, f"{root}/logs", LOG_RECORD, layout)


def append_or_quarantine(records: DataFrame, root: str) -> VersionedTable:
    """Append valid records to the log table and invalid ones to `quarantined_logs`. Requires a compatible schema."""
    spark = records.sparkSession
    records = conform_to_schema(records, LOG_RECORD)
    invalid_condition = is_invalid()
    table = get_or_create_log_table(spark, root)
    quarantine = VersionedTable.create(
        spark, f"{root}/quarantined_logs", LOG_RECORD.toNullable()
    )
    valid = records.filter(~invalid_condition)
    rejected = records.filter(invalid_condition)
    run_concurrently(
        spark, lambda: table.append(valid), lambda: quarantine.append(rejected)
    )
    return table


def append_if_all_valid(records: DataFrame, table: VersionedTable) -> DataFrame:
    """Append a batch only if it satisfies every not-null rule, and return the violation count per rule.

    Raises an error if the batch has an unknown, missing or mistyped column.
    """
    records = conform_to_schema(records, table.head.schema)
    rules = {
        f"{'frames' if name == 'call_stack' else name}_required": predicate
        for name, predicate in null_violation_predicates(table.head.schema).items()
    }
    report = checkpoint(count_violations(records, rules))
    if report.filter("NOT passed").isEmpty():
        table.append(records)
    return report


def append_compatible_batches(
    table: VersionedTable, batch_paths: Mapping[str, str]
) -> DataFrame:
    """Append each batch whose schema is compatible with the table, and reject the other batches in full.

    Returns one row per batch with its mismatched columns and the number of records and stack frames appended.
    """
    spark, reports = table.spark, []
    schema = "batch string, unknown_columns string, missing_columns string, mistyped_columns string, accepted boolean"
    for name, path in batch_paths.items():
        records = read_with_merged_schema(spark, path)
        prior_folder_count = len(table.head.folders)
        mismatches = find_schema_mismatches(records.schema, table.head.schema)
        if not any(mismatches):
            table.append(records)
        appended = table.read_folders(table.head.folders[prior_folder_count:])
        row_count, frame_count = appended.agg(
            F.count("*"), F.sum(F.array_size("call_stack"))
        ).first()
        reports.append(
            (
                name,
                *map(",".join, mismatches),
                not any(mismatches),
                row_count,
                frame_count or 0,
            )
        )
    return create_small_dataframe(
        spark, reports, f"{schema}, rows_appended long, frames_appended long"
    )


def load_and_insert(
    records: DataFrame, literal_rows: Iterable[Sequence[object]], table_name: str
) -> DataFrame:
    """Load the valid records into a catalog table, insert `literal_rows` by position, and read the table back."""
    table = NamedTable.create(records.sparkSession, table_name, LOG_RECORD)
    table.append(enforce_schema(records.filter(~is_invalid()), LOG_RECORD))
    table.insert_values(literal_rows)
    return table.read()


@job
def logs_partitioned_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the valid log records into a table partitioned by hour and level, and summarise its partitions."""
    create_empty_log_table(spark, root := work_folder(spark, output))
    table = append_or_quarantine(read_log_records(spark, data_dir), root)
    stack_depth = F.coalesce(F.array_size("call_stack"), F.lit(0))
    by_partition = table.read().groupBy(
        utc_hour("event_time").alias("event_hour"), "level"
    )
    return by_partition.agg(
        F.count("*").alias("records"),
        F.count_if(stack_depth > 0).alias("records_with_stack"),
        F.sum(stack_depth).alias("stack_frames"),
    )


@job
def logs_schema_violations(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report schema violations per rule for a batch of log records, and write the batch only if there are none."""
    return append_if_all_valid(
        read_log_records(spark, data_dir),
        create_empty_log_table(spark, work_folder(spark, output)),
    )


@job
def logs_error_scan(
    spark: SparkSession, data_dir: str, *, level: str = "error"
) -> DataFrame:
    """Return the time, message, stack depth and top frame of each record at `level`, for triage."""
    records = read_input(spark, data_dir, "app_logs").filter(F.col("level") == level)
    return records.select(
        "event_time",
        "message",
        F.array_size("call_stack").alias("stack_depth"),
        F.get("call_stack", 0).alias("top_frame"),
    )
