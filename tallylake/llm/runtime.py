"""Shared Spark helpers for the operators: Arrow UDFs, intermediate tables and size-checked broadcasts."""

from __future__ import annotations

import io
import math
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.llm.workers import run_step
from tallylake.session import default_settings
from tallylake.sizing import MIB
from tallylake.sources.folders import (
    qualified,
    delete_owned_folder,
    scratch_folder,
    write_once,
)
from tallylake.sources.writers import writing

MAX_BROADCAST_BYTES = 16 * MIB
_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 * MIB,
}

_applications_with_library: set[str] = set()
_stored_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers once per application, so executors don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc.applicationId in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for file in package_dir.rglob("*.py"):
            archive.write(file, file.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_once(spark, path, buffer.getvalue())
    sc.addPyFile(qualified(spark, path))
    _applications_with_library.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run a function from this library with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: run_step(func, batches), schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run a function from this library on each group with `applyInArrow`. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: run_step(func, group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped on `key`. One may be derived from the other."""
    ship_library(left.sparkSession)
    aliased_right = right.toDF(*right.columns)
    return (
        left.groupBy(key)
        .cogroup(aliased_right.groupBy(key))
        .applyInArrow(lambda a, b: run_step(func, a, b), schema)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    The table exists until it is passed to `discard` or the application ends.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    with default_settings(spark, _STEP_SETTINGS), writing(df) as writer:
        writer.option("parquet.block.size", 16 * MIB).parquet(f"{folder}/rows")
    materialized = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _stored_folders[materialized] = folder
    return materialized


def discard(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. Call this only when nothing will read them again."""
    for table in tables:
        delete_owned_folder(table.sparkSession, _stored_folders.pop(table))


def wrap_row() -> Column:
    """Wrap all columns in a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def unwrap_row(columns: Sequence[str], **new_columns: Column) -> list[Column]:
    """Expand a `wrap_row` struct into columns and add `new_columns`, replacing any with the same name."""
    row_columns = {
        name: F.col("row")[name]
        for name in columns
        if name in new_columns or name.lower() not in new_columns
    }
    return [column.alias(name) for name, column in (row_columns | new_columns).items()]


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if the DataFrame is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits in `MAX_BROADCAST_BYTES`. Larger tables are shuffled."""
    return F.broadcast(df) if total(df, F.lit(row_bytes)) <= MAX_BROADCAST_BYTES else df


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping key with a table that may be skewed.

    Spark splits a hot key only if both sides are shuffled for the join. Without the hint, it would reuse the
    aggregate's own shuffle.
    """
    return aggregate.hint("rebalance")


def choose_group_count(spark: SparkSession, num_items: int, max_per_group: int) -> int:
    """Choose a hash group count that bounds group size, raised to two per core if each group is still worth a task."""
    min_groups = num_items / max_per_group
    return max(
        math.ceil(min_groups),
        min(math.ceil(16 * min_groups), 2 * spark.sparkContext.defaultParallelism),
        1,
    )
