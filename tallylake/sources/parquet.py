"""Parquet datasets partitioned by the day, hour, value or hash of a column.

Partition columns are always derived, and the data files retain every source column. As a result, a dataset can be
read without knowing its layout, layouts can be mixed, and values that are ambiguous in paths, such as '' and null,
are preserved.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tallylake.functions.times import utc_timestamp_ntz, utc_date, utc_hour
from tallylake.operators.schema import to_storage_schema, resolve_renamed_columns
from tallylake.schemas import columns
from tallylake.session import default_settings, session_with
from tallylake.sizing import MIB, estimated_bytes, scale_shuffle_partitions
from tallylake.sources.buckets import BucketSpec
from tallylake.sources.folders import register_written_subfolders
from tallylake.sources.writers import writing

_LABEL_COLUMN = "labelled"
_PLAIN_NAME = r"[a-z0-9-][a-z0-9_.-]{0,63}"
_NOT_ALPHANUMERIC = r"[^A-Za-z0-9]"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HASH_PARTITION_BYTES = 256 * MIB
_MIN_HASH_PARTITIONS = 8
_MAX_HASH_PARTITIONS = 8192
# Only Spark's DataSource V2 reader can push a count down to the row counts in Parquet footers.
_FOOTER_COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def folder_name(text: str) -> str:
    """Encode a value as a path-safe folder name.

    Dates, numbers and simple lowercase names are unchanged. Other values become a readable prefix plus a hash, which
    is short, portable across file systems, and distinct for values that differ only in case.
    """
    if re.fullmatch(_PLAIN_NAME, text):
        return text
    return f"{re.sub(_NOT_ALPHANUMERIC, '', text)[:24]}~{hashlib.sha256(text.encode()).hexdigest()[:32]}"


def folder_name_expr(value: Column) -> Column:
    """Return the column expression equivalent of `folder_name`."""
    text = value.cast("string")
    prefix = F.regexp_replace(text, _NOT_ALPHANUMERIC, "").substr(1, 24)
    digest = F.sha2(text, 256).substr(1, 32)
    return F.when(text.rlike(rf"\A{_PLAIN_NAME}\z"), text).otherwise(
        F.concat(prefix, F.lit("~"), digest)
    )


class PartitionField(NamedTuple):
    """A partition column derived from the `source` column. `parts` is the number of hash partitions."""

    source: str
    grain: Literal["day", "hour", "value", "hash"]
    parts: int = 0

    @classmethod
    def by_key(cls, rows: DataFrame, key: str) -> PartitionField:
        """Create a hash partition field on `key`, sized so that a single-row change rewrites little data."""
        num_partitions = math.ceil(estimated_bytes(rows) / _HASH_PARTITION_BYTES)
        return cls(
            key,
            "hash",
            min(max(num_partitions, _MIN_HASH_PARTITIONS), _MAX_HASH_PARTITIONS),
        )

    @property
    def name(self) -> str:
        return f"{self.source}_{self.grain}"

    @property
    def data_type(self) -> DataType:
        return {
            "day": DateType(),
            "hour": TimestampNTZType(),
            "value": StringType(),
            "hash": LongType(),
        }[self.grain]

    def of(self, value: Column) -> Column:
        """Return the partition value for a value of the source column."""
        if self.grain == "day":
            return utc_date(value)
        if self.grain == "hour":
            return utc_timestamp_ntz(utc_hour(value))
        return (
            folder_name_expr(value)
            if self.grain == "value"
            else F.pmod(F.xxhash64(value.cast("string")), self.parts)
        )


Layout = Sequence[PartitionField]


def partition_columns(layout: Layout) -> dict[str, Column]:
    """Map each partition column name in a layout to the expression that derives it."""
    return {field.name: field.of(F.col(field.source)) for field in layout}


def partition_names(rows: DataFrame, layout: Layout) -> set[str]:
    """Return the distinct partitions of `rows` as unescaped name=value paths."""
    segments = [
        F.concat(
            F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION))
        )
        for name, value in partition_columns(layout).items()
    ]
    return {
        name
        for (name,) in rows.select(F.concat_ws("/", *segments)).distinct().collect()
    }


def may_overlap_time_range(
    partition: str, layout: Layout, column: str, start: datetime, end: datetime | None
) -> bool:
    """Return whether a partition path may contain rows with `column` between `start` and `end`.

    ISO timestamps sort lexicographically, so they are compared as strings.
    """
    for field, segment in zip(layout, partition.split("/")):
        if field.source == column and (
            width := {"day": 10, "hour": 13}.get(field.grain)
        ):
            lower, upper = (
                bound and bound.astimezone(UTC).isoformat(" ")[:width]
                for bound in (start, end)
            )
            if (
                not lower
                <= (value := segment.partition("=")[2][:width])
                <= (upper or value)
            ):
                return False
    return True


def write_parquet(
    rows: DataFrame, path: str, layout: Layout = (), rows_per_file: int | None = None
) -> None:
    """Write rows as Parquet to `path`, which must not already exist."""
    partition_cols = partition_columns(layout)
    with writing(
        rows.withColumns(partition_cols), gather_by=list(partition_cols)
    ) as writer:
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.partitionBy(*partition_cols).parquet(path)


def write_parts(
    rows: DataFrame,
    path: str,
    label: str,
    layout: Layout = (),
    keep_label: bool = True,
    gather: bool = True,
    buckets: BucketSpec | None = None,
) -> dict[str, str]:
    """Write rows partitioned by the `label` column in one job, and return the subfolder paths keyed by `folder_name`.

    Labels identify units of work, such as days, batches or stages, so their cardinality is low. Set `gather=False` to
    skip the shuffle when each task already has only a few labels or buckets. Rows with a layout are always rebalanced.
    """
    is_path_safe = isinstance(rows.schema[label].dataType, DateType | IntegralType)
    partition_cols = {
        _LABEL_COLUMN: F.col(label) if is_path_safe else folder_name_expr(F.col(label)),
        **partition_columns(layout),
    }
    labelled_df = (
        rows.withColumns(partition_cols)
        if keep_label
        else rows.withColumns(partition_cols).drop(label)
    )
    if buckets:
        buckets.write(
            buckets.deal(labelled_df) if gather else labelled_df, path, [_LABEL_COLUMN]
        )
    else:
        with writing(
            labelled_df, gather_by=list(partition_cols) if gather or layout else ()
        ) as writer:
            writer.partitionBy(*partition_cols).parquet(path)
    return {
        name.removeprefix(f"{_LABEL_COLUMN}="): f"{path}/{name}"
        for name in register_written_subfolders(rows.sparkSession, path)
    }


def count_parts(spark: SparkSession, paths: Sequence[str]) -> dict[str, int]:
    """Count rows per label in subfolders written by `write_parts`, reading only the Parquet footers."""
    footer_session = session_with(spark, _FOOTER_COUNT_SETTINGS)
    counts = Counter()
    schema = StructType().add(_LABEL_COLUMN, StringType())
    for base_path, parts in groupby(
        sorted(paths), key=lambda path: path.rpartition("/")[0]
    ):
        for label, count in (
            _read(footer_session, list(parts), schema, basePath=base_path)
            .groupBy(_LABEL_COLUMN)
            .count()
            .collect()
        ):
            counts[label or _NULL_PARTITION] += count
    return dict(counts)


def count_rows(spark: SparkSession, paths: Sequence[str], schema: StructType) -> int:
    """Count the rows that `read_parquet` would return, reading only the Parquet footers."""
    return (
        read_parquet(session_with(spark, _FOOTER_COUNT_SETTINGS), paths, schema).count()
        if paths
        else 0
    )


def _read(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options: bool | str
) -> DataFrame:
    """Read Parquet paths with capped partition discovery parallelism.

    By default Spark launches one listing task per folder, and the task overhead exceeds the cost of the listing.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    with default_settings(spark, settings):
        return scale_shuffle_partitions(
            spark.read.schema(schema).options(**options).parquet(*paths)
        )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read folders written by this module in one scan. They may mix layouts and use earlier versions of `schema`."""
    return resolve_renamed_columns(
        _read(spark, paths, to_storage_schema(schema), recursiveFileLookup=True), schema
    )


def read_time_range(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    layout: Layout,
    column: str,
    start: datetime,
    end: datetime | None = None,
) -> DataFrame:
    """Read rows with `start <= column < end` from folders that share a layout, pruning partitions outside the range."""
    read_schema = columns(
        to_storage_schema(schema), **{field.name: field.data_type for field in layout}
    )
    df = _read(spark, paths, read_schema, ignoreInvalidPartitionPaths=True)
    min_time = F.lit(start)
    max_time = None if end is None else F.lit(end - timedelta(microseconds=1))
    bounds = [(column, min_time, max_time)] + [
        (
            field.name,
            field.of(min_time),
            None if max_time is None else field.of(max_time),
        )
        for field in layout
        if field.source == column and field.grain in ("day", "hour")
    ]
    for name, lower, upper in bounds:
        df = df.filter(
            F.col(name) >= lower if upper is None else F.col(name).between(lower, upper)
        )
    return resolve_renamed_columns(df, schema)


def stream_parquet(
    spark: SparkSession, inbox: str, schema: StructType, **options: object
) -> DataFrame:
    """Stream Parquet files arriving in `inbox` or its name=value partitions, oldest first."""
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(inbox)
        .select(*schema.names)
    )
