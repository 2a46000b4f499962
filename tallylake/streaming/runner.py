"""Utilities for running a sink on a file stream and replaying a stored table as a file stream."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallylake.session import default_settings
from tallylake.sizing import MIB, repartition_small_scan
from tallylake.sources import parquet
from tallylake.sources.folders import (
    exists,
    move_owned_folder,
    new_folder_path,
    delete_owned_folder,
    register_written_subfolders,
)
from tallylake.sources.json_files import write_daily_lines
from tallylake.tables.maintenance import compact_files
from tallylake.tables.merged import MergeOnReadTable
from tallylake.tables.versioned import Folder, VersionedTable

BATCHES_PER_COMPACTION = 64
_COMPACTED_FILE_BYTES = 128 * MIB
_MIN_ROWS_PER_FILE = 10_000


class Sink(ABC):
    """Base class for sinks that apply micro-batches to tables under `root`, which also holds the checkpoint.

    `INPUT` is the required input schema. `dt` comes last to match where Spark places it when it is discovered as a
    partition column.
    """

    INPUT: ClassVar[StructType]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @abstractmethod
    def apply(self, batch_df: DataFrame, number: int) -> None:
        """Process one micro-batch. After a failure, Spark retries with the same rows and batch ID (`number`)."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the sink's current output."""

    def watch(self, inbox: str, **options: object) -> DataFrame:
        """Stream files arriving under `inbox`. Options such as `maxFilesPerTrigger` are passed to Spark's reader."""
        return parquet.stream_parquet(self.spark, inbox, self.INPUT, **options)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume a query on any stream matching `INPUT`. Without a trigger, it runs until stopped."""
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.root}/progress"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: str, **options: object) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(self.watch(inbox, **options), availableNow=True).awaitTermination()


def is_batch_pending(table: VersionedTable, number: int) -> bool:
    """Return whether a micro-batch is still uncommitted, based on the table's `micro_batch` property."""
    return number > table.head.properties.get("micro_batch", -1)


def commit_batch(table: VersionedTable, staged_folder: Folder, number: int) -> None:
    """Append a micro-batch's staged folder, compacting small files every `BATCHES_PER_COMPACTION` batches."""
    table.add(staged_folder, micro_batch=number)
    if (number + 1) % BATCHES_PER_COMPACTION == 0:
        compact_files(table, _COMPACTED_FILE_BYTES)


def append_once(table: VersionedTable, rows: DataFrame, number: int) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if is_batch_pending(table, number):
        commit_batch(table, table.write(rows), number)


def upsert_once(table: MergeOnReadTable, rows: DataFrame, number: int) -> None:
    """Upsert a micro-batch idempotently, skipping it if it is already committed."""
    if is_batch_pending(table.stored, number):
        table.upsert(rows, micro_batch=number)


def _deliver_waves(
    spark: SparkSession,
    waves: Iterable[Mapping[str, str]],
    sink_cls: type[Sink],
    root: str,
) -> DataFrame:
    """Move each wave's folders into the inbox and process them with a new sink that resumes from the checkpoint.

    Folders delivered by an earlier run are skipped, so an interrupted replay can resume.
    """
    for wave in waves:
        for name, folder in wave.items():
            if exists(spark, f"{root}/inbox/{name}"):
                delete_owned_folder(spark, folder)
            else:
                move_owned_folder(spark, folder, f"{root}/inbox/{name}")
        sink_cls(spark, root).catch_up(f"{root}/inbox")
    return sink_cls(spark, root).read()


def replay_table(
    rows: DataFrame, order_col: Column, sink_cls: type[Sink], root: str, num_waves: int
) -> DataFrame:
    """Replay rows through a sink as a Parquet file stream, and return the sink's output.

    The integer `order_col` is split into `num_waves` equal ranges, each written with enough files to use all cores.
    """
    spark = rows.sparkSession
    lower, upper, row_count = rows.agg(
        F.min(order_col), F.max(order_col), F.count("*")
    ).first()
    wave = (
        F.floor((order_col - lower) / (upper - lower + 1) * num_waves)
        if row_count
        else F.lit(0)
    )
    replay_df = repartition_small_scan(rows).select(
        *sink_cls.INPUT.names, wave.alias("wave")
    )
    rows_per_file = max(
        row_count // (num_waves * spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    with default_settings(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
        paths = parquet.write_parts(
            replay_df,
            new_folder_path(root, "outbox"),
            "wave",
            keep_label=False,
            gather=False,
        )
    return _deliver_waves(
        spark,
        ({f"wave={number}": paths[number]} for number in sorted(paths, key=int)),
        sink_cls,
        root,
    )


def replay_lines(
    lines_df: DataFrame, sink_cls: type[Sink], root: str, num_waves: int
) -> DataFrame:
    """Replay (dt, line) rows through a sink as date-partitioned JSON Lines. See `replay_table`."""
    staging_path = new_folder_path(root, "outbox")
    write_daily_lines(lines_df, staging_path)
    days = register_written_subfolders(lines_df.sparkSession, staging_path)
    size = max(1, -(-len(days) // num_waves))
    waves = (
        {day: f"{staging_path}/{day}" for day in days[start : start + size]}
        for start in range(0, len(days), size)
    )
    return _deliver_waves(lines_df.sparkSession, waves, sink_cls, root)
