"""Readers and writers for date-partitioned JSON Lines and multiline JSON documents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.schemas import FEED_LINE
from tallylake.session import create_small_dataframe
from tallylake.sizing import scale_shuffle_partitions
from tallylake.sources.folders import list_names
from tallylake.sources.writers import writing


def write_daily_lines(lines_df: DataFrame, root: str) -> None:
    """Append (dt, line) rows to the dt=YYYY-MM-DD partitions under `root`. Large partitions get multiple files."""
    with writing(lines_df.select("dt", "line"), gather_by=["dt"]) as writer:
        writer.mode("append").partitionBy("dt").text(root)


def list_days(spark: SparkSession, root: str) -> list[date]:
    """Return the sorted partition dates under `root`."""
    return [
        date.fromisoformat(name.removeprefix("dt="))
        for name in list_names(spark, root)
        if name.startswith("dt=")
    ]


def digest_days(
    spark: SparkSession, root: str, days: Sequence[date]
) -> dict[date, int]:
    """Hash each day's file names, sizes and modification times without opening the files. The partitions must exist."""
    if not days:
        return {}
    files_df = (
        spark.read.format("binaryFile")
        .option("basePath", root)
        .load([f"{root}/dt={day}" for day in days])
    )
    day = F.regexp_extract("path", r".*/dt=([\d-]+)/", 1)
    file_name = F.substring_index("path", "/", -1)
    digests = dict(
        files_df.groupBy(day)
        .agg(F.bit_xor(F.xxhash64(file_name, "length", "modificationTime")))
        .collect()
    )
    return {day: digests.get(str(day), 0) for day in days}


def read_daily_lines(spark: SparkSession, root: str, days: Sequence[date]) -> DataFrame:
    """Read (dt, line) rows from the given date partitions, which must exist. Other partitions are not listed."""
    if not days:
        return create_small_dataframe(spark, [], FEED_LINE)
    reader = spark.read.schema("line string, dt date").option("basePath", root)
    return scale_shuffle_partitions(
        reader.text([f"{root}/dt={day}" for day in days], lineSep="\n")
    ).select("dt", "line")


def stream_daily_lines(spark: SparkSession, root: str, **options: object) -> DataFrame:
    """Stream (dt, line) rows from files arriving in the date partitions under `root`."""
    reader = spark.readStream.schema("line string, dt date").options(**options)
    return reader.text(root, lineSep="\n").select("dt", "line")


def write_documents(df: DataFrame, path: str, rows_per_document: int = 10_000) -> None:
    """Write rows as one multiline JSON array per file, omitting null fields.

    Multiline JSON is not splittable, so each task's rows are chunked into documents of at most `rows_per_document`.
    Rows are sorted first to keep the chunk boundaries deterministic across task retries.
    """
    json_df = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "true"}).alias("json")
    )
    json_df = json_df.withColumn("order", F.xxhash64("json")).sortWithinPartitions(
        "order"
    )
    json_df = json_df.withColumn(
        "document", F.expr(f"monotonically_increasing_id() DIV {rows_per_document}")
    )
    body = F.array_join(F.collect_list("json"), ",\n  ")
    documents_df = json_df.groupBy("document").agg(
        F.concat(F.lit("[\n  "), body, F.lit("\n]")).alias("text")
    )
    with writing(documents_df.select("text")) as writer:
        writer.option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline JSON documents with schema inference, failing on malformed input."""
    return spark.read.json(path, multiLine=True, mode="FAILFAST")
