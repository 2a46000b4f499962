"""Parse raw payment feed lines into typed events, recording a failure reason for every invalid line."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions.json_values import json_number, json_type, with_json_object
from tallylake.functions.times import parse_instant
from tallylake.jobs import job
from tallylake.session import cached
from tallylake.sizing import repartition_small_scan
from tallylake.sources.folders import scratch_folder, work_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.json_files import (
    digest_days,
    list_days,
    read_daily_lines,
    write_daily_lines,
)
from tallylake.sources.parquet import PartitionField
from tallylake.tables.versioned import VersionedTable

_TIMESTAMP_COLUMNS = ("event_timestamp", "ingested_at")
# Read schema for a feed line. Timestamps are read as strings and the amount as a variant, so an invalid value can be
# distinguished from a missing one and does not affect the parsing of other fields.
_LINE_FIELDS = {
    name: "variant" if name == "amount" else "string" for name in schemas.EVENT.names
}
_LINE_FORMAT = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming (dt, line) rows into deliveries with `line`, `reason` and `rejected` columns.

    Blank lines are dropped. Lines that are not JSON objects or lack an event or transaction ID are rejected. Lines
    with an unparseable timestamp or amount also get a reason, but load with a null in that field. `line` is null
    unless `reason` is set.
    """
    raw = with_json_object(
        lines.select("dt", "line").filter(F.col("line").rlike(r"\S")),
        "raw",
        "line",
        _LINE_FIELDS,
    )
    casts = {
        "amount": json_number("raw.amount"),
        **{name: parse_instant(f"raw.{name}") for name in _TIMESTAMP_COLUMNS},
    }
    events = raw.select("raw.*", "*").withColumns(casts)

    has_bad_timestamp = F.expr(
        " OR ".join(
            f"raw.{name} IS NOT NULL AND {name} IS NULL" for name in _TIMESTAMP_COLUMNS
        )
    )
    reason = (
        F.when(F.isnull("raw"), "not_json_object")
        .when(F.isnull("event_id"), "no_event_id")
        .when(F.isnull("transaction_id"), "no_transaction_id")
        .when(has_bad_timestamp, "bad_time")
        .when(F.isnull("amount") & (json_type("raw.amount") != "null"), "bad_amount")
    )
    return events.withColumn("reason", reason).selectExpr(
        *schemas.DELIVERY.names,
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
        "event_id IS NULL OR transaction_id IS NULL AS rejected",
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Validate typed deliveries, rejecting those without a transaction ID.

    The output has the same columns as `parse_and_validate_lines`.
    """
    is_rejected = F.isnull("transaction_id")
    return deliveries.select(
        *schemas.DELIVERY.names,
        F.when(
            is_rejected, F.to_json(F.struct(*schemas.EVENT.names), _LINE_FORMAT)
        ).alias("line"),
        F.when(is_rejected, "no_transaction_id").alias("reason"),
        is_rejected.alias("rejected"),
    )


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the deliveries that were not rejected."""
    return validated.filter("NOT rejected").select(*schemas.DELIVERY.names)


def select_quarantined(validated: DataFrame) -> DataFrame:
    """Return the lines to quarantine: those with a validation failure reason."""
    return validated.filter("reason IS NOT NULL").select(
        *schemas.QUARANTINED_LINE.names
    )


def find_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Validate raw (dt, line) rows and return the lines to quarantine.

    The `inline` generator blocks predicate pushdown between the two steps. Without it, Catalyst copies all the
    validation expressions into the filter, which makes the generated method too large for the JVM to compile.
    """
    return select_quarantined(
        parse_and_validate_lines(lines).select(
            F.inline(F.array(F.struct(*schemas.QUARANTINED_LINE.names)))
        )
    )


def profile_feed_fields(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last date seen for each top-level field and JSON type in the feed."""
    objects = with_json_object(lines, "object", "line").select("dt", "object")
    # A duplicate key within a line is counted once, using its first value.
    fields = objects.withColumn(
        "field", F.explode_outer(F.array_distinct(F.map_keys("object")))
    )
    field_types = fields.select(
        "dt", "field", json_type(F.col("object")[F.col("field")]).alias("json_type")
    )
    field_stats = field_types.groupBy("field", "json_type").agg(
        F.count("field").alias("line_count"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
    return field_stats.filter("line_count > 0")


class Feed(Protocol):
    """A source of daily delivery batches."""

    @property
    def days(self) -> Sequence[date]:
        """The dates with input data, in ascending order."""

    def digests(self, days: Sequence[date]) -> dict[date, int]:
        """Return a digest for each given day that changes when input is added to that day."""

    def screened(self, days: Sequence[date]) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the validated rows for the given days.

        The rows have the output schema of `parse_and_validate_lines` and are cheap to reread within the context.
        """


@dataclass
class JsonFeed:
    """A feed backed by JSON Lines files in dt=YYYY-MM-DD partitions."""

    spark: SparkSession
    root: str

    @classmethod
    def from_lines(cls, lines: DataFrame) -> JsonFeed:
        """Create a feed by writing (dt, line) rows to daily partitions in a scratch folder."""
        root = scratch_folder(lines.sparkSession)
        write_daily_lines(lines, root)
        return cls(lines.sparkSession, root)

    @property
    def days(self) -> list[date]:
        return list_days(self.spark, self.root)

    def digests(self, days: Sequence[date]) -> dict[date, int]:
        return digest_days(self.spark, self.root, days)

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the lines for the given days and apply `parse_and_validate_lines`."""
        return parse_and_validate_lines(read_daily_lines(self.spark, self.root, days))

    def screened(self, days: Sequence[date]) -> AbstractContextManager[DataFrame]:
        return cached(self.read(days))


@dataclass
class TableFeed:
    """A feed backed by a DataFrame of typed deliveries with a `dt` column."""

    deliveries: DataFrame

    @cached_property
    def _rows_per_day(self) -> dict[date, int]:
        return dict(self.deliveries.groupBy("dt").count().collect())

    @property
    def days(self) -> list[date]:
        return sorted(self._rows_per_day)

    def digests(self, days: Sequence[date]) -> dict[date, int]:
        return {day: self._rows_per_day[day] for day in days}

    def screened(self, days: Sequence[date]) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            validate_deliveries(self.deliveries.filter(F.col("dt").isin(*days)))
        )


@job
def read_payment_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 1, 19),
    last_day: date = date(2026, 1, 22),
) -> DataFrame:
    """Read a range of daily JSON partitions as typed events, keeping a stable schema as new fields appear."""
    feed = JsonFeed.from_lines(read_input(spark, data_dir, "payment_lines"))
    return select_accepted(
        feed.read([day for day in feed.days if first_day <= day <= last_day])
    )


@job
def payment_line_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write rejected or partially parsed feed lines to a date-partitioned quarantine table, and return them."""
    quarantined = find_quarantined_lines(
        repartition_small_scan(read_input(spark, data_dir, "payment_lines"))
    )
    root = f"{work_folder(spark, output)}/quarantine"
    return VersionedTable.create_as(
        quarantined, root, [PartitionField("dt", "value")]
    ).read()


@job
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields and types appear in the raw feed and when, to detect upstream schema drift."""
    field_stats = profile_feed_fields(
        repartition_small_scan(read_input(spark, data_dir, "payment_lines"))
    )
    return field_stats.withColumn(
        "in_base_schema", F.col("field").isin(schemas.BASE_EVENT.names)
    )
