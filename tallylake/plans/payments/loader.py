"""Daily incremental load: append new events to the log and upsert each transaction's latest event into the state.

Days are committed individually and in order, but the days in a pass are prepared by the same few Spark jobs. A
one-month backfill therefore scans the input and the stored keys once rather than thirty times, and never rewrites the
state for a single day. Both writes are idempotent, so any day can be replayed. Days whose files changed are reloaded.

The log is bucketed by event ID and the state by transaction ID, so a load shuffles only the incoming rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.schema import add_columns
from tallylake.plans.payments import model
from tallylake.plans.payments.feed import Feed, select_accepted, select_quarantined
from tallylake.schemas import DATE, INT, LONG, STRING, columns
from tallylake.session import run_concurrently, create_small_dataframe
from tallylake.sources.buckets import BucketSpec
from tallylake.tables.keyed import read_candidate_rows
from tallylake.tables.merged import MergeOnReadTable
from tallylake.tables.versioned import Folder, VersionedTable

logger = logging.getLogger(__name__)

# Each state row stores its source delivery and the number of manual corrections since, so that replaying that day
# or an earlier one cannot overwrite it.
STORED_STATE = columns(schemas.STATE, dt=DATE, event_id=STRING, correction_no=INT)
_STORED_ORDER = ("dt", "correction_no", "last_updated_at", "event_id")
LOAD_STATUS = columns(
    dt=DATE,
    outcome=STRING,
    lines_read=LONG,
    lines_rejected=LONG,
    events_logged=LONG,
    transactions_inserted=LONG,
    transactions_updated=LONG,
    error=STRING,
    attempt=LONG,
)


class DayStatus(NamedTuple):
    """Outcome of a day's load attempt ('loaded', 'missing' or 'failed'), with counts covering all loads of that day."""

    dt: date
    outcome: str
    lines_read: int = 0
    lines_rejected: int = 0
    events_logged: int = 0
    transactions_inserted: int = 0
    transactions_updated: int = 0
    error: str | None = None

    def __str__(self) -> str:
        if self.outcome != "loaded":
            return f"{self.dt} {self.outcome}: {self.error or 'there is no input'}"
        return (
            f"{self.dt} loaded: {self.lines_read} lines, {self.lines_rejected} rejected; {self.events_logged} events "
            f"logged; {self.transactions_inserted} transactions inserted, {self.transactions_updated} updated"
        )


class _DayProgress(NamedTuple):
    """A loaded day's checkpoint in the state table properties: input digest, commit version and counts."""

    digest: int | None = None
    version: int = 0
    counts: Sequence[int] = ()


def state_table(table: VersionedTable) -> MergeOnReadTable:
    """Wrap a `STORED_STATE` table so that reads keep each transaction's latest event from its latest day."""
    return MergeOnReadTable(
        table, model.KEY, partial(latest_per_key, order_by=_STORED_ORDER)
    )


def open_state(spark: SparkSession, root: str) -> MergeOnReadTable:
    """Open the `DailyLoader` state table under `root` without creating, modifying or copying anything."""
    return state_table(VersionedTable.open(spark, f"{root}/state"))


def read_state(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """Read the state table under `root` in place, at `version` or by default the latest version."""
    return open_state(spark, root).read(version).select(*schemas.STATE.names)


class DailyLoader:
    """Maintains the `event_log`, `state`, `quarantine` and `load_status` tables under one root directory.

    Tables are created if missing and opened otherwise, and they store all load progress. `buckets` applies only to new
    tables and sets the number of tasks a load can run on them. It defaults to the cluster's core count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        days_per_pass: int = 31,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.days_per_pass = days_per_pass
        log_buckets, state_buckets = (
            BucketSpec.for_cluster(spark, key, buckets)
            for key in ("event_id", *model.KEY)
        )
        create = partial(VersionedTable.create, spark)
        self.log = create(
            f"{root}/event_log",
            schemas.BASE_EVENT,
            buckets=log_buckets,
            events_per_day={},
        )
        self.state = state_table(
            create(f"{root}/state", STORED_STATE, buckets=state_buckets, loaded_days={})
        )
        self.quarantine = create(f"{root}/quarantine", schemas.QUARANTINED_LINE)
        self.status = create(f"{root}/load_status", LOAD_STATUS, state_version=0)

    @property
    def loaded_days(self) -> set[date]:
        """The days committed to both the log and the state."""
        return set(
            map(date.fromisoformat, self.state.stored.head.properties["loaded_days"])
        )

    def start_from(self, log: DataFrame, state: DataFrame) -> None:
        """Bootstrap the bucketed tables by copying an existing log and state, skipping any table that is not empty."""
        self.log.evolve(
            add_columns(
                self.log.head.schema,
                (f for f in schemas.BANK_FIELDS if f.name in log.columns),
            )
        )
        copies = ((self.log, log), (self.state.stored, state))
        run_concurrently(
            self.spark,
            *(
                partial(table.append, df)
                for table, df in copies
                if not table.head.folders
            ),
        )

    def attach(self, log_path: str, state_path: str) -> None:
        """Call `start_from` with a log and state read from Parquet. The source files are never modified or deleted."""
        self.start_from(
            *(
                self.spark.read.option("mergeSchema", True).parquet(path)
                for path in (log_path, state_path)
            )
        )

    def load(
        self,
        feed: Feed,
        dates: Iterable[date] | None = None,
        replay: bool = False,
        keep_going: bool = False,
    ) -> list[DayStatus]:
        """Load the given dates (by default, all days in the feed), then store and return a status for each.

        A loaded day with unchanged input is skipped unless `replay` is set, while a day with a new file is reloaded.
        A day without input is marked 'missing'. An unreadable day aborts the load once the preceding days are
        committed. With `keep_going`, it is marked 'failed' and the load continues.
        """
        available = set(feed.days)
        requested = available if dates is None else set(dates)
        statuses = {
            day: DayStatus(day, "missing")
            for day in requested - available - self.loaded_days
        }
        # Compute digests before reading any input, so that the next load detects files that arrive during this one.
        digests = feed.digests(sorted(requested & available))
        days = [
            day
            for day, digest in digests.items()
            if replay or digest != self._progress(day).digest
        ]
        passes = [
            days[start : start + self.days_per_pass]
            for start in range(0, len(days), self.days_per_pass)
        ]
        try:
            while passes:
                pass_days = passes.pop(0)
                self.state.compact_if_due()
                try:
                    for status in self._load_pass(
                        feed, {day: digests[day] for day in pass_days}
                    ):
                        statuses[status.dt] = status
                except (PySparkException, Py4JJavaError) as error:
                    if len(pass_days) > 1:
                        logger.warning(
                            "loading %s to %s one by one, after: %s",
                            pass_days[0],
                            pass_days[-1],
                            error,
                        )
                        passes[:0] = [[day] for day in pass_days]
                        continue
                    statuses[pass_days[0]] = DayStatus(
                        pass_days[0], "failed", error=str(error)
                    )
                    if not keep_going:
                        raise
        finally:
            self._record(statuses)
        return sorted(statuses.values())

    def load_log(
        self, feed: Feed, days: Sequence[date], parsed_lines: DataFrame | None = None
    ) -> None:
        """Write the given days to the quarantine table and the log without updating the state.

        Callers already inside `feed.screened(days)` can pass its rows as `parsed_lines` to avoid parsing them again.
        """
        with (
            feed.screened(days) if parsed_lines is None else nullcontext(parsed_lines)
        ) as df:
            self._write_log(df, days, _count_lines_by_day(df))

    def report(self) -> DataFrame:
        """Return the stored status of the latest load attempt for each day."""
        return latest_per_key(self.status.read(), ["dt"], ["attempt"]).drop("attempt")

    def commit_state(
        self, status: DayStatus, digest: int, upserts: Sequence[Folder]
    ) -> None:
        """Finalize a day by publishing its upserts and marking it as loaded in a single commit."""
        head = self.state.stored.head
        progress = _DayProgress(digest, head.number + 1, status[2:-1])
        self.state.stored.add(
            *upserts,
            loaded_days={**head.properties["loaded_days"], str(status.dt): progress},
        )

    def _progress(self, day: date) -> _DayProgress:
        return _DayProgress(
            *self.state.stored.head.properties["loaded_days"].get(str(day), ())
        )

    def _noted_status(self, day: date) -> DayStatus:
        return DayStatus(day, "loaded", *self._progress(day).counts)

    def _load_pass(self, feed: Feed, digests: dict[date, int]) -> Iterator[DayStatus]:
        """Write log and state files concurrently, but commit the state last so that it is never ahead of the log."""
        days = list(digests)
        with feed.screened(days) as parsed_lines:
            line_counts = _count_lines_by_day(parsed_lines)
            _, (upserts, upsert_counts) = run_concurrently(
                self.spark,
                lambda: self._write_log(parsed_lines, days, line_counts),
                lambda: self._prepare_upserts(
                    select_accepted(parsed_lines),
                    _count_accepted_lines(line_counts, days),
                ),
            )
        for day in days:
            day_counts = (
                (line_counts[day].lines, line_counts[day].rejected)
                if day in line_counts
                else (0, 0)
            )
            events_logged = self.log.head.properties["events_per_day"].get(str(day), 0)
            upsert_count, new_count = upsert_counts.get(day, (0, 0))
            insert_count = min(
                self._noted_status(day).transactions_inserted + new_count, upsert_count
            )
            status = DayStatus(
                day,
                "loaded",
                *day_counts,
                events_logged,
                insert_count,
                upsert_count - insert_count,
            )
            self.commit_state(
                status, digests[day], [upserts[str(day)]] if str(day) in upserts else []
            )
            yield status

    def _write_log(
        self,
        parsed_lines: DataFrame,
        days: Sequence[date],
        line_counts: dict[date, Row],
    ) -> None:
        """Quarantine invalid lines and append new events to the log."""
        run_concurrently(
            self.spark,
            lambda: self.quarantine.replace_parts(
                select_quarantined(parsed_lines), "dt", map(str, days)
            ),
            lambda: self._log_events(select_accepted(parsed_lines), days, line_counts),
        )

    def _log_events(
        self, events: DataFrame, days: Sequence[date], line_counts: dict[date, Row]
    ) -> None:
        """Append new events, adding the bank columns to the log schema just before whichever day first fills them."""
        first_bank_day = min(
            (day for day, counts in line_counts.items() if counts.with_bank_fields),
            default=None,
        )
        evolved_schema = add_columns(self.log.head.schema, schemas.BANK_FIELDS)
        if first_bank_day is not None and evolved_schema != self.log.head.schema:
            self._append_unseen(
                events, [day for day in days if day < first_bank_day], line_counts
            )
            self.log.evolve(evolved_schema)
            days = [day for day in days if day >= first_bank_day]
        self._append_unseen(events, days, line_counts)

    def _append_unseen(
        self, events: DataFrame, days: Sequence[date], line_counts: dict[date, Row]
    ) -> None:
        """Commit each day's new events together with its event count, so that counts survive an interrupted load."""
        if not days:
            return
        batch = events.filter(F.col("dt").between(min(days), max(days)))
        new_events = model.events_to_log(
            self.log, batch, _count_accepted_lines(line_counts, days)
        )
        partitions = self.log.write_parts(
            new_events.select(*self.log.head.schema.names, "dt"), "dt", gather=False
        )
        added_counts = self.log.count_parts(partitions.values())
        for day, folder in partitions.items():
            counts = self.log.head.properties["events_per_day"]
            self.log.add(
                folder,
                events_per_day={**counts, day: counts.get(day, 0) + added_counts[day]},
            )

    def _prepare_upserts(
        self, events: DataFrame, batch_size: int
    ) -> tuple[dict[str, Folder], dict[date, tuple[int, int]]]:
        """Write each day's upserts to an uncommitted folder, and count total and new transactions per day."""
        table = self.state.stored
        partitions = table.write_parts(
            model.to_state_rows(
                model.get_latest_daily_deliveries(events), "dt", "event_id"
            ),
            "dt",
        )

        existing_keys = (
            read_candidate_rows(table, events, batch_size)
            .select(*model.KEY)
            .distinct()
            .withColumn("known", F.lit(True))
        )
        incoming_keys = (
            table.read_buckets(partitions.values())
            .select(*model.KEY, "dt")
            .join(existing_keys, list(model.KEY), "left")
        )
        is_new = F.isnull("known") & (
            F.row_number().over(Window.partitionBy(*model.KEY).orderBy("dt")) == 1
        )
        counts = (
            incoming_keys.withColumn("new", is_new)
            .groupBy("dt")
            .agg(F.count("*"), F.count_if("new"))
        )
        return partitions, {
            day: (upsert_count, new_count)
            for day, upsert_count, new_count in counts.collect()
        }

    def _record(self, statuses: dict[date, DayStatus]) -> None:
        """Store the given statuses, plus those of any days that a crashed load committed but did not report."""
        reported_version = self.status.head.properties["state_version"]
        unreported = {
            day
            for day in self.loaded_days
            if self._progress(day).version > reported_version
        } - statuses.keys()
        if not (
            pending := sorted(
                [*map(self._noted_status, unreported), *statuses.values()]
            )
        ):
            return
        for status in pending:
            logger.log(
                logging.INFO if status.outcome == "loaded" else logging.WARNING,
                "%s",
                status,
            )
        df = create_small_dataframe(
            self.spark,
            [(*status, self.status.head.number + 1) for status in pending],
            LOAD_STATUS,
        )
        self.status.append(df.coalesce(1), state_version=self.state.stored.head.number)


def _count_lines_by_day(parsed_lines: DataFrame) -> dict[date, Row]:
    """Count total lines, rejected lines and accepted lines with a bank field for each day."""
    has_bank_field = (
        ~F.col("rejected") & F.coalesce(*schemas.BANK_FIELDS.names).isNotNull()
    )
    daily_counts = parsed_lines.groupBy("dt").agg(
        F.count("*").alias("lines"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(has_bank_field).alias("with_bank_fields"),
    )
    return {row.dt: row for row in daily_counts.collect()}


def _count_accepted_lines(line_counts: dict[date, Row], days: Sequence[date]) -> int:
    """Count accepted lines across the given days. Days with only blank lines are absent from `line_counts`."""
    return sum(
        line_counts[day].lines - line_counts[day].rejected
        for day in days
        if day in line_counts
    )
