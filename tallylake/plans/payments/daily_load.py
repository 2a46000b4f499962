"""End-to-end daily load jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.jobs import job
from tallylake.operators.audits import fingerprint, require_equal
from tallylake.operators.joins import filter_by_keys
from tallylake.operators.schema import conform_to_schema
from tallylake.plans.payments import model
from tallylake.plans.payments.feed import JsonFeed, TableFeed
from tallylake.plans.payments.loader import DailyLoader, DayStatus, read_state
from tallylake.plans.payments.settlement import settle
from tallylake.session import cached
from tallylake.sources.buckets import estimate_bucket_count
from tallylake.sources.folders import delete_owned_folder, work_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.sources.json_files import write_daily_lines
from tallylake.tables.versioned import Folder


def days_between(first: date, last: date) -> list[date]:
    """Return the dates from `first` to `last`, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def _create_loader(
    spark: SparkSession, data_dir: str, output: str | None, *inputs: str
) -> DailyLoader:
    """Create a loader, estimating the bucket count for any new tables from the named inputs."""
    num_buckets = estimate_bucket_count(
        *(read_input(spark, data_dir, name) for name in inputs)
    )
    return DailyLoader(spark, work_folder(spark, output), buckets=num_buckets)


@contextmanager
def _temporary_json_feed(
    spark: SparkSession, data_dir: str, table: str = "payment_lines"
) -> Iterator[JsonFeed]:
    """Yield the stored lines as a feed of daily JSON Lines partitions, deleting the files on exit."""
    feed = JsonFeed.from_lines(read_input(spark, data_dir, table))
    try:
        yield feed
    finally:
        delete_owned_folder(spark, feed.root)


class _SimulatedCrash(Exception):
    """Raised to simulate a process crash during a recovery test."""


class _CrashingLoader(DailyLoader):
    """A loader that crashes on `stop_day`, after the event log write but before the state commit."""

    def __init__(self, spark: SparkSession, root: str, stop_day: date) -> None:
        super().__init__(spark, root)
        self.stop_day = stop_day

    def commit_state(
        self, status: DayStatus, digest: int, upserts: Sequence[Folder]
    ) -> None:
        if status.dt == self.stop_day:
            raise _SimulatedCrash
        super().commit_state(status, digest, upserts)


def _check_replay_is_idempotent(
    loader: DailyLoader, feed: TableFeed, day: date
) -> None:
    """Replay a day, and fail if the event log grows or any of that day's transactions changes.

    Committed folders are immutable, so log folders retained by the replay need no counting. Retained state folders
    are scanned once for the day's transactions, and the result is reused on both sides of the comparison.
    """
    deliveries = feed.deliveries.filter(F.col("dt") == day)
    event_log, state = loader.log, loader.state.stored
    old_log_folders = set(event_log.head.folders)
    old_state_folders = set(state.head.folders)
    loader.load(feed, [day], replay=True)
    new_log_folders = set(event_log.head.folders)
    new_state_folders = set(state.head.folders)

    def read_state_rows(folders: set[Folder]) -> DataFrame:
        return filter_by_keys(
            state.read_folders(sorted(folders)), deliveries, model.KEY
        )

    def summarize_snapshot(
        shared_rows: DataFrame, log_folders: set[Folder], state_folders: set[Folder]
    ) -> tuple:
        log_row_count = (
            event_log.read_folders(log_folders).count() if log_folders else 0
        )
        state_rows = (
            shared_rows.union(read_state_rows(state_folders))
            if state_folders
            else shared_rows
        )
        return log_row_count, fingerprint(loader.state.merge(state_rows))

    with cached(read_state_rows(old_state_folders & new_state_folders)) as shared_rows:
        before = summarize_snapshot(
            shared_rows,
            old_log_folders - new_log_folders,
            old_state_folders - new_state_folders,
        )
        after = summarize_snapshot(
            shared_rows,
            new_log_folders - old_log_folders,
            new_state_folders - old_state_folders,
        )
    require_equal(f"log and state after a replay of {day}", after, before)


@job
def daily_payment_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the daily JSON files into the event log and the transaction state, and return the stored state."""
    loader = _create_loader(spark, data_dir, output, "payment_lines")
    with _temporary_json_feed(spark, data_dir) as feed:
        loader.load(feed)
    return read_state(spark, loader.root)


@job
def daily_pipeline(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally load daily JSON files with redeliveries and corrections into an existing event log and state."""
    loader = _create_loader(spark, data_dir, output, "event_log", "followup_lines")
    loader.attach(
        input_path(data_dir, "event_log"), input_path(data_dir, "transaction_state")
    )
    with _temporary_json_feed(spark, data_dir, "followup_lines") as feed:
        loader.load(feed)
    return read_state(spark, loader.root)


@job
def daily_event_log_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the event log from the daily JSON files, verify that a rerun adds no rows, and return the log."""
    loader = _create_loader(spark, data_dir, output, "payment_lines")
    with _temporary_json_feed(spark, data_dir) as feed:
        days = feed.days
        with feed.screened(days) as validated:
            loader.load_log(feed, days, validated)
            first_run_count = loader.log.count()
            loader.load_log(feed, days, validated)
    require_equal("log rows after a second run", loader.log.count(), first_run_count)
    return conform_to_schema(loader.log.read(), schemas.EVENT)


@job
def daily_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2026, 1, 1),
    last_day: date = date(2026, 1, 30),
    output: str | None = None,
) -> DataFrame:
    """Load a date range plus any other days with input, tolerating missing days, and report each day's outcome."""
    loader = _create_loader(spark, data_dir, output, "payment_lines")
    with _temporary_json_feed(spark, data_dir) as feed:
        loader.load(feed, [*days_between(first_day, last_day), *feed.days])
    return loader.report().drop("error")


@job
def files_to_settlement(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the daily JSON files, then compute merchant settlements from an independent read of the stored state."""
    loader = _create_loader(spark, data_dir, output, "payment_lines")
    with _temporary_json_feed(spark, data_dir) as feed:
        loader.load(feed)
    state = read_state(spark, loader.root)
    inserted_count = sum(row.transactions_inserted for row in loader.report().collect())
    require_equal("state rows that a reader sees", state.count(), inserted_count)
    return settle(state).drop("transactions")


@job
def late_file_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the on-time files, add the late-arriving files to their date partitions, and rerun the load.

    Returns each transaction's final state, with the number of events logged for it in each of the two runs.
    """
    lines = read_input(spark, data_dir, "followup_lines")
    loader = _create_loader(spark, data_dir, output, "followup_lines")
    feed = JsonFeed.from_lines(lines.filter("arrived_on <= dt"))
    loader.load(feed)
    on_time_folders = loader.log.head.folders
    write_daily_lines(lines.filter("arrived_on > dt"), feed.root)
    loader.load(feed)
    require_equal("days that a third run loads", loader.load(feed), [])
    delete_owned_folder(spark, feed.root)

    first_run = loader.log.read_folders(on_time_folders).select(
        *model.KEY, F.lit(False).alias("late")
    )
    rerun = loader.log.read_folders(
        loader.log.head.folders[len(on_time_folders) :]
    ).select(*model.KEY, F.lit(True))
    aggs = {
        "first_run_events": F.count_if(~F.col("late")),
        "rerun_events": F.count_if("late"),
    }
    event_counts = (
        first_run.union(rerun)
        .groupBy(*model.KEY)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    state = read_state(spark, loader.root).select(
        *model.KEY, "merchant_id", "status", "amount", "last_updated_at"
    )
    return state.join(event_counts, list(model.KEY), "left").fillna(0, list(aggs))


@job
def daily_load_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_day: date = date(2026, 1, 21),
    output: str | None = None,
) -> DataFrame:
    """Test crash recovery: interrupt a load between one day's log and state writes, resume it, and replay the last day.

    Returns each transaction's final state with its row count in the event log.
    """
    root = _create_loader(spark, data_dir, output, "event_log", "payment_events").root
    feed = TableFeed(read_input(spark, data_dir, "payment_events"))

    crashing_loader = _CrashingLoader(spark, root, stop_day)
    crashing_loader.start_from(
        read_input(spark, data_dir, "event_log"),
        read_input(spark, data_dir, "transaction_state"),
    )
    with suppress(_SimulatedCrash):
        crashing_loader.load(feed, [day for day in feed.days if day <= stop_day])

    resumed_loader = DailyLoader(spark, root)
    resumed_loader.load(feed)
    if feed.days:
        _check_replay_is_idempotent(resumed_loader, feed, feed.days[-1])

    log_row_counts = (
        resumed_loader.log.read()
        .groupBy(*model.KEY)
        .agg(F.count("*").alias("log_rows"))
    )
    state = read_state(spark, root).select(
        *model.KEY, "merchant_id", "status", "amount", "last_updated_at"
    )
    return state.join(log_row_counts, list(model.KEY), "left").fillna({"log_rows": 0})
