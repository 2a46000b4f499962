"""The command line: load or follow a feed, correct and report from the loaded tables, or run any job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.errors import TallylakeError
from tallylake.functions.times import format_epoch_millis
from tallylake.jobs import Job, all_jobs
from tallylake.plans.payments.daily_load import days_between
from tallylake.plans.payments.feed import JsonFeed
from tallylake.plans.payments.loader import DailyLoader, open_state, read_state
from tallylake.plans.payments.refunds import compare_versions, apply_refunds_to_state
from tallylake.plans.payments.settlement import build_settlement_report
from tallylake.session import build_session, create_small_dataframe
from tallylake.sizing import MIB
from tallylake.sources.parquet import write_parquet
from tallylake.streaming.sinks import SINKS
from tallylake.tables.maintenance import compact_files
from tallylake.tables.versioned import VersionedTable


def instant(text: str) -> datetime:
    """An ISO-8601 time; UTC unless it names an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def comma_separated(text: str) -> list[str]:
    """Several values in one argument."""
    return text.split(",")


def _output_result(result: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.save:
        write_parquet(result, arguments.save)
    else:
        result.show(arguments.rows, truncate=False)
    return 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load daily folders of JSON Lines into the event log and the transaction state."""
    feed = JsonFeed(spark, arguments.feed)
    if not (days := feed.days):
        raise TallylakeError(f"there are no dt=YYYY-MM-DD folders in {arguments.feed}")
    calendar = days_between(
        arguments.first_day or days[0], arguments.last_day or days[-1]
    )
    loader = DailyLoader(
        spark, arguments.tables, arguments.days_per_pass, arguments.buckets
    )
    statuses = loader.load(
        feed, calendar, replay=arguments.replay, keep_going=arguments.keep_going
    )
    return int(any(status.outcome == "failed" for status in statuses))


def _state(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    version = arguments.version
    if arguments.at:
        version = (
            open_state(spark, arguments.tables).stored.version_at(arguments.at).number
        )
    return read_state(spark, arguments.tables, version)


def _settle(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Report each merchant's payout from the loaded state."""
    return _output_result(build_settlement_report(_state(spark, arguments)), arguments)


def _lookup(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Show transactions as they stand in the loaded state, or as they stood."""
    return _output_result(
        _state(spark, arguments).filter(
            F.col("transaction_id").isin(arguments.transactions)
        ),
        arguments,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run Spark SQL over the loaded tables, which are named state, event_log, quarantine and load_status."""
    _state(spark, arguments).createOrReplaceTempView("state")
    for name in ("event_log", "quarantine", "load_status"):
        VersionedTable.open(
            spark, f"{arguments.tables}/{name}"
        ).read().createOrReplaceTempView(name)
    return _output_result(spark.sql(arguments.statement), arguments)


def _refund(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Mark transactions as refunded in the loaded state, and print the number of the new version."""
    requests = create_small_dataframe(
        spark, [(name,) for name in arguments.transactions], "transaction_id string"
    )
    if arguments.requests:
        requests = requests.union(
            spark.read.parquet(arguments.requests).select("transaction_id")
        )
    elif not arguments.transactions:
        raise TallylakeError("name some transactions, or a table of requests")
    print(
        apply_refunds_to_state(
            open_state(spark, arguments.tables), requests, arguments.at
        )
    )
    return 0


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List the transactions that differ between two versions of the loaded state, before and after."""
    return _output_result(
        compare_versions(spark, arguments.tables, arguments.before, arguments.after),
        arguments,
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Keep tables current from the files that arrive in a folder, resuming where the last run stopped."""
    sink = SINKS[arguments.sink](spark, arguments.tables)
    options = {"maxFilesPerTrigger": arguments.max_files} if arguments.max_files else {}
    if arguments.every:
        sink.start(
            sink.watch(arguments.inbox, **options), processingTime=arguments.every
        ).awaitTermination()
    else:
        sink.catch_up(arguments.inbox, **options)
    return _output_result(sink.read(), arguments)


def _versions(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """List a stored table's readable versions."""
    commits = VersionedTable.open(spark, arguments.table).commit_log()
    return _output_result(
        commits.withColumn("committed_utc", format_epoch_millis("committed_ms")),
        arguments,
    )


def _rollback(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Bring back an earlier version of a stored table as its newest."""
    VersionedTable.open(spark, arguments.table).rollback(arguments.version)
    return 0


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Merge the small files of the loaded event log, and rewrite the loaded state with one row per transaction."""
    compact_files(
        VersionedTable.open(spark, f"{arguments.tables}/event_log"),
        arguments.target_mib * MIB,
    )
    open_state(spark, arguments.tables).compact()
    return 0


def _expire(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Expire a stored table's old versions, and print the folders that are no longer needed."""
    for folder in VersionedTable.open(spark, arguments.table).expire(
        arguments.older_than, arguments.retain_last
    ):
        print(folder)
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a job over a folder of input tables."""
    options = {
        name: getattr(arguments, name) for name in _get_job_options(arguments.job)
    }
    return _output_result(arguments.job(spark, arguments.data, **options), arguments)


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    return {
        name: each
        for name, each in inspect.signature(job).parameters.items()
        if each.kind is each.KEYWORD_ONLY
    }


def _add_job_parser(
    jobs: argparse._SubParsersAction,
    name: str,
    job: Job,
    result: argparse.ArgumentParser,
) -> None:
    """A job's keyword arguments become its options."""
    description = inspect.getdoc(job).replace("%", "%%")
    parser = jobs.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        parents=[result],
    )
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds the input tables as NAME.parquet",
    )
    hints = typing.get_type_hints(job)
    for option, parameter in _get_job_options(job).items():
        kind = (typing.get_args(hints[option]) or (hints[option],))[0]
        convert = {
            date: date.fromisoformat,
            datetime: instant,
            Sequence[str]: comma_separated,
        }.get(kind, kind)
        flag = f"--{option.replace('_', '-')}"
        parser.add_argument(
            flag, type=convert, default=parameter.default, help="default: %(default)s"
        )


def build_parser() -> argparse.ArgumentParser:
    """Each command is named and described after the function that runs it."""
    parser = argparse.ArgumentParser(prog="tallylake", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, unless spark-submit or the cluster's settings name one",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    result, loaded, earlier, table = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    result.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="rows to show when the result is not saved"
    )
    loaded.add_argument("--tables", required=True, help="folder of the loaded tables")
    moment = earlier.add_mutually_exclusive_group()
    moment.add_argument("--version", type=int, help="read this version of the state")
    moment.add_argument(
        "--at", type=instant, help="read the state as it was at this time"
    )
    table.add_argument("--table", required=True, help="folder of one stored table")

    def command(
        action: Callable[..., int], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    load = command(_load, loaded)
    load.add_argument(
        "--feed", required=True, help="folder that holds the dt=YYYY-MM-DD folders"
    )
    load.add_argument("--first-day", type=date.fromisoformat)
    load.add_argument("--last-day", type=date.fromisoformat)
    load.add_argument(
        "--days-per-pass",
        type=int,
        default=31,
        help="days that share one set of Spark jobs",
    )
    load.add_argument(
        "--buckets",
        type=int,
        help="buckets of a new log and state; by default one per core",
    )
    load.add_argument(
        "--replay",
        action="store_true",
        help="merge loaded days again even if their files are unchanged",
    )
    load.add_argument(
        "--keep-going", action="store_true", help="pass over days that cannot be read"
    )
    command(_settle, loaded, earlier, result)
    command(_lookup, loaded, earlier, result).add_argument(
        "transactions", nargs="+", metavar="TRANSACTION_ID"
    )
    command(_query, loaded, earlier, result).add_argument("statement", metavar="SQL")
    refund = command(_refund, loaded)
    refund.add_argument("transactions", nargs="*", metavar="TRANSACTION_ID")
    refund.add_argument(
        "--requests", metavar="PARQUET", help="a table with a column transaction_id"
    )
    refund.add_argument(
        "--at", type=instant, help="time of the correction; by default now"
    )
    diff = command(_diff, loaded, result)
    diff.add_argument("before", type=int)
    diff.add_argument(
        "after", type=int, nargs="?", help="by default the newest version"
    )
    stream = command(_stream, result)
    stream.add_argument("sink", choices=SINKS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--tables",
        required=True,
        help="folder for this stream's own tables and progress",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; by default catch up once",
    )
    stream.add_argument("--max-files", type=int, help="files per micro-batch")
    command(_versions, table, result)
    command(_rollback, table).add_argument("version", type=int)
    command(_compact, loaded).add_argument("--target-mib", type=int, default=256)
    expire = command(_expire, table)
    expire.add_argument("--older-than", type=instant)
    expire.add_argument("--retain-last", type=int, default=1)
    jobs = command(_run).add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        _add_job_parser(jobs, name, job, result)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    try:
        return arguments.action(
            SparkSession.getActiveSession() or build_session(arguments.master),
            arguments,
        )
    except TallylakeError as error:
        print(f"tallylake: {error}", file=sys.stderr)
        return 1
