"""Daily load with a data quality gate: batches with too many invalid rows are quarantined instead of published."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.functions import is_true
from tallylake.jobs import job
from tallylake.plans.payments import model
from tallylake.plans.payments.loader import STORED_STATE, state_table
from tallylake.schemas import BOOLEAN, DATE, LONG, columns
from tallylake.session import run_concurrently, create_small_dataframe
from tallylake.sources.folders import delete_owned_folder, work_folder
from tallylake.sources.inputs import input_path, read_input
from tallylake.tables.merged import MergeOnReadTable
from tallylake.tables.versioned import VersionedTable

GATE_REPORT = columns(
    dt=DATE,
    deliveries=LONG,
    bad_deliveries=LONG,
    published=BOOLEAN,
    state_rows=LONG,
    completed_rows=LONG,
)


class QualityGateResult(NamedTuple):
    """The audit result for a daily batch, with the state table's row counts after it is processed."""

    dt: date
    deliveries: int
    bad_deliveries: int
    published: bool
    state_rows: int
    completed_rows: int


def _growth_by_day(versions: DataFrame) -> dict[date | None, tuple[int, int]]:
    """Compute each day's net change in total and completed row counts from unmerged state rows.

    The `None` key holds the counts for the initial state.
    """
    completed = is_true(model.is_sale()).cast("int")
    prev_completed = F.lag(completed).over(Window.partitionBy(*model.KEY).orderBy("dt"))
    changes = versions.select(
        "dt", completed.alias("completed"), prev_completed.alias("before")
    )
    deltas = changes.groupBy("dt").agg(
        F.count_if(F.isnull("before")), F.expr("sum(completed - coalesce(before, 0))")
    )
    return {
        day: (row_delta, completed_delta)
        for day, row_delta, completed_delta in deltas.collect()
    }


def load_with_quality_gate(
    state: MergeOnReadTable,
    quarantine: VersionedTable,
    deliveries: DataFrame,
    max_bad_percent: float,
) -> list[QualityGateResult]:
    """Stage each daily batch, commit passing batches in order, and write failing batches to `quarantine`.

    A delivery is invalid if it lacks a transaction ID or a known status. A passing batch is published in full.
    """
    spark = deliveries.sparkSession
    stored_state = state.stored
    is_invalid = F.isnull("transaction_id") | ~is_true(model.has_known_status())
    staged_folders, audits = run_concurrently(
        spark,
        lambda: stored_state.write_parts(
            model.to_state_rows(
                model.get_latest_daily_deliveries(deliveries), "dt", "event_id"
            ),
            "dt",
        ),
        deliveries.groupBy("dt").agg(F.count("*"), F.count_if(is_invalid)).collect,
    )
    failed_days = [
        day
        for day, row_count, invalid_count in audits
        if 100 * invalid_count > max_bad_percent * row_count
    ]
    for day, folder in staged_folders.items():
        if date.fromisoformat(day) in failed_days:
            delete_owned_folder(spark, folder.path)
        else:
            stored_state.add(folder)

    unmerged = stored_state.read()
    daily_deltas, *_ = run_concurrently(
        spark,
        lambda: _growth_by_day(unmerged),
        lambda: quarantine.replace_parts(
            deliveries.filter(F.col("dt").isin(failed_days)),
            "dt",
            (str(row.dt) for row in audits),
        ),
        state.compact,
    )

    results = []
    for day, row_count, invalid_count in sorted(audits):
        deltas = [
            delta
            for delta_day, delta in daily_deltas.items()
            if delta_day is None or delta_day <= day
        ]
        state_rows = sum(delta[0] for delta in deltas)
        completed_rows = sum(delta[1] for delta in deltas)
        results.append(
            QualityGateResult(
                day,
                row_count,
                invalid_count,
                day not in failed_days,
                state_rows,
                completed_rows,
            )
        )
    return results


@job
def audited_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bad_percent: float = 5.0,
    output: str | None = None,
) -> DataFrame:
    """Load daily batches into the state table using write-audit-publish, and report each day's audit result."""
    root = work_folder(spark, output)
    stored_state = VersionedTable.create_new(spark, f"{root}/state", STORED_STATE)
    stored_state.attach(input_path(data_dir, "transaction_state"))
    quarantine = VersionedTable.create(
        spark, f"{root}/held_deliveries", schemas.DELIVERY
    )
    results = load_with_quality_gate(
        state_table(stored_state),
        quarantine,
        read_input(spark, data_dir, "payment_events"),
        max_bad_percent,
    )
    return VersionedTable.create_as(
        create_small_dataframe(spark, results, GATE_REPORT), f"{root}/gate_report"
    ).read()
