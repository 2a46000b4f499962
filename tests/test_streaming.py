"""Test that streaming sink output is independent of event order, batch boundaries and failures."""

from __future__ import annotations

import re

import pytest

from tallylake import schemas
from tallylake.sources.inputs import read_input
from tallylake.statements import get_statement
from tallylake.streaming import replays
from tallylake.streaming.sinks import (
    SINKS,
    CorrectionAlertSink,
    EventLogSink,
    HourlyVolumeSink,
    SettlementSink,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_delivery,
    make_dataframe,
    find_shuffled_scans,
    parse_utc,
    write_feed,
)

INPUTS = {"hourly_volume": "payment_lines", "history_replica": "transaction_history"}


class SimulatedCrash(Exception):
    pass


def test_stream_starts_on_empty_directory_and_processes_new_daily_partitions(
    spark, root, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    sink = HourlyVolumeSink(spark, root)
    query = sink.start(sink.watch(str(input_dir)), processingTime="100 milliseconds")
    try:
        for day in (1, 2):
            write_feed(
                tmp_path,
                [
                    make_delivery(
                        day, f"e{day}", "t1", "COMPLETED", "01T10:30", amount=2.5
                    )
                ],
            )
            (tmp_path / f"dt=2026-01-0{day}").rename(input_dir / f"dt=2026-01-0{day}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(sink.read(), [(parse_utc("2026-01-01T10:00"), None, 2, 1, 5.0)])


def test_stream_reads_date_from_partition_directory_names(spark, root, tmp_path):
    late_sale = make_delivery(2, "e1", "t1", "COMPLETED", "01T09:00", amount=5)
    df = make_dataframe(
        spark,
        [make_delivery(1, "e2", "t1", "FAILED", "01T10:00"), late_sale],
        schemas.DELIVERY,
    )
    df.write.partitionBy("dt").parquet(input_dir := str(tmp_path / "inbox"))
    sink = SettlementSink(spark, root)
    sink.catch_up(input_dir)
    assert_rows(sink.read().select("net_payout"), [(5.0,)])


@pytest.mark.parametrize("name", SINKS)
def test_replay_to_same_output_resumes_without_duplicates(spark, odd_dir, root, name):
    job = getattr(replays, f"stream_{name}")
    for _ in range(2):
        assert_matches_sql(
            job(spark, odd_dir, waves=2, output=root), odd_dir, get_statement(job)
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("sink_type", [EventLogSink, SettlementSink])
def test_small_batch_uses_bucket_pruning(
    spark, data_root, root, write_plans, sink_type
):
    sink = sink_type(spark, root)
    sink.apply(read_input(spark, str(data_root / "sf0.001"), "payment_events"), 0)
    write_plans.clear()
    sink.apply(
        make_dataframe(
            spark,
            [make_delivery(31, f"e{n}", f"t{n}", "FAILED", "31T10:00") for n in (1, 2)],
            sink.INPUT,
        ),
        1,
    )
    (plan,) = (plan for plan in write_plans if "SelectedBucketsCount" in plan)
    assert re.search(
        r"PushedFilters: \[.*In\(\w+_id.*\n.*\nSelectedBucketsCount: [12] out", plan
    )
    assert not [scan for scan in find_shuffled_scans(plan) if "parquet" in scan]


def test_alert_sink_prunes_partitions_outside_batch_time_window(spark, root):
    sink = CorrectionAlertSink(spark, root)
    sales = [
        make_delivery(day, f"sale{day}", "t1", "COMPLETED", f"{day:02}T10:00")
        for day in range(1, 31)
    ]
    sink.apply(make_dataframe(spark, sales, sink.INPUT), 0)
    for file in list_data_files(f"{root}/seen_events"):
        if not "17" <= file.parent.name[-2:] <= "23":
            file.write_text(
                "damaged on purpose, so that reading this file fails the test"
            )
    sink.apply(
        make_dataframe(
            spark,
            [make_delivery(31, "refund", "t1", "REFUNDED", "20T10:00")],
            sink.INPUT,
        ),
        1,
    )
    assert_rows(
        sink.read().select("completed_event_id"),
        [(f"sale{day}",) for day in range(17, 21)],
    )
