"""Tests for the daily load on a feed small enough to verify by hand. All events and malformed lines are synthetic."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallylake import schemas
from tallylake.errors import AuditError
from tallylake.operators.audits import fingerprint
from tallylake.plans.payments import daily_load, merges, model
from tallylake.plans.payments.feed import JsonFeed, TableFeed, parse_and_validate_lines
from tallylake.plans.payments.loader import DailyLoader, DayStatus, read_state
from tallylake.plans.payments.refunds import apply_refunds_to_state
from tallylake.plans.payments.settlement import settle
from tallylake.session import create_small_dataframe
from tallylake.sources import parquet
from tallylake.statements import get_statement
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_delivery,
    make_dataframe,
    january,
    get_physical_plan,
    collect_sorted_rows,
    find_shuffled_scans,
    parse_utc,
    write_feed,
    write_inputs,
)

DELIVERIES = [
    make_delivery(1, "e1", "t1", "COMPLETED", "01T10:00", merchant_id="m1", amount=100),
    make_delivery(1, "e2", "t2", "COMPLETED", "01T11:00", merchant_id="m1", amount=40),
    # A sale and its refund in the same batch; the refund is redelivered the next day.
    make_delivery(1, "e3", "t3", "COMPLETED", "01T09:00", merchant_id="m2", amount=70),
    make_delivery(1, "e4", "t3", "REFUNDED", "01T12:00", merchant_id="m2", amount=70),
    make_delivery(2, "e4", "t3", "REFUNDED", "01T12:00", merchant_id="m2", amount=70),
    # A correction with a different merchant, and the first event with a bank field.
    make_delivery(2, "e5", "t2", "CHARGEBACK", "02T08:00", merchant_id="m3", amount=55),
    make_delivery(
        2,
        "e6",
        "t4",
        "COMPLETED",
        "01T00:00",
        merchant_id="m2",
        amount=30,
        routing_details="R1",
    ),
    # An out-of-order event that arrives after a newer one.
    make_delivery(4, "e7", "t1", "INITIATED", "01T09:59", merchant_id="m1", amount=100),
]
EXPECTED_DAY_STATUSES = [
    DayStatus(january(1), "loaded", 4, 0, 4, 3, 0),
    DayStatus(january(2), "loaded", 3, 0, 2, 1, 2),
    DayStatus(january(3), "missing"),
    DayStatus(january(4), "loaded", 1, 0, 1, 0, 1),
]
EXPECTED_PAYOUTS = [("m1", 0.0), ("m2", -40.0), ("m3", -55.0)]
# Synthetic edge cases: a duplicate line, a modified redelivery, missing keys, malformed JSON and a blank-only day.
EDGE_CASE_LINES = [
    (1, '{"event_id": "e1", "transaction_id": "t1", "status": "COMPLETED"}'),
    (1, '{"event_id": "e1", "transaction_id": "t1", "status": "COMPLETED"}'),
    (1, '{"event_id": "e2", "transaction_id": null}'),
    (2, '{"event_id": "e1", "transaction_id": "t1", "status": null}'),
    (2, '{"event_id": "", "transaction_id": "", "routing_details": "R1"}'),
    (3, '{"transaction_id": "t2"}'),
    (3, "timeout"),
    (4, " "),
]


@pytest.fixture
def feed(spark, tmp_path) -> JsonFeed:
    return JsonFeed(spark, write_feed(tmp_path / "feed", DELIVERIES))


@pytest.fixture
def table_feed(spark) -> TableFeed:
    return TableFeed(make_dataframe(spark, DELIVERIES, schemas.DELIVERY))


@pytest.fixture
def odd_lines_dir(tmp_path) -> str:
    return write_inputs(
        tmp_path / "data",
        payment_lines=[
            {"dt": january(day), "line": line} for day, line in EDGE_CASE_LINES
        ],
    )


def collect_payouts(state) -> list[tuple]:
    return collect_sorted_rows(settle(state), "merchant_id", "net_payout")


def test_invalid_lines_report_first_rejection_reason(spark):
    id_fields = '"event_id": "e", "transaction_id": 7'
    expected_reasons = {
        f' {{{id_fields}, "amount": 5, "event_timestamp": null, "other": [{{}}]}}\r': None,
        f"{{{id_fields}": "not_json_object",
        f"{{{id_fields}}} {{}}": "not_json_object",
        f"{{{id_fields}}}, {{}}": "not_json_object",
        f"[{{{id_fields}}}]": "not_json_object",
        f"{{{id_fields}}}, null]}}": "not_json_object",
        f'{{{id_fields}}}, {{}}], "more": [{{}}': "not_json_object",
        f'{{{id_fields}, "amount": NaN}}': "not_json_object",
        "{'event_id': 'e'}": "not_json_object",
        "null": "not_json_object",
        '{"Event_Id": "e", "amount": "x"}': "no_event_id",
        '{"event_id": "", "transaction_id": null}': "no_transaction_id",
        f'{{{id_fields}, "ingested_at": "2026-01-01", "amount": "5"}}': "bad_time",
        f'{{{id_fields}, "amount": "5"}}': "bad_amount",
        f'{{{id_fields}, "amount": true}}': "bad_amount",
    }
    lines_df = create_small_dataframe(
        spark,
        [(january(1), line) for line in [*expected_reasons, "", " \t"]],
        schemas.FEED_LINE,
    )
    assert_rows(
        parse_and_validate_lines(lines_df).select("line", "reason"),
        [(reason and line, reason) for line, reason in expected_reasons.items()],
    )


def test_amount_accepts_only_json_numbers(spark):
    amounts = {
        "7": 7.0,
        "-1.5E2": -150.0,
        "0.1": 0.1,
        "9" * 45: 1e45,
        "1e999": math.inf,
        '"NaN"': None,
        "[1]": None,
    }
    lines_df = create_small_dataframe(
        spark,
        [(january(1), f'{{"amount": {text}}}') for text in amounts],
        schemas.FEED_LINE,
    )
    assert_rows(
        parse_and_validate_lines(lines_df).select("amount"), zip(amounts.values())
    )


@pytest.mark.parametrize("days_per_pass", [1, 31])
def test_load_result_is_independent_of_days_per_pass(spark, root, feed, days_per_pass):
    loader = DailyLoader(spark, root, days_per_pass)
    assert loader.load(feed, map(january, range(1, 5))) == EXPECTED_DAY_STATUSES
    assert_rows(loader.report(), EXPECTED_DAY_STATUSES)
    assert collect_payouts(read_state(spark, root)) == EXPECTED_PAYOUTS
    assert collect_payouts(read_state(spark, root, version=1)) == [
        ("m1", 140.0),
        ("m2", -70.0),
    ]

    assert [version.operation for version in loader.log.versions()] == [
        "create",
        "append",
        "evolve",
        "append",
        "append",
    ]
    column_counts = {
        (path.parent.name[-2:], len(pq.read_schema(path)))
        for path in list_data_files(f"{root}/event_log")
    }
    assert column_counts == {("01", 11), ("02", 13), ("04", 13)}


def test_only_event_time_upsert_ignores_stale_events(spark):
    state_df = make_dataframe(spark, [], schemas.STATE)
    deliveries_df = make_dataframe(spark, DELIVERIES, schemas.DELIVERY)
    assert (
        collect_payouts(merges.upsert_by_arrival(state_df, deliveries_df))
        == EXPECTED_PAYOUTS
    )
    assert collect_payouts(merges.upsert_by_event_time(state_df, deliveries_df)) == [
        ("m1", 100.0),
        *EXPECTED_PAYOUTS[1:],
    ]


def test_reload_is_idempotent_and_preserves_refunds(spark, root, feed):
    Path(feed.root, "dt=2026-01-01", "damaged.jsonl").write_text("timeout\n")
    loader = DailyLoader(spark, root)
    initial_statuses = loader.load(feed)
    apply_refunds_to_state(
        loader.state,
        create_small_dataframe(spark, [("t4",)], "transaction_id string"),
        parse_utc("2020-01-01"),
    )
    log_rows = collect_sorted_rows(loader.log.read())
    state_rows = collect_sorted_rows(read_state(spark, root))
    assert ("m2", -100.0) in collect_payouts(read_state(spark, root))

    rerun_loader = DailyLoader(spark, root)
    assert rerun_loader.load(feed) == []
    assert (
        rerun_loader.load(feed, map(january, (1, 2)), replay=True)
        == initial_statuses[:2]
    )
    assert (
        collect_sorted_rows(rerun_loader.log.read()),
        collect_sorted_rows(read_state(spark, root)),
    ) == (log_rows, state_rows)
    assert_rows(
        rerun_loader.quarantine.read(),
        [(january(1), "timeout", "not_json_object", True)],
    )


def test_next_load_ingests_late_file_in_loaded_partition(spark, root, feed, tmp_path):
    DailyLoader(spark, root).load(feed)
    late_deliveries = [
        make_delivery(
            1, "e8", "t5", "COMPLETED", "01T23:00", merchant_id="m1", amount=9
        ),
        make_delivery(1, "e9", "t2", "FAILED", "01T23:30"),
    ]
    content = Path(
        write_feed(tmp_path / "late", late_deliveries), "dt=2026-01-01", "events.jsonl"
    ).read_text()
    Path(feed.root, "dt=2026-01-01", "late.jsonl").write_text(f"{content}timeout\n")

    loader = DailyLoader(spark, root)
    assert loader.load(feed) == [DayStatus(january(1), "loaded", 7, 1, 6, 4, 0)]
    assert loader.load(feed) == []
    assert collect_sorted_rows(loader.log.read(), "event_id") == [
        (f"e{number}",) for number in range(1, 10)
    ]
    assert collect_payouts(read_state(spark, root)) == [
        ("m1", 9.0),
        *EXPECTED_PAYOUTS[1:],
    ]
    assert loader.quarantine.read().count() == 1


def test_resumed_load_report_matches_uninterrupted_load(spark, root, feed, monkeypatch):
    original_commit = DailyLoader.commit_state

    def interrupt_on_second_day(loader, status, *args):
        if status.dt == january(2):
            raise KeyboardInterrupt
        original_commit(loader, status, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DailyLoader, "commit_state", interrupt_on_second_day)
        patch.setattr(DailyLoader, "_record", lambda *_: None)
        DailyLoader(spark, root).load(feed)
    resumed_loader = DailyLoader(spark, root)
    resumed_loader.load(feed, map(january, range(1, 5)))
    assert_rows(resumed_loader.report(), EXPECTED_DAY_STATUSES)


@pytest.mark.usefixtures("no_broadcasts")
def test_load_does_not_shuffle_stored_log_or_state(
    spark, root, feed, write_plans, monkeypatch
):
    loader = DailyLoader(spark, root, buckets=3)
    loader.load(feed)
    write_feed(
        Path(feed.root),
        [make_delivery(5, f"e{n}", f"t{n}", "FAILED", "05T10:00") for n in range(100)],
    )
    write_plans.clear()
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: write_plans.append(get_physical_plan(df)) or original_collect(df),
    )

    assert loader.load(feed) == [DayStatus(january(5), "loaded", 100, 0, 93, 96, 4)]
    bucketed_plans = [
        plan for plan in write_plans if "SelectedBucketsCount: 3 out of 3" in plan
    ]
    assert len(bucketed_plans) == 2 and all(
        "Broadcast" not in plan for plan in bucketed_plans
    )
    assert not [
        scan
        for plan in write_plans
        for scan in find_shuffled_scans(plan)
        if "tallylake_" in scan
    ]
    assert "Exchange" not in get_physical_plan(read_state(spark, root))


def test_keys_are_collected_only_for_small_batches(
    spark, root, feed, write_plans, monkeypatch
):
    loader = DailyLoader(spark, root, buckets=3)
    loader.load(feed)
    dataframe_cls = type(spark.range(0))
    collected_columns = []
    original_take = dataframe_cls.take
    monkeypatch.setattr(
        dataframe_cls,
        "take",
        lambda df, num: collected_columns.extend(df.columns) or original_take(df, num),
    )

    write_feed(
        Path(feed.root), [make_delivery(5, "e8", "t1", "FAILED", "05T10:00")] * 20
    )
    assert loader.load(feed) == [DayStatus(january(5), "loaded", 20, 0, 1, 0, 1)]
    assert collected_columns == []

    # Rejected and blank lines do not count toward the batch size.
    null_key_deliveries = [make_delivery(6, "e0", None, "FAILED", "06T10:00")] * 20
    write_feed(
        Path(feed.root),
        [*null_key_deliveries, make_delivery(6, "e9", "t9", "FAILED", "06T10:00")],
    )
    Path(feed.root, "dt=2026-01-07").mkdir()
    Path(feed.root, "dt=2026-01-07", "events.jsonl").write_text("\n" * 20)
    assert loader.load(feed) == [
        DayStatus(january(6), "loaded", 21, 20, 1, 1, 0),
        DayStatus(january(7), "loaded"),
    ]
    assert sorted(collected_columns) == ["event_id", "transaction_id"]
    assert any("EqualTo(event_id,e9)" in plan for plan in write_plans)


def test_unreadable_partition_fails_or_is_skipped_and_can_be_backfilled(
    spark, root, feed
):
    corrupt_file = Path(feed.root, "dt=2026-01-02", "more.jsonl.gz")
    corrupt_file.write_text("not gzip")
    loader = DailyLoader(spark, root)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        loader.load(feed)
    assert loader.loaded_days == {january(1)}
    assert [status.outcome for status in loader.load(feed, keep_going=True)] == [
        "failed",
        "loaded",
    ]

    corrupt_file.unlink()
    assert [status.dt for status in loader.load(feed)] == [january(2)]
    assert collect_payouts(read_state(spark, root)) == EXPECTED_PAYOUTS
    assert_rows(loader.report().select("outcome"), [("loaded",)] * 3)


def test_attach_preserves_log_bank_columns_and_events(spark, root, feed, tmp_path):
    make_dataframe(spark, DELIVERIES[-2:], schemas.EVENT).write.parquet(
        log_path := str(tmp_path / "log")
    )
    make_dataframe(spark, [], schemas.STATE).write.parquet(
        state_path := str(tmp_path / "state")
    )
    loader = DailyLoader(spark, root)
    loader.attach(log_path, state_path)
    assert collect_sorted_rows(loader.log.read(), "routing_details") == [
        (None,),
        ("R1",),
    ]
    assert [status.events_logged for status in loader.load(feed)] == [4, 1, 0]


def test_log_load_reuses_cached_feed_across_both_runs(
    spark, root, odd_lines_dir, write_plans, monkeypatch
):
    feed_dfs, original_read = [], JsonFeed.read
    monkeypatch.setattr(
        JsonFeed,
        "read",
        lambda *args: feed_dfs.append(original_read(*args)) or feed_dfs[-1],
    )
    log_df = daily_load.daily_event_log_load(spark, odd_lines_dir, output=root)
    assert_rows(
        log_df.select("event_id", "status", "routing_details"),
        [("e1", "COMPLETED", None), ("", None, "R1")],
    )

    quarantine = DailyLoader(spark, root).quarantine
    assert [version.operation for version in quarantine.versions()] == [
        "create",
        "replace",
        "replace",
    ]
    assert collect_sorted_rows(quarantine.read(), "reason") == [
        ("no_event_id",),
        ("no_transaction_id",),
        ("not_json_object",),
    ]
    assert len(feed_dfs) == 1 and not feed_dfs[0].is_cached
    assert {
        "InMemoryTableScan" in plan for plan in write_plans if "from_json" in plan
    } == {True}


def test_rerun_that_duplicates_events_fails_audit(spark, odd_lines_dir, monkeypatch):
    monkeypatch.setattr(model, "events_to_log", lambda log, deliveries, *_: deliveries)
    with pytest.raises(AuditError, match="found 8, expected 4"):
        daily_load.daily_event_log_load(spark, odd_lines_dir)


def test_log_can_be_loaded_without_state(spark, root, feed):
    loader = DailyLoader(spark, root, buckets=2)
    loader.load_log(feed, [january(1)])
    assert (loader.log.read().count(), loader.loaded_days) == (4, set())


@pytest.mark.parametrize("stop_day", [1, 11])
def test_recovery_is_independent_of_stop_day(spark, odd_dir, stop_day):
    recovered_df = daily_load.daily_load_restart(
        spark, odd_dir, stop_day=january(stop_day)
    )
    assert_matches_sql(
        recovered_df, odd_dir, get_statement(daily_load.daily_load_restart)
    )


def test_recovery_with_null_keys_and_duplicate_rows(spark, tmp_path):
    logged_event = make_delivery(1, "e0", "t0", "COMPLETED", "01T08:00")
    minimal_event = {"dt": january(2), "event_id": "e2", "transaction_id": "t1"}
    data_dir = write_inputs(
        tmp_path / "data",
        event_log=[logged_event, logged_event, {"event_id": "keyless"}],
        transaction_state=[
            {"transaction_id": "t0", "status": "COMPLETED"},
            {"transaction_id": ""},
        ],
        payment_events=[
            DELIVERIES[0],
            minimal_event,
            minimal_event,
            make_delivery(2, "e3", None, "FAILED", "02T09:00"),
        ],
    )
    recovered_df = daily_load.daily_load_restart(spark, data_dir, stop_day=january(2))
    expected = [("", None, 0), ("t0", "COMPLETED", 2), ("t1", None, 2)]
    assert_rows(recovered_df.select("transaction_id", "status", "log_rows"), expected)


def test_replay_check_scans_state_once_and_skips_log(
    spark, root, table_feed, monkeypatch
):
    loader = DailyLoader(spark, root, buckets=2)
    loader.load(table_feed)
    scanned_paths = []
    plans = []
    original_read = parquet.read_parquet
    monkeypatch.setattr(
        parquet,
        "read_parquet",
        lambda *args: scanned_paths.extend(args[1]) or original_read(*args),
    )
    monkeypatch.setattr(
        daily_load,
        "fingerprint",
        lambda df: plans.append(get_physical_plan(df)) or fingerprint(df),
    )

    daily_load._check_replay_is_idempotent(loader, table_feed, january(4))
    assert sorted(scanned_paths) == sorted(
        folder.path for folder in loader.state.stored.head.folders
    )
    assert ["InMemoryTableScan" in plan for plan in plans] == [True, True]


@pytest.mark.parametrize("compacting", [False, True])
def test_replay_check_fails_only_when_state_or_log_changes(
    spark, root, table_feed, monkeypatch, compacting
):
    loader = DailyLoader(spark, root, buckets=2)
    loader.load(table_feed)
    if compacting:
        loader.state.max_folders = 1
    daily_load._check_replay_is_idempotent(loader, table_feed, january(4))
    assert (
        "compact" in [version.operation for version in loader.state.stored.versions()]
    ) == compacting

    modified_feed = TableFeed(
        make_dataframe(
            spark,
            [make_delivery(4, "e7", "t1", "FAILED", "04T10:00")],
            schemas.DELIVERY,
        )
    )
    with pytest.raises(AuditError):
        daily_load._check_replay_is_idempotent(loader, modified_feed, january(4))

    monkeypatch.setattr(model, "events_to_log", lambda log, deliveries, *_: deliveries)
    with pytest.raises(AuditError):
        daily_load._check_replay_is_idempotent(loader, table_feed, january(4))
