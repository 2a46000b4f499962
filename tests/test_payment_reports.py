"""Check payment reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import pytest

from tallylake import schemas
from tallylake.operators.history import audit_history
from tallylake.plans.payments import (
    arrivals,
    corrections,
    daily_load,
    lookups,
    publishing,
    quality,
    refunds,
)
from tallylake.plans.payments.settlement import compute_daily_payouts, settle
from tallylake.plans.payments.versions import find_replay_drift
from tallylake.streaming.sinks import HourlyVolumeSink, SettlementSink
from tests.support import (
    assert_rows,
    make_delivery,
    make_dataframe,
    january,
    parse_utc,
    write_feed,
    write_inputs,
)

HISTORY = schemas.HISTORY
REQUEST = schemas.INPUT_TABLES["correction_requests"]


def state_row(
    transaction_id: str,
    status: str | None,
    amount: float | None = None,
    merchant_id="m1",
    **extra_fields,
) -> dict:
    return {
        "transaction_id": transaction_id,
        "status": status,
        "amount": amount,
        "merchant_id": merchant_id,
        **extra_fields,
    }


@pytest.fixture(params=["true", "false"])
def ansi_on_and_off(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.usefixtures("ansi_on_and_off")
def test_batch_and_streaming_aggregations_handle_extreme_amounts(spark, root, tmp_path):
    sales = [
        make_delivery(
            1, "e1", "t1", "COMPLETED", "01T10:00", merchant_id="m1", amount=1e35
        ),
        make_delivery(
            1, "e2", "t2", "COMPLETED", "01T10:00", merchant_id="m1", amount=5.0
        ),
    ]
    assert_rows(
        settle(make_dataframe(spark, sales, schemas.STATE)),
        [("m1", 2, 1e35, 0.0, 1e35)],
    )

    volume_sink = HourlyVolumeSink(spark, f"{root}/volume")
    volume_sink.catch_up(write_feed(tmp_path / "feed", sales))
    assert_rows(volume_sink.read().select("amount_sum"), [(1e35,)])

    settlement_sink = SettlementSink(spark, f"{root}/payouts")
    settlement_sink.apply(make_dataframe(spark, sales, settlement_sink.INPUT), 0)
    assert_rows(settlement_sink.read().select("net_payout"), [(1e35,)])
    settlement_sink.apply(
        make_dataframe(
            spark,
            [make_delivery(2, "e3", "t1", "FAILED", "02T10:00", merchant_id="m1")],
            settlement_sink.INPUT,
        ),
        1,
    )
    assert_rows(settlement_sink.read().select("net_payout"), [(5.0,)])


def test_overcorrection_is_flagged_only_when_corrections_exceed_total_sales(spark):
    amounts_by_transaction = {
        "even": [
            ("COMPLETED", 100),
            ("COMPLETED", 100),
            ("REFUNDED", 100),
            ("REFUNDED", 100),
        ],
        "twice": [
            ("COMPLETED", 100),
            ("REFUNDED", 100),
            ("CHARGEBACK", 30.5),
            ("FAILED", 999),
        ],
        "unsold": [("REFUNDED", 7)],
        "negative": [("COMPLETED", -5)],
    }
    events = [
        state_row(txn_id, status, amount)
        for txn_id, rows in amounts_by_transaction.items()
        for status, amount in rows
    ]
    result_df = corrections.find_overcorrected_transactions(
        make_dataframe(spark, events, schemas.EVENT)
    )
    assert_rows(
        result_df,
        [("twice", 1, 2, 100.0, 130.5, 30.5), ("unsold", 0, 1, 0.0, 7.0, 7.0)],
    )


def test_refund_debt_carries_forward_until_offset_by_sales(spark):
    state_df = make_dataframe(spark, [state_row("t0", "COMPLETED", 30)], schemas.STATE)
    daily_events = [
        ("t1", "COMPLETED", 10),
        ("t0", "REFUNDED", 30),
        ("t2", "COMPLETED", 25),
        ("t3", "COMPLETED", 50),
    ]
    rows = [
        state_row(*event, event_id=f"e{day}", dt=january(day))
        for day, event in enumerate(daily_events, 1)
    ]
    expected = [
        (1, 10.0, 10.0, 0.0),
        (2, -60.0, 0.0, 60.0),
        (3, 25.0, 0.0, 35.0),
        (4, 50.0, 15.0, 0.0),
    ]
    result_df = compute_daily_payouts(
        state_df, make_dataframe(spark, rows, schemas.DELIVERY)
    )
    assert_rows(
        result_df, [("m1", january(day), *amounts) for day, *amounts in expected]
    )


def test_early_cutoff_excludes_late_arriving_sales(spark):
    deliveries = [
        (1, "e1", 10),
        (1, "e2", 20),
        (2, "e3", 40),
        (5, "e4", 80),
        (9, "e1", 999),
    ]
    sale_fields = {
        "status": "COMPLETED",
        "happened": "01T23:59",
        "payment_method": "CARD",
    }
    rows = [
        make_delivery(day, event_id, "t1", amount=amount, **sale_fields)
        for day, event_id, amount in deliveries
    ]
    result_df = arrivals.compute_cutoff_losses(
        make_dataframe(spark, rows, schemas.DELIVERY)
    )
    assert_rows(
        result_df,
        [
            ("CARD", 0, 2, 2, 120.0, 0.5),
            ("CARD", 1, 1, 1, 80.0, 0.25),
            ("CARD", 4, 1, 0, 0.0, 0.0),
        ],
    )


def test_payout_impacts_are_computed_per_stage_and_merchant(spark):
    state_df = make_dataframe(
        spark,
        [state_row("t1", "COMPLETED", 100), state_row("t2", "COMPLETED", 8)],
        schemas.STATE,
    )
    staged_rows = [
        state_row("t1", "REFUNDED", 100, "m2", stage_id="refund", op="update"),
        state_row("t2", None, stage_id="purge", op="delete"),
        state_row("t2", "COMPLETED", 8, stage_id="no change", op="update"),
    ]
    result_df = publishing.compute_payout_impacts(
        state_df,
        make_dataframe(spark, staged_rows, schemas.INPUT_TABLES["staged_changes"]),
    )
    assert_rows(
        result_df,
        [("refund", "m1", -100.0), ("refund", "m2", -100.0), ("purge", "m1", -8.0)],
    )


def change(
    transaction_id: str, op: str, batch_id: int, day: int, status: str | None = None
) -> dict:
    return state_row(
        transaction_id,
        status,
        op=op,
        batch_id=batch_id,
        loaded_at=parse_utc(f"2026-01-{day:02}"),
    )


def test_refund_triage_assigns_first_matching_verdict(spark):
    state_rows = [
        state_row("t1", "COMPLETED"),
        state_row("t2", "CHARGEBACK"),
        state_row("t3", "FAILED"),
    ]
    expected = [
        ("t1", "refundable"),
        ("t1", "repeated"),
        (" T1", "misspelled"),
        ("t2", "already_corrected"),
    ]
    expected += [("t3", "not_a_sale"), ("t4", "unknown"), (None, "unknown")]
    requests = [
        {"request_id": request_id, "transaction_id": txn_id}
        for request_id, (txn_id, _) in enumerate(expected)
    ]
    result_df = refunds.triage_requests(
        make_dataframe(spark, requests, REQUEST),
        make_dataframe(spark, state_rows, schemas.STATE),
    )
    assert_rows(result_df.select("transaction_id", "verdict"), expected)


def test_version_diff_contains_only_refunded_transaction(spark, tmp_path):
    state_rows = [state_row("t1", "COMPLETED", 5), state_row("t2", "COMPLETED", 6)]
    requests = [
        {"request_id": request_id, "transaction_id": txn_id}
        for request_id, txn_id in enumerate(["t1", "t1", "t9", None])
    ]
    data_dir = write_inputs(
        tmp_path, transaction_state=state_rows, correction_requests=requests
    )
    result_df = refunds.refund_before_after(spark, data_dir)
    expected_after = ("REFUNDED", 5.0, refunds.REFUND_RUN_TIME)
    assert_rows(
        result_df,
        [
            (
                "t1",
                "update",
                "status,last_updated_at",
                "COMPLETED",
                5.0,
                None,
                *expected_after,
            )
        ],
    )


def test_daily_pipeline_upserts_into_existing_state(spark, tmp_path):
    line = {
        "dt": january(1),
        "line": '{"event_id": "e1", "transaction_id": "t1", "status": "REFUNDED"}',
    }
    state_rows = [state_row("t1", "COMPLETED", 5), state_row("t2", "COMPLETED", 6)]
    result_df = daily_load.daily_pipeline(
        spark,
        write_inputs(tmp_path, transaction_state=state_rows, followup_lines=[line]),
    )
    expected = [("t1", "REFUNDED", None), ("t2", "COMPLETED", 6.0)]
    assert_rows(result_df.select("transaction_id", "status", "amount"), expected)


def test_pending_transaction_age_bucket_boundaries(spark):
    timestamps = [
        parse_utc("2026-01-09T00:01"),
        parse_utc("2026-01-09"),
        parse_utc("2026-01-03T00:01"),
        parse_utc("2026-01-03"),
        None,
    ]
    state_rows = [
        state_row(f"t{n}", "INITIATED", 2**n, last_updated_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    state_rows.append(state_row("done", "FAILED", 99))
    result_df = quality.count_pending_by_age(
        make_dataframe(spark, state_rows, schemas.STATE), parse_utc("2026-01-10")
    )
    expected = [
        ("under_a_day", 1, 1.0),
        ("under_a_week", 2, 6.0),
        ("a_week_or_more", 1, 8.0),
        ("unknown", 1, 16.0),
    ]
    assert_rows(result_df.select("age", "transactions", "pending_amount"), expected)


def test_history_audit_counts_invalid_transitions(spark):
    history = [
        change(txn_id, "insert", 1, 5, "INITIATED") for txn_id in ("t1", "t2", "t3")
    ]
    history += [
        change("t1", "insert", 2, 6),
        change("t2", "update", 2, 6, "INITIATED"),
        change("t9", "delete", 2, 6),
    ]
    history += [change("t3", "update", 3, 4, "FAILED")]
    result_df = audit_history(
        make_dataframe(spark, history, HISTORY), ["transaction_id"]
    )
    assert_rows(
        result_df,
        [
            (1, 3, 0, 0, 0, 0, True),
            (2, 3, 1, 1, 1, 0, False),
            (3, 1, 0, 0, 0, 1, False),
        ],
    )


def test_lookup_reports_deleted_or_unknown_transactions_as_not_found(spark):
    state_df = make_dataframe(
        spark, [state_row("t1", "REFUNDED"), state_row("t2", "FAILED")], schemas.STATE
    )
    history = [
        change("t1", "insert", 1, 1, "COMPLETED"),
        change("t1", "update", 3, 3, "REFUNDED"),
    ]
    history += [change("t2", "insert", 1, 1, "INITIATED"), change("t2", "delete", 2, 2)]
    result_df = lookups.look_up(
        state_df,
        make_dataframe(spark, history, HISTORY),
        ["t1", "t2", "t3", "t1"],
        parse_utc("2026-01-02"),
    )
    statuses = {
        "t1": ("REFUNDED", "COMPLETED"),
        "t2": ("FAILED", None),
        "t3": (None, None),
    }
    expected = [
        (txn_id, as_of, bool(status), status)
        for txn_id, status_pair in statuses.items()
        for as_of, status in zip(("now", "earlier"), status_pair)
    ]
    assert_rows(
        result_df.select("transaction_id", "as_of", "found", "status"), expected
    )


def test_replay_drift_detects_changes_missing_from_history(spark):
    state_rows = [
        state_row("sound", "FAILED"),
        state_row("stale", "REFUNDED"),
        state_row("lost", "FAILED"),
    ]
    history = [
        change(txn_id, "insert", 1, 1, "FAILED")
        for txn_id in ("sound", "stale", "purged")
    ]
    result_df = find_replay_drift(
        make_dataframe(spark, history, HISTORY),
        make_dataframe(spark, state_rows, schemas.STATE),
    )
    expected = [
        ("stale", "update", "status"),
        ("lost", "delete", None),
        ("purged", "insert", None),
    ]
    assert_rows(
        result_df.select("transaction_id", "change_type", "changed_fields"), expected
    )
