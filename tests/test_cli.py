"""End-to-end tests of CLI workflows. All events are synthetic."""

from __future__ import annotations

import pytest

from tallylake import schemas
from tallylake.cli import build_parser, main
from tallylake.jobs import all_jobs
from tests.support import (
    list_data_files,
    make_delivery,
    make_dataframe,
    collect_sorted_rows,
    write_feed,
)

DELIVERIES = [
    make_delivery(1, "e1", "t1", "COMPLETED", "01T10:00", merchant_id="m1", amount=100),
    make_delivery(3, "e2", "t2", "COMPLETED", "03T10:00", merchant_id="m2", amount=40),
]


@pytest.fixture
def saved(spark, tmp_path_factory):
    """Return a helper that runs a command with `--save` and collects the given columns of its output."""

    def run_and_collect(*args: str, columns: str) -> list[tuple]:
        path = str(tmp_path_factory.mktemp("saved") / "result")
        assert main([*args, "--save", path]) == 0
        return collect_sorted_rows(spark.read.parquet(path), *columns.split())

    return run_and_collect


def test_load_settle_refund_diff_and_rollback(saved, root, tmp_path, capsys):
    tables_args = ("--tables", root)
    state_args = ("--table", f"{root}/state")
    assert (
        main(
            ["load", *tables_args, "--feed", write_feed(tmp_path / "feed", DELIVERIES)]
        )
        == 0
    )
    assert saved("settle", *tables_args, columns="merchant_id payout_rank") == [
        ("m1", 1),
        ("m2", 2),
    ]

    assert (
        main(["refund", *tables_args, "t1", "unknown", "--at", "2026-01-04T06:00"]) == 0
    )
    assert capsys.readouterr().out == "3\n"
    assert saved("diff", *tables_args, "2", columns="transaction_id after_status") == [
        ("t1", "REFUNDED")
    ]
    assert saved("lookup", *tables_args, "t1", columns="status") == [("REFUNDED",)]
    assert saved("lookup", *tables_args, "t1", "--version", "2", columns="status") == [
        ("COMPLETED",)
    ]
    mismatch_query = "SELECT event_id FROM event_log JOIN state USING (transaction_id) WHERE event_type != state.status"
    assert saved("query", *tables_args, mismatch_query, columns="event_id") == [("e1",)]

    assert (
        main(["rollback", *state_args, "2"])
        == main(["compact", *tables_args])
        == main(["expire", *state_args])
        == 0
    )
    assert saved("versions", *state_args, columns="version operation") == [
        (5, "compact"),
        (6, "expire"),
    ]
    assert saved(
        "settle", *tables_args, "--at", "2999-01-01", columns="net_payout"
    ) == [(100.0,), (40.0,)]
    assert main(["settle", *tables_args, "--version", "1"]) == 1


def test_stream_ingests_only_new_files(spark, saved, root, tmp_path):
    inbox = str(tmp_path / "inbox")
    for delivery_count in (1, 2):
        make_dataframe(spark, DELIVERIES[:delivery_count], schemas.DELIVERY).write.mode(
            "append"
        ).parquet(inbox)
        logged_events = saved(
            "stream",
            "event_log",
            "--inbox",
            inbox,
            "--tables",
            root,
            columns="event_id",
        )
        assert logged_events == [("e1",), ("e2",)][:delivery_count]


def test_job_keyword_arguments_are_cli_options(saved, odd_dir):
    assert set(
        saved(
            "run",
            "largest_transactions",
            "--data",
            odd_dir,
            "--count",
            "1",
            columns="amount_rank",
        )
    ) == {(1,)}
    assert (
        saved(
            "run",
            "state_as_of_time",
            "--data",
            odd_dir,
            "--at",
            "2001-01-01",
            columns="status",
        )
        == []
    )


def test_parser_resolves_every_job_by_name():
    parser = build_parser()
    assert all(
        parser.parse_args(["run", name, "--data", "."]).job is job
        for name, job in all_jobs().items()
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [["settle"], ["compact"], ["refund", "t1"], ["load", "--feed", "nowhere"]],
)
def test_invalid_directory_reports_error_and_writes_no_data(root, capsys, command):
    assert main([*command, "--tables", root]) == 1
    assert capsys.readouterr().err.startswith("tallylake: there ")
    assert not list_data_files(root)
