"""Tests for write-audit-publish: changes must pass their audit and are published at most once."""

from __future__ import annotations

import pytest

from tallylake import schemas
from tallylake.errors import AuditError, ConflictError
from tallylake.plans.payments import publishing, refunds
from tallylake.plans.payments.model import KEY
from tallylake.tables.history import TrackedTable
from tallylake.tables.staging import StagingTable
from tests.support import (
    assert_rows,
    list_data_files,
    make_dataframe,
    collect_sorted_rows,
    parse_utc,
    write_inputs,
)

CHANGE_SCHEMA = schemas.columns(schemas.STATE, op=schemas.STRING)


def changes(spark, **statuses):
    """Build one change row per transaction: a delete if its status is None, otherwise an upsert."""
    rows = [
        {
            "transaction_id": txn_id,
            "status": status,
            "op": "update" if status else "delete",
        }
        for txn_id, status in statuses.items()
    ]
    return make_dataframe(spark, rows, CHANGE_SCHEMA)


def read_transaction_statuses(table: TrackedTable) -> dict:
    return dict(
        collect_sorted_rows(table.state.refresh().read(), "transaction_id", "status")
    )


@pytest.fixture
def table(spark, root) -> TrackedTable:
    """Create a tracked table with t1 and t2 written in batch 1 and t3 in batch 2."""
    tracked_table = TrackedTable.create(spark, root, schemas.STATE, KEY)
    tracked_table.history.append(changes(spark, t1="COMPLETED", t2="COMPLETED"), 1)
    tracked_table.apply(changes(spark, t3="INITIATED"))
    return tracked_table


@pytest.fixture
def staging(spark, tmp_path) -> StagingTable:
    stages = [
        ("misspelled", 2, {"t1": "refunded"}),
        ("overtaken", 1, {"t3": "FAILED"}),
        ("good", 2, {"t1": "REFUNDED", "t2": None}),
        ("rival", 2, {"t1": "CHARGEBACK", "t5": "COMPLETED"}),
        ("old_but_apart", 1, {"t5": "FAILED"}),
    ]
    staging_table = StagingTable.create(spark, str(tmp_path / "staging"), schemas.STATE)
    for day, (stage_id, base_batch_id, statuses) in enumerate(stages, start=1):
        staging_table.stage(
            changes(spark, **statuses),
            stage_id,
            base_batch_id,
            parse_utc(f"2026-01-0{day}"),
        )
    return staging_table


def test_only_valid_conflict_free_stage_is_published_once(table, staging):
    initial_statuses = read_transaction_statuses(table)
    staged_df = staging.read()
    for stage_id, expected_error in (
        ("misspelled", AuditError),
        ("unknown", AuditError),
        ("overtaken", ConflictError),
    ):
        with pytest.raises(expected_error):
            publishing.publish_stage(table, staged_df, stage_id)
    assert read_transaction_statuses(table) == initial_statuses

    assert publishing.publish_stage(table, staged_df, "good") == 3
    assert read_transaction_statuses(table) == {"t1": "REFUNDED", "t3": "INITIATED"}
    with pytest.raises(ConflictError, match="already"):
        publishing.publish_stage(table, staged_df, "good")


def test_publish_queue_skips_invalid_and_conflicting_stages(table, staging):
    results = publishing.publish_queue(table, staging.read())
    assert [(result.outcome, result.state_rows) for result in results] == [
        ("failed_audit", 3),
        ("conflict", 3),
        ("published", 2),
        ("conflict", 2),
        ("published", 3),
    ]
    assert read_transaction_statuses(table) == {
        "t1": "REFUNDED",
        "t3": "INITIATED",
        "t5": "FAILED",
    }
    assert table.history.sources == {"good": 3, "old_but_apart": 4}
    assert "published" not in [
        result.outcome for result in publishing.publish_queue(table, staging.read())
    ]


def test_discard_removes_entire_stages_and_their_files(staging):
    for _ in range(2):
        staging.discard(["rival", "unknown"], older_than=parse_utc("2026-01-03"))
        assert_rows(
            staging.read().select("stage_id").distinct(),
            [("good",), ("old_but_apart",)],
        )
    assert len({path.parent for path in list_data_files(staging.stored.root)}) == 2


def test_manual_refunds_are_idempotent_and_preserve_previous_version(
    spark, root, tmp_path
):
    state_rows = [
        {"transaction_id": txn_id, "status": "COMPLETED"} for txn_id in ("t1", "t2")
    ]
    requests = [
        {"request_id": request_id, "transaction_id": txn_id}
        for request_id, txn_id in enumerate(["t1", "t1", "T2", None])
    ]
    data_dir = write_inputs(
        tmp_path / "data", transaction_state=state_rows, correction_requests=requests
    )
    for _ in range(2):
        refunds.apply_manual_refunds(spark, data_dir, output=root)

    table = TrackedTable.create(spark, root, schemas.STATE, KEY)
    assert read_transaction_statuses(table) == {"t1": "REFUNDED", "t2": "COMPLETED"}
    assert collect_sorted_rows(table.history.read(), "transaction_id", "op") == [
        ("t1", "update")
    ]
    assert collect_sorted_rows(table.state.read(1), "status") == [("COMPLETED",)] * 2
