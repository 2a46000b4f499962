"""Tests that a history table reconstructs every retained snapshot, including after restore and expiry."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tallylake.errors import ConflictError, VersionError
from tallylake.operators import history as histories
from tallylake.schemas import DOUBLE, STRING, columns
from tallylake.session import create_small_dataframe
from tallylake.tables.history import HistoryTable, TrackedTable
from tests.support import assert_rows, list_data_files, parse_utc

SCHEMA = columns(key=STRING, value=DOUBLE)
KEYS = ["key"]
# The snapshot after each batch. Key "b" is deleted and reinserted, and "c" is updated to null and back to NaN.
SNAPSHOTS = {
    1: {"a": 1.0, "b": 2.0},
    3: {"a": 1.0, "c": math.nan},
    4: {"a": 5.0, "b": None, "c": None},
    9: {"b": None, "c": math.nan, "d": 0.0},
}
SNAPSHOT_STRATEGY = st.dictionaries(
    st.sampled_from(["", "a", "A", "b", "c"]),
    st.sampled_from([None, math.nan, 0.0, 1.5]),
)


def loaded_at(batch_id: int):
    return parse_utc("2026-01-01") + timedelta(days=batch_id)


def changes(spark, before: dict, after: dict):
    return histories.record_changes(
        *(
            create_small_dataframe(spark, snapshot.items(), SCHEMA)
            for snapshot in (before, after)
        ),
        KEYS,
    )


@pytest.fixture
def history(spark, root) -> HistoryTable:
    table = HistoryTable.create(spark, root, SCHEMA, KEYS)
    before = {}
    for batch_id, snapshot in SNAPSHOTS.items():
        table.append(changes(spark, before, snapshot), batch_id, loaded_at(batch_id))
        before = snapshot
    return table


def assert_snapshots(history: HistoryTable, snapshots: dict) -> None:
    for batch_id, snapshot in snapshots.items():
        assert_rows(history.state_at(batch_id).drop("batch_id"), snapshot.items())


@given(before=SNAPSHOT_STRATEGY, after=SNAPSHOT_STRATEGY)
@example(before=SNAPSHOTS[3], after=SNAPSHOTS[9])
def test_recorded_changes_are_minimal_and_reproduce_new_snapshot(spark, before, after):
    changes_df = changes(spark, before, after)
    assert_rows(
        histories.apply_changes(
            create_small_dataframe(spark, before.items(), SCHEMA), changes_df, KEYS
        ),
        after.items(),
    )
    changed_keys = [
        key
        for key in before | after
        if repr(before.get(key, "absent")) != repr(after.get(key, "absent"))
    ]
    assert_rows(changes_df.select("key"), zip(changed_keys))


def test_time_travel_by_batch_id_and_timestamp(history):
    assert_snapshots(history, {0: {}, **SNAPSHOTS, 8: SNAPSHOTS[4]})
    for as_of, snapshot in (
        (loaded_at(4), SNAPSHOTS[4]),
        (loaded_at(4) - timedelta(microseconds=1), SNAPSHOTS[3]),
    ):
        assert_rows(
            histories.state_at_time(history.read(), KEYS, as_of).drop("batch_id"),
            snapshot.items(),
        )
    assert histories.audit_history(history.read(), KEYS).filter("NOT passed").isEmpty()


def test_restore_appends_batch_and_preserves_earlier_snapshots(history):
    history.restore(3)
    assert_snapshots(history, {10: SNAPSHOTS[3], 9: SNAPSHOTS[9]})


def test_expire_keeps_retained_snapshots_and_deletes_expired_files(history, root):
    files_before = list_data_files(root)
    assert history.expire(older_than=loaded_at(4)) == []
    assert_snapshots(history, {4: SNAPSHOTS[4], 9: SNAPSHOTS[9]})
    assert files_before - list_data_files(root) and files_before & list_data_files(root)
    with pytest.raises(VersionError):
        history.state_at(3)

    history.expire(older_than=loaded_at(99))
    assert_snapshots(history, {9: SNAPSHOTS[9]})


def test_append_is_idempotent_and_rejects_duplicate_source(spark, root):
    table = HistoryTable.create(spark, root, SCHEMA, KEYS)
    changes_df = changes(spark, {}, SNAPSHOTS[1])
    for _ in range(2):
        table.append(changes_df, 1, source="nightly")
    table.append_batches(table.read())
    assert table.read().count() == 2
    with pytest.raises(ConflictError):
        table.append(changes_df, 2, source="nightly")


def test_state_catches_up_after_crash_between_history_and_state_writes(spark, root):
    table = TrackedTable.create(spark, root, SCHEMA, KEYS)
    table.apply(changes(spark, {}, SNAPSHOTS[1]))
    table.history.append(changes(spark, SNAPSHOTS[1], SNAPSHOTS[3]), 2)
    table.history.append(changes(spark, SNAPSHOTS[3], SNAPSHOTS[4]), 3)

    reopened_table = TrackedTable.create(spark, root, SCHEMA, KEYS)
    assert_rows(reopened_table.state.read().drop("batch_id"), SNAPSHOTS[1].items())
    reopened_table.catch_up()
    assert_rows(reopened_table.state.read().drop("batch_id"), SNAPSHOTS[4].items())
