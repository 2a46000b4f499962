"""Tests for physical plan properties that matter at scale: predicate pushdown, pruning and shuffle counts."""

from __future__ import annotations

import re

import pytest

from tallylake.jobs import all_jobs
from tallylake.plans.payments.settlement import settle
from tallylake.sources.inputs import read_input
from tests.support import get_physical_plan, find_shuffled_scans

JOBS = all_jobs()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.mark.parametrize(
    ("name", "pushed", "expected_shuffles"),
    [
        ("corrected_transactions", "In(status", 0),
        ("logs_error_scan", "EqualTo(level,error)", 0),
        ("fare_zscore_filter", "GreaterThan(fare_amount,0.0)", 0),
        ("taxi_time_range_scan", "GreaterThanOrEqual(tpep_pickup_datetime", 0),
        ("state_as_of_time", "LessThanOrEqual(loaded_at", 1),
        ("state_as_of_batch", "LessThanOrEqual(batch_id,5)", 1),
        ("version_diff", "LessThanOrEqual(batch_id,9)", 1),
        ("correction_audit", "", 1),
        ("history_validity_periods", "", 1),
        ("stale_overwrites", "IsNotNull(transaction_id)", 1),
    ],
)
def test_plan_has_pushed_filters_single_scan_and_expected_shuffles(
    spark, odd_dir, name, pushed, expected_shuffles
):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert pushed in "".join(re.findall(r"PushedFilters: .*", plan))
    assert (len(get_scanned_columns(plan)), count_shuffles(plan)) == (
        1,
        expected_shuffles,
    )


def test_settlement_uses_column_pruning_and_partial_aggregation(spark, odd_dir):
    plan = get_physical_plan(settle(read_input(spark, odd_dir, "transaction_state")))
    assert get_scanned_columns(plan) == [{"merchant_id", "amount", "status"}]
    assert (
        count_shuffles(plan) == 1
        and "partial_sum" in plan
        and "SortAggregate" not in plan
    )


@pytest.mark.parametrize("name", ["lookup_by_key", "transaction_lookup"])
def test_lookup_pushes_id_filter_down_to_both_scans(spark, odd_dir, name):
    plan = get_physical_plan(JOBS[name](spark, odd_dir, transactions=["t-7"]))
    assert [
        "EqualTo(transaction_id,t-7)" in filters
        for filters in re.findall(r"PushedFilters: .*", plan)
    ] == [True, True]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "name, filtered, whole",
    [("state_at_request_time", 1, 1), ("refund_before_after", 2, 0)],
)
def test_broadcast_semi_join_filters_large_tables_before_shuffle(
    spark, odd_dir, name, filtered, whole
):
    plan = get_physical_plan(JOBS[name](spark, odd_dir))
    assert (
        plan.count("BroadcastHashJoin LeftSemi"),
        len(find_shuffled_scans(plan)),
    ) == (filtered, whole)


def test_corrections_join_to_sales_without_checkpoint(spark, odd_dir):
    plan = get_physical_plan(JOBS["corrections_to_originals"](spark, odd_dir))
    assert "ExistingRDD" not in plan and (
        len(get_scanned_columns(plan)),
        count_shuffles(plan),
    ) == (2, 2)


def test_load_before_compaction_scans_input_once(spark, odd_dir, write_plans):
    JOBS["taxi_compaction"](spark, odd_dir)
    assert (
        len(get_scanned_columns(write_plans[0])),
        count_shuffles(write_plans[0]),
    ) == (1, 0)


def test_date_range_read_prunes_partitions(spark, odd_dir):
    days = {
        re.search(r"dt=([\d-]+)", path)[1]
        for path in JOBS["read_payment_days"](spark, odd_dir).inputFiles()
    }
    assert days == {f"2026-01-{day}" for day in range(19, 23)}


def test_each_line_is_parsed_once(spark, odd_dir):
    assert (
        get_physical_plan(JOBS["read_payment_days"](spark, odd_dir)).count("from_json")
        == 1
    )
