"""Check row numbering, ranking and joins against brute-force results on skewed data (a third of rows share a key)."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallylake.operators.dedupe import earliest_per_key, latest_per_key, top_per_key
from tallylake.operators.joins import as_of_join, band_join, lookup_join
from tallylake.operators.ordering import number_rows_per_key, number_rows, rank_rows
from tallylake.session import create_small_dataframe
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows, parse_utc

pytestmark = pytest.mark.usefixtures("many_slices")
# Thresholds at which no keys, one key and nearly all keys are treated as hot keys.
parametrize_rows_per_task = pytest.mark.parametrize("rows_per_task", [1_000, 40, 3])


def make_timestamped_rows(seed: int, count: int = 180) -> list[tuple]:
    """Generate (id, key, time) rows with ties and nulls."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None, "", *map(str, range(14))]
    timestamps = [
        None,
        *(parse_utc("1969-12-31") + timedelta(hours=6 * step) for step in range(12)),
    ]
    return [
        (row_id, rng.choice(keys), rng.choice(timestamps)) for row_id in range(count)
    ]


def make_timestamped_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "id long, key string, time timestamp"
    ).repartition(5)


def nulls_first_key(value):
    return (value is not None, value)


def test_row_numbers_follow_global_order_across_partitions(spark):
    rows = make_timestamped_rows(1)
    numbered_df = number_rows(
        make_timestamped_df(spark, rows), ["time", F.desc("id")], "number"
    )
    sorted_rows = sorted(rows, key=lambda row: (nulls_first_key(row[2]), -row[0]))
    assert [(row.id, row.number) for row in numbered_df.collect()] == [
        (row[0], n) for n, row in enumerate(sorted_rows, 1)
    ]


def test_identical_rows_are_distributed_across_partitions(spark):
    numbered_df = number_rows(
        spark.range(4_000, numPartitions=8).select(F.lit(1).alias("same")),
        ["same"],
        "number",
    )
    assert_rows(numbered_df.select("number"), zip(range(1, 4_001)))
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        <= 1_500
    )


def test_ties_share_a_rank_across_partitions(spark):
    rows = make_timestamped_rows(2)
    keys = [nulls_first_key(row[1]) for row in rows]
    expected = [
        (*row, 1 + sum(other < key for other in keys)) for row, key in zip(rows, keys)
    ]
    assert_rows(rank_rows(make_timestamped_df(spark, rows), ["key"], "rank"), expected)


@parametrize_rows_per_task
def test_row_numbers_restart_for_each_key(spark, rows_per_task):
    rows = make_timestamped_rows(3)
    key_counts = Counter()
    expected = []
    for row in sorted(rows, key=lambda row: (nulls_first_key(row[2]), row[0])):
        key_counts[row[1]] += 1
        expected.append((*row, key_counts[row[1]]))
    assert_rows(
        number_rows_per_key(
            make_timestamped_df(spark, rows),
            ["key"],
            ["time", "id"],
            "number",
            rows_per_task,
        ),
        expected,
    )


@parametrize_rows_per_task
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_standard_join(spark, how, rows_per_task):
    df = make_timestamped_df(spark, make_timestamped_rows(10))
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("", 2), (None, 3), ("7", None), ("unused", 5)],
        "key string, value int",
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how, rows_per_task),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


@parametrize_rows_per_task
def test_as_of_join_matches_latest_row_at_or_before_timestamp(spark, rows_per_task):
    left = make_timestamped_rows(4)
    right = make_timestamped_rows(5, 60)

    def find_as_of_match_id(key, ts):
        candidates = [
            (right_ts, right_id)
            for right_id, right_key, right_ts in right
            if key is not None and right_key == key and ts and right_ts
        ]
        return max(
            (candidate for candidate in candidates if candidate[0] <= ts),
            default=(None, None),
        )[1]

    input_dfs = make_timestamped_df(spark, left), make_timestamped_df(spark, right)
    joined_df = as_of_join(
        *input_dfs, ["key"], "time", "time", F.struct("time", "id"), rows_per_task
    )
    assert_rows(
        joined_df.select("id", "match.id"),
        [(left_id, find_as_of_match_id(key, ts)) for left_id, key, ts in left],
    )


@pytest.mark.parametrize(("hours", "rows_per_task"), [(18, 1_000), (18, 4), (0, 2)])
def test_band_join_emits_each_pair_once_with_inclusive_bounds(
    spark, hours, rows_per_task
):
    left = make_timestamped_rows(6)
    right = make_timestamped_rows(7)
    max_gap = timedelta(hours=hours)
    expected = [
        (left_id, right_id)
        for left_id, left_key, start in left
        for right_id, right_key, end in right
        if left_key is not None
        and left_key == right_key
        and start
        and end
        and start <= end <= start + max_gap
    ]
    right_df = make_timestamped_df(spark, right).toDF("later_id", "key", "later_time")
    joined_df = band_join(
        make_timestamped_df(spark, left),
        right_df,
        ["key"],
        "time",
        "later_time",
        max_gap,
        rows_per_task,
    )
    assert_rows(joined_df.select("id", "later_id"), expected)


def test_selects_earliest_latest_and_top_rows_per_key(spark):
    rows = make_timestamped_rows(8)
    groups = {}
    for row in sorted(rows, key=lambda row: (nulls_first_key(row[2]), row[0])):
        groups.setdefault(row[1], []).append(row)

    df = make_timestamped_df(spark, rows)
    assert_rows(
        earliest_per_key(df, ["key"], ["time", "id"]),
        [group[0] for group in groups.values()],
    )
    assert_rows(
        latest_per_key(df, ["key"], ["time", "id"]),
        [group[-1] for group in groups.values()],
    )
    expected_top_rows = [
        (*row, rank)
        for group in groups.values()
        for rank, row in enumerate(group[:3], 1)
    ]
    assert_rows(
        top_per_key(df, ["key"], [F.asc("time"), F.asc("id")], 3, "rank"),
        expected_top_rows,
    )


def test_hot_key_is_reduced_before_shuffle(spark):
    assert "row_number(), 1, Partial" in get_physical_plan(
        latest_per_key(
            make_timestamped_df(spark, make_timestamped_rows(9)), ["key"], ["time"]
        )
    )
