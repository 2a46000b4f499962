from __future__ import annotations

from pyspark.sql import functions as F

from tallylake.operators.joins import filter_by_keys
from tallylake.sizing import (
    HotKeys,
    get_shuffle_partitions,
    repartition_small_scan,
    scale_shuffle_partitions,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


def test_filter_by_keys_broadcasts_only_small_key_sets(spark, no_broadcasts):
    df = spark.range(1_000).selectExpr("id AS value", "nullif(id, 0) AS key")
    for num_key_rows, expect_broadcast in ((6, True), (3_000_000, False)):
        filtered_df = filter_by_keys(
            df,
            spark.range(num_key_rows).selectExpr("nullif(id % 3, 0) AS key"),
            ["key"],
        )
        assert (
            "BroadcastHashJoin" in get_physical_plan(filtered_df)
        ) == expect_broadcast
        assert_rows(filtered_df, [(1, 1), (2, 2)])


def test_shuffle_partitions_grow_with_input_unless_user_configured(spark):
    session = spark.newSession()
    scale_shuffle_partitions(session.range(2**32))
    assert get_shuffle_partitions(session) == 8
    session.conf.unset("spark.sql.shuffle.partitions")
    for num_rows, expected_partitions in (
        (1_000, 200),
        (2**32, 1_024),
        (2**33, 2_048),
        (2**32, 2_048),
    ):
        scale_shuffle_partitions(session.range(num_rows))
        assert get_shuffle_partitions(session) == expected_partitions


def test_hot_key_limit_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "300")
    df = session.range(7_500).selectExpr("id % 2500 AS key")
    assert len(HotKeys.find(df, ["key"], rows_per_task=2).tasks) == 2_500


def test_only_small_scans_are_repartitioned(spark):
    small_df = spark.range(10**6, numPartitions=1)
    large_df = spark.range(10**12)
    assert (
        "RoundRobinPartitioning" in get_physical_plan(repartition_small_scan(small_df))
        or spark.sparkContext.defaultParallelism == 1
    )
    assert repartition_small_scan(large_df) is large_df


def test_sampling_detects_hot_keys_and_estimates_task_counts(spark):
    key = F.expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN NULL ELSE id END")
    df = spark.range(90_000).select(key.alias("key"))
    hot_keys = HotKeys.find(df, ["key"], rows_per_task=1_000)

    tasks_by_key = dict(
        collect_sorted_rows(
            df.filter(hot_keys.is_hot())
            .select("key", hot_keys.tasks_needed())
            .distinct()
        )
    )
    assert tasks_by_key.keys() == {-1, None}
    assert 27 <= tasks_by_key[-1] <= 34 and 5 <= tasks_by_key[None] <= 8
    assert df.filter(~hot_keys.is_hot() & (hot_keys.tasks_needed() != 1)).isEmpty()
    assert not HotKeys.find(spark.range(5_000), ["id"], rows_per_task=1_000)
