"""Tests for nondeterministic jobs: compare sketches and samples to exact results, and listings to files on disk."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.operators.schema import conform_to_schema
from tallylake.operators.sketches import sketch_columns
from tallylake.plans.payments import arrivals, quality, trends
from tallylake.plans.recipes import evolving
from tallylake.plans.trips import exploration, files, loading
from tests.support import (
    assert_rows,
    list_data_files,
    january,
    collect_sorted_rows,
    run_sql,
)


def exact(data_dir: str, query: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]


def assert_quantiles(estimates, probabilities, values, rank_error: float) -> None:
    sorted_values, size = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = math.floor((probability - rank_error) * size)
        max_rank = math.ceil((probability + rank_error) * size)
        assert estimate in sorted_values[max(min_rank, 1) - 1 : max_rank]


def test_lag_quantiles_are_within_rank_error(spark, data_dir):
    lag_expr = (
        "floor((epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6)::BIGINT"
    )
    lags = dict(
        exact(
            data_dir,
            f"SELECT dt, list({lag_expr}) FROM payment_events WHERE {lag_expr} IS NOT NULL GROUP BY dt",
        )
    )
    daily_stats = arrivals.approx_arrival_lag(spark, data_dir).collect()
    assert sorted(row.dt for row in daily_stats) == sorted(lags)
    for row in daily_stats:
        assert (row.deliveries, row.max_lag) == (len(lags[row.dt]), max(lags[row.dt]))
        assert_quantiles(
            (row.p50_lag, row.p95_lag, row.p99_lag),
            (0.5, 0.95, 0.99),
            lags[row.dt],
            0.002,
        )


def test_approx_trip_profile_is_within_tolerance(spark, data_dir):
    profile = exploration.approx_trip_profile(spark, data_dir).collect()
    assert len(profile) == 12
    for column, count, distinct_count, *quartiles in profile:
        values = [
            value
            for (value,) in exact(
                data_dir, f"SELECT {column} FROM taxi_trips WHERE isfinite({column})"
            )
        ]
        assert count == len(values) and abs(
            distinct_count - len(set(values))
        ) <= 0.1 * len(set(values))
        if values:
            assert_quantiles(quartiles, (0.25, 0.5, 0.75), values, 0.005)
        else:
            assert quartiles == [None] * 3


def test_column_sketches_stay_accurate_beyond_their_capacity(spark):
    size = 200_000
    df = spark.range(size, numPartitions=16).selectExpr(
        f"double(id * 7919 % {size}) AS x"
    )
    _, count, distinct_count, *quartiles = sketch_columns(df, ["x"]).first()
    assert count == size and abs(distinct_count - size) < 0.05 * size
    assert_quantiles(quartiles, (0.25, 0.5, 0.75), range(size), 0.005)


def test_approx_merchant_distinct_counts_are_within_tolerance(spark, data_dir):
    count_exprs = "count(DISTINCT dt), count(DISTINCT customer_id), count(DISTINCT transaction_id)"
    exact_counts = {
        row[0]: row[1:]
        for row in exact(
            data_dir,
            f"SELECT merchant_id, {count_exprs} FROM payment_events GROUP BY 1",
        )
    }
    estimates = trends.approx_merchant_customers(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for merchant, days, *approx_counts in estimates:
        assert days == exact_counts[merchant][0]
        assert all(
            abs(estimate - expected) <= 0.05 * expected
            for estimate, expected in zip(approx_counts, exact_counts[merchant][1:])
        )


def test_daily_sketches_are_compact_and_merge_over_date_range(spark):
    deliveries_df = spark.range(150_000).selectExpr(
        "'m1' AS merchant_id",
        "date_add('2026-01-01', int(id % 3)) AS dt",
        "string(id % 20000) AS customer_id",
        "string(id) AS transaction_id",
    )
    sketches_df = trends.build_daily_sketches(deliveries_df)
    assert sketches_df.agg(F.max(F.length("transactions"))).first()[0] < 5_000
    _, days, customers, transactions = trends.estimate_reach(
        sketches_df, january(2), january(3)
    ).first()
    assert (
        days == 2
        and abs(customers - 20_000) < 1_000
        and abs(transactions - 100_000) < 5_000
    )


def test_stratified_sample_draws_requested_rows_per_status(spark, data_dir):
    status_by_transaction = dict(
        exact(data_dir, "SELECT transaction_id, status FROM transaction_state")
    )
    sample = (
        quality.sample_transactions(spark, data_dir, size=5)
        .orderBy("sample_no")
        .collect()
    )
    assert all(
        status_by_transaction[row.transaction_id] == row.status for row in sample
    )
    for status, size in Counter(status_by_transaction.values()).items():
        sampled_rows = [row for row in sample if row.status == status]
        assert [(row.sample_no, row.status_rows) for row in sampled_rows] == [
            (i + 1, size) for i in range(min(size, 5))
        ]
        assert [row.transaction_id for row in sampled_rows] == sorted(
            {row.transaction_id for row in sampled_rows}
        )


def test_sample_is_uniform_and_depends_only_on_seed(spark):
    state_df = conform_to_schema(
        spark.range(4_000).selectExpr("format_string('t-%04d', id) AS transaction_id"),
        schemas.STATE,
    )

    def sample_ids(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            quality.sample_by_status(df, 100, seed), "transaction_id"
        )

    sample = sample_ids(state_df, seed=1)
    assert (
        sample
        == sample_ids(state_df.repartition(3), seed=1)
        != sample_ids(state_df, seed=2)
    )
    assert 35 <= sum(transaction_id < "t-2000" for (transaction_id,) in sample) <= 65


def test_inventory_matches_files_on_disk(spark, data_dir, root):
    inventory = files.data_file_inventory(spark, data_dir, output=root).collect()
    inventory_by_path = {
        Path(unquote(urlparse(row.file_path).path)): row for row in inventory
    }
    assert inventory_by_path.keys() == list_data_files(root)
    files_per_day = Counter(row.pickup_day for row in inventory)
    for path, row in inventory_by_path.items():
        assert (row.size_bytes, row.record_count) == (
            path.stat().st_size,
            pq.read_metadata(path).num_rows,
        )
        assert row.is_small and row.should_compact == (
            files_per_day[row.pickup_day] > 1
        )


def test_file_and_partition_statistics_match_source_tables(spark, data_dir):
    agg_exprs = (
        "count(*), count(*) - count(amount), min(amount) FILTER (NOT isnan(amount))"
    )
    assert_rows(
        evolving.file_stats(spark, data_dir).select(
            "record_count", "null_count", "lower_bound"
        ),
        exact(data_dir, f"SELECT {agg_exprs} FROM payment_events HAVING count(*) > 0"),
    )
    borough_stats = exact(
        data_dir, "SELECT borough, count(*), 1 FROM film_permits GROUP BY borough"
    )
    assert_rows(evolving.partition_stats(spark, data_dir), borough_stats)


def test_export_is_globally_sorted_in_filename_order(spark, odd_dir, root, many_slices):
    row_count = loading.trips_sorted_export(spark, odd_dir, output=root).count()
    paths = sorted(list_data_files(root))
    assert len(paths) > 1
    assert [
        row_no for path in paths for row_no in pq.read_table(path)["row_no"].to_pylist()
    ] == list(range(1, row_count + 1))
