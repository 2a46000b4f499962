from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallylake.operators import stats
from tallylake.session import create_small_dataframe
from tests.support import assert_rows, collect_sorted_rows

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


@pytest.fixture
def column(spark):
    return lambda values: create_small_dataframe(
        spark, zip([*values, *NON_FINITE_VALUES]), "x double"
    )


def test_histogram_matches_numpy(column):
    values = np.random.default_rng(1).lognormal(size=500)
    counts, edges = np.histogram(values, 12)
    expected = zip(
        range(1, 13), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert_rows(stats.histogram(column(values), "x", 12), expected)


def test_histogram_has_one_bin_for_constant_values_and_no_bins_without_finite_values(
    column,
):
    assert_rows(stats.histogram(column([2.5, 2.5]), "x", 4), [(1, 2.5, 2.5, 2)])
    assert_rows(stats.histogram(column([]), "x", 4), [])


def test_zscore_filter_returns_no_rows_for_constant_values_across_partitions(spark):
    assert stats.zscore_filter(
        spark.range(1_003, numPartitions=7).select(F.lit(0.1).alias("x")), "x"
    ).isEmpty()


def test_zscore_filter_is_mean_centered_and_stddev_cutoff_is_not(column):
    df = column([99.0, 100.0, 101.0])
    assert stats.zscore_filter(df, "x").count() == 3
    assert stats.stddev_cutoff(df, "x").isEmpty()


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_sigma_clip_matches_numpy_with_and_without_large_offset(column, offset):
    values = np.round(np.random.default_rng(2).standard_t(3, 400), 2) + offset
    iterations = stats.sigma_clip(column(values), "x")
    for iteration in iterations:
        inliers = values[np.abs(values - values.mean()) < 3 * values.std()]
        assert iteration[1:] == pytest.approx(
            (len(values), values.mean(), values.std(), len(values) - len(inliers)),
            rel=1e-9,
        )
        values = inliers
    assert [iteration.rows_removed == 0 for iteration in iterations] == [False] * (
        len(iterations) - 1
    ) + [True]


def test_sigma_clip_removes_value_exactly_at_threshold(column):
    assert stats.sigma_clip(column([0.0] * 9 + [10.0]), "x") == [
        (1, 10, 1.0, 3.0, 1),
        (2, 9, 0.0, 0.0, 0),
    ]


def test_wide_table_profile_preserves_column_order(spark):
    wide_df = spark.range(3).select(
        *((F.col("id") + float(index)).alias(f"c.{index}") for index in range(30))
    )
    profile = collect_sorted_rows(
        stats.profile_columns(wide_df), "column_no", "column_name", "min_value"
    )
    assert sorted(profile) == [(index + 1, f"c.{index}", index) for index in range(30)]
