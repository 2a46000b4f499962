"""Outlier filters, histograms and column profiles. Numeric statistics use only finite values.

A column-level statistic is a single row, so it is applied as a literal or a scalar subquery, never through a join.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import quoted
from tallylake.functions.numbers import is_finite, safe_ratio
from tallylake.operators.merge import union_all
from tallylake.sources.folders import checkpoint

# Whole-stage codegen only applies to aggregation buffers of at most 100 fields, and a profiled double takes 8.
_COLUMNS_PER_PROFILE = 12


class ColumnStats(NamedTuple):
    """A column's minimum, maximum, mean and population standard deviation; all None if it has no finite values."""

    low: float | None
    high: float | None
    mean: float | None
    deviation: float | None


class ClippingRound(NamedTuple):
    """Statistics at the start of one round of sigma clipping, and the number of rows it removed."""

    round_no: int
    rows_in: int
    mean: float
    deviation: float
    rows_removed: int


def double_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns of type double."""
    return [name for name, data_type in df.dtypes if data_type == "double"]


def compute_column_stats(df: DataFrame, column: str) -> ColumnStats:
    """Compute a column's summary statistics in one pass."""
    values = df.select(column).filter(is_finite(column))
    low, high, mean, stddev = values.agg(
        F.min(column), F.max(column), F.avg(column), F.stddev_pop(column)
    ).first()
    # Rounding error can give a constant column a tiny standard deviation, which would inflate z-scores.
    return (
        ColumnStats(low, high, low, 0.0)
        if low is not None and low == high
        else ColumnStats(low, high, mean, stddev)
    )


def with_statistics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Add table-level aggregates to every row using a single scalar subquery."""
    summary = df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()
    return df.withColumn("_summary", summary).select(*df.columns, "_summary.*")


def zscore_filter(
    df: DataFrame,
    column: str,
    threshold: float = 3.0,
    spread: ColumnStats | None = None,
) -> DataFrame:
    """Keep rows with a positive value strictly within `threshold` standard deviations of the mean, adding `zscore`.

    The mean and standard deviation include non-positive values. Pass `spread` to reuse precomputed statistics.
    """
    spread = spread or compute_column_stats(df, column)
    zscore = safe_ratio(F.col(column) - F.lit(spread.mean), F.lit(spread.deviation))
    return df.withColumn("zscore", zscore).filter(
        (F.col(column) > 0) & (F.abs("zscore") < threshold)
    )


def stddev_cutoff(
    df: DataFrame,
    column: str,
    threshold: float = 3.0,
    spread: ColumnStats | None = None,
) -> DataFrame:
    """Keep rows with a value strictly between 0 and `threshold` standard deviations, without centring on the mean."""
    spread = spread or compute_column_stats(df, column)
    return df.filter(
        (F.col(column) > 0) & (F.col(column) < threshold * (spread.deviation or 0.0))
    )


def histogram(
    df: DataFrame, column: str, bins: int, spread: ColumnStats | None = None
) -> DataFrame:
    """Return (bin, lower_edge, upper_edge, row_count) for equal-width bins between the minimum and maximum.

    Empty bins are kept and the last includes its upper edge. A constant column gives one bin, and an empty one none.
    """
    spread = spread or compute_column_stats(df, column)
    low, span = (
        (0.0, 0.0) if spread.low is None else (spread.low, spread.high - spread.low)
    )
    output_bins = 0 if spread.low is None else bins if span else 1
    bin_no = (
        F.least(F.floor(bins * (F.col(column) - low) / span), F.lit(bins - 1)) + 1
        if span
        else F.lit(1)
    )

    binned = df.filter(is_finite(column)).select(
        bin_no.alias("bin"), F.lit(1).alias("weight")
    )
    all_bins = df.sparkSession.range(1, output_bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )
    counts = (
        binned.union(all_bins).groupBy("bin").agg(F.sum("weight").alias("row_count"))
    )
    return counts.select(
        F.col("bin").cast("int"),
        (low + (F.col("bin") - 1) * span / bins).alias("lower_edge"),
        (low + F.col("bin") * span / bins).alias("upper_edge"),
        "row_count",
    )


def sigma_clip(
    df: DataFrame, column: str, threshold: float = 3.0
) -> list[ClippingRound]:
    """Remove values `threshold` or more standard deviations from the mean until convergence; return per-round stats.

    The table is scanned once to count each distinct value. The remaining values always form an interval, so each round
    is one filtered aggregate of those counts. Sums are centred on the previous mean, and recomputed if the new mean is
    so far from it that the variance would lose precision.
    """
    value, weight = F.col("value"), F.col("count")
    counts = checkpoint(
        df.filter(is_finite(column)).groupBy(F.col(column).alias("value")).count()
    )
    low, high = -math.inf, math.inf
    rounds: list[ClippingRound] = []
    centre = 0.0
    while True:
        offset = value - centre
        row_count, min_value, max_value, offset_sum, offset_sum_sq = (
            counts.filter((value > low) & (value < high))
            .agg(
                F.sum(weight),
                F.min(value),
                F.max(value),
                F.sum(weight * offset),
                F.sum(weight * offset * offset),
            )
            .first()
        )
        if rounds:
            rounds[-1] = rounds[-1]._replace(
                rows_removed=rounds[-1].rows_in - (row_count or 0)
            )
        if not row_count:
            return rounds
        if min_value == max_value:
            return [
                *rounds,
                ClippingRound(len(rounds) + 1, row_count, min_value, 0.0, 0),
            ]
        mean_offset = offset_sum / row_count
        mean = centre + mean_offset
        variance = offset_sum_sq / row_count - mean_offset * mean_offset
        needs_recentring = mean_offset * mean_offset > 100 * variance and mean != centre
        centre = mean
        if needs_recentring:
            continue
        stddev = math.sqrt(max(variance, 0.0))
        rounds.append(ClippingRound(len(rounds) + 1, row_count, mean, stddev, 0))
        low = max(low, mean - threshold * stddev)
        high = min(high, mean + threshold * stddev)
        if low < min_value and max_value < high:
            return rounds


def _profile_column_batch(df: DataFrame, first_column_no: int) -> DataFrame:
    metrics = {
        "min_value": "min",
        "max_value": "max",
        "mean_value": "avg",
        "stddev_value": "stddev_pop",
    }
    profiles = []
    for name, data_type in df.dtypes:
        finite_value = f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
        metric_exprs = (
            (
                f"{aggregate}({finite_value}) AS {metric}"
                if data_type == "double"
                else f"double(NULL) AS {metric}"
            )
            for metric, aggregate in metrics.items()
        )
        profiles.append(
            f"struct(count({quoted(name)}) AS non_null, {', '.join(metric_exprs)})"
        )
    summary = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(profiles)}) AS profiles"
    )
    names, types = (F.lit(list(values)) for values in zip(*df.dtypes))
    return summary.select("row_count", F.posexplode("profiles")).select(
        F.get(names, "pos").alias("column_name"),
        (F.col("pos") + first_column_no).alias("column_no"),
        F.get(types, "pos").alias("data_type"),
        "row_count",
        "col.*",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, counts and, for doubles, summary stats. Each column is read once."""
    return union_all(
        _profile_column_batch(
            df.select(*map(quoted, df.columns[start : start + _COLUMNS_PER_PROFILE])),
            start + 1,
        )
        for start in range(0, len(df.columns), _COLUMNS_PER_PROFILE)
    )
