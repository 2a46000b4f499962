"""Approximate quantiles and distinct counts using bounded-size sketches.

A table with a million files produces a million sketches per group, too many for one task to merge. Sketches are
therefore merged in two stages: within shards first, then across them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName
from tallylake.functions.numbers import finite_or_null
from tallylake.sizing import task_salt

# A KLL sketch of this size takes about 100 KiB, and 99% of its quantiles have a rank error below 0.07%.
_QUANTILE_SKETCH_SIZE = 4096
# A HyperLogLog sketch with 2 ** 12 registers takes at most 4 KiB and has a standard error of 1.6%.
_DISTINCT_SKETCH_BITS = 12
_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch that can be stored and merged later."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _DISTINCT_SKETCH_BITS
    )


def estimate_distinct(sketches: ColumnOrName) -> Column:
    """Aggregate `distinct_sketch` results into an estimate of their combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def sketch_quantiles(
    df: DataFrame, group_by: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute named approximate quantiles and the exact `value_count` and `max_value` of an integer column per group.

    Every quantile is one of the group's values. Groups with only nulls are omitted.
    """
    shards = (
        df.dropna(subset=[column])
        .withColumn("_shard", task_salt())
        .groupBy(*group_by, "_shard")
    )
    per_shard = shards.agg(
        F.count("*").alias("value_count"),
        F.max(column).alias("max_value"),
        F.kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    return per_shard.groupBy(*group_by).agg(
        F.sum("value_count").alias("value_count"),
        *(
            F.kll_sketch_get_quantile_bigint(merged, F.lit(rank)).alias(name)
            for name, rank in quantiles.items()
        ),
        F.max("max_value").alias("max_value"),
    )


def sketch_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each double column's finite values and estimate their distinct count and quartiles, in one pass."""
    values = df.select(
        task_salt().alias("_shard"),
        *(finite_or_null(name).alias(name) for name in columns),
    )
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            distinct_sketch(name).alias("distinct"),
            F.kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        for name in columns
    ]
    per_shard = (
        values.groupBy("_shard")
        .agg(F.array(*sketches).alias("sketches"))
        .select(F.inline("sketches"))
    )
    count = F.sum("value_count")
    merged = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    quartiles = (
        F.when(count > 0, F.kll_sketch_get_quantile_double(merged, F.lit(rank))).alias(
            name
        )
        for name, rank in _QUARTILES.items()
    )
    # An empty table has no shards, so add placeholder rows to keep every column in the output.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"),
        F.lit(0).alias("value_count"),
    )
    per_column = per_shard.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return per_column.agg(
        count.alias("value_count"),
        estimate_distinct("distinct").alias("distinct_values"),
        *quartiles,
    )
