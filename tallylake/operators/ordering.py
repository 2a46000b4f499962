"""Row numbers, ranks and running aggregates that avoid processing a whole table or hot key in one task.

A plain window function has that bottleneck. Here rows are split into sorted range partitions of roughly equal size.
Each is processed independently, then adjusted across boundaries using a summary of one or two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName
from tallylake.sizing import ROWS_PER_TASK, HotKeys
from tallylake.sources.folders import checkpoint


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort, adding the partition ID as `_slice` and a `_position` that is consecutive within it.

    The input partition ID is a tiebreaker, so even rows with equal sort keys are spread over several partitions.
    """
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return (
        partitioned.drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(position_cols)
    )


def _number_range_partitions(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add global row numbers. Range bounds are sampled, so the partitions are checkpointed before being counted."""
    partitioned = checkpoint(_range_partition_and_sort(df, order_by))
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_position, row_count in partition_stats:
        offsets[partition_id] = next_number - first_position
        next_number += row_count
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return partitioned.withColumn(name, F.col("_position") + partition_offset).drop(
        "_position"
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Sort all rows and number them from 1 without gaps or ties. Output partitions follow the sort order."""
    return _number_range_partitions(df, order_by, name).drop("_slice")


def rank_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Rank each row as 1 plus the number of rows strictly lower in the `order_by` columns, with nulls first."""
    numbered = _number_range_partitions(df, order_by, "_number").withColumn(
        "_tie", F.struct(*order_by)
    )
    # At most one group of tied rows crosses each partition boundary, which bounds the broadcast size.
    boundary_ties = (
        numbered.groupBy("_tie")
        .agg(
            F.min("_number").alias("_first"),
            (F.min("_slice") < F.max("_slice")).alias("_crosses"),
        )
        .filter("_crosses")
    )
    rank = F.coalesce(
        "_first", F.min("_number").over(Window.partitionBy("_slice", *order_by))
    )
    return numbered.join(F.broadcast(boundary_ties), "_tie", "left").select(
        *df.columns, rank.alias(name)
    )


class _RunningAggregate(NamedTuple):
    """An aggregate, and a function to combine its possibly null result from earlier partitions with a local one."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


_RUNNING_MAX = _RunningAggregate(F.max, F.greatest)
_RUNNING_SUM = _RunningAggregate(
    F.sum, lambda prefix, local: F.coalesce(prefix + local, local)
)


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _running_aggregate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    agg: _RunningAggregate,
) -> DataFrame:
    local_agg = agg.aggregate(name).over(
        _cumulative_window([*keys, "_slice"], ["_position"])
    )
    partials = checkpoint(
        _range_partition_and_sort(df, [*keys, *order_by]).withColumn(name, local_agg)
    )
    partials = partials.withColumn("_key", F.struct(*keys))

    # Only a partition's last key can continue into the next, and only its first key can have started in an earlier
    # one. The broadcast carry-over is therefore one row per partition.
    bounds = partials.groupBy("_slice").agg(
        F.min("_key").alias("opening"),
        F.max("_key").alias("closing"),
        F.max_by(name, "_position").alias("total"),
    )
    stacked = bounds.selectExpr(
        "_slice",
        "stack(2, opening, false, NULL, closing, true, total) AS (_key, closes, total)",
    )
    prefix_agg = agg.aggregate("total").over(
        _cumulative_window(["_key"], ["_slice", "closes"])
    )
    carry_over = (
        stacked.withColumn("_carried", prefix_agg)
        .filter("NOT closes")
        .select("_slice", "_key", "_carried")
    )

    joined = partials.join(F.broadcast(carry_over), ["_slice", "_key"], "left")
    return joined.withColumn(name, agg.combine(F.col("_carried"), F.col(name))).select(
        *df.columns
    )


def _running_aggregate_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    agg: _RunningAggregate,
    hot_keys: HotKeys,
) -> DataFrame:
    """Replace the column `name` with its running aggregate per key. Only hot keys incur range partitioning."""
    unskewed = df.filter(~hot_keys.is_hot()).withColumn(
        name, agg.aggregate(name).over(_cumulative_window(keys, order_by))
    )
    return (
        unskewed.union(
            _running_aggregate_by_range(
                df.filter(hot_keys.is_hot()), keys, order_by, name, agg
            )
        )
        if hot_keys
        else unskewed
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Replace the column `name` with its running maximum per key, ignoring nulls.

    Hot keys are detected by sampling `sized_by` if given, or otherwise `df`, which is then computed twice.
    """
    hot_keys = HotKeys.find(df if sized_by is None else sized_by, keys, rows_per_task)
    return _running_aggregate_per_key(df, keys, order_by, name, _RUNNING_MAX, hot_keys)


def number_rows_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Number each key's rows from 1, splitting hot keys across tasks."""
    hot_keys = HotKeys.find(df, keys, rows_per_task)
    return _running_aggregate_per_key(
        df.withColumn(name, F.lit(1).cast("long")),
        keys,
        order_by,
        name,
        _RUNNING_SUM,
        hot_keys,
    )
