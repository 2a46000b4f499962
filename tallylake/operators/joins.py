"""Skew-resistant lookup, as-of and range joins.

Spark only handles skew automatically when both sides of a join come directly from a shuffle, and it would evaluate a
time-based join by comparing every pair of rows that share a join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.errors import SchemaError
from tallylake.functions import is_true
from tallylake.functions.numbers import floor_divide
from tallylake.operators.ordering import running_max
from tallylake.session import run_concurrently
from tallylake.sizing import MIB, ROWS_PER_TASK, HotKeys, estimated_bytes, task_salt

_BROADCAST_KEY_BYTES = 8 * MIB


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Perform an inner, left, semi or anti join with `lookup`, whose keys must be unique and of matching types.

    Rows with hot keys avoid the shuffle entirely: their few matching lookup rows are broadcast instead.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise SchemaError(f"the two sides differ in the types of {list(keys)}")
    hot_keys = HotKeys.find(df, keys, rows_per_task)
    unskewed = df.filter(~hot_keys.is_hot()).join(lookup, list(keys), how)
    if not hot_keys:
        return unskewed
    return unskewed.union(
        df.filter(hot_keys.is_hot()).join(
            F.broadcast(lookup.filter(hot_keys.is_hot())), list(keys), how
        )
    )


def filter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key appears in `filter_df`. Small key sets are broadcast to filter rows during the scan."""
    keys_df = filter_df.select(*keys)
    if estimated_bytes(keys_df) <= _BROADCAST_KEY_BYTES:
        return df.join(F.broadcast(keys_df), list(keys), "left_semi").select(
            *df.columns
        )
    return lookup_join(df, keys_df.distinct(), keys, "left_semi").select(*df.columns)


def match_as_of(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_probe: Column,
    match: Column,
    rows_per_task: int = ROWS_PER_TASK,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return each probe row with the greatest `match` among its key's non-probe rows at or before its time.

    `match` is a struct of ordering fields followed by payload fields. It is null when no row qualifies, and null keys
    and times never match. The cost is that of a sort, even for a heavily skewed key.
    If `df` is expensive to compute and derives from a cheaper DataFrame, pass that as `sized_by` to detect hot keys.
    """
    is_candidate = reduce(and_, map(F.isnotnull, [*keys, time_col]), ~is_true(is_probe))
    tagged = df.withColumns(
        {"_asks": is_true(is_probe), "match": F.when(is_candidate, match)}
    )
    return (
        running_max(tagged, keys, [time_col, "_asks"], "match", rows_per_task, sized_by)
        .filter("_asks")
        .drop("_asks")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    match: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """As-of join `left` to `right` by unioning them into one timeline and applying `match_as_of`."""
    probes = left.withColumns({"_time": F.col(left_time), "_left": F.lit(True)})
    candidates = right.select(
        *keys, F.col(right_time).alias("_time"), match.alias("match")
    )
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    matched = match_as_of(
        timeline, keys, "_time", F.col("_left"), F.col("match"), rows_per_task
    )
    return matched.select(*left.columns, "match")


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Inner join, salting each side's hot keys and replicating the other side's matching rows for every salt value.

    Salt buckets are sized by row count, because a key that is small in bytes can still produce a huge number of pairs.
    """
    searches = (
        partial(HotKeys.find, side, keys, rows_per_task) for side in (left, right)
    )
    hot_left, hot_right = run_concurrently(left.sparkSession, *searches)

    def salt(df: DataFrame, hot_keys: HotKeys) -> Column:
        return F.pmod(F.xxhash64(*df.columns, task_salt()), hot_keys.tasks_needed())

    def explode_salts(hot_keys: HotKeys) -> Column:
        return F.explode(F.sequence(F.lit(0), hot_keys.tasks_needed() - 1))

    salt_cols = []
    if hot_left:
        left, right = left.withColumn("_left", salt(left, hot_left)), right.withColumn(
            "_left", explode_salts(hot_left)
        )
        salt_cols.append("_left")
    if hot_right:
        left, right = left.withColumn(
            "_right", explode_salts(hot_right)
        ), right.withColumn("_right", salt(right, hot_right))
        salt_cols.append("_right")
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    within: timedelta,
    rows_per_task: int = 2_000,
) -> DataFrame:
    """Join each left row to the right rows with the same key that are 0 to `within` later, inclusive.

    The sides must share no column names other than the keys. Time is binned by the band width, so a left row is only
    compared with right rows in its own bin and the next. A task gets at most about `rows_per_task` per side of a bin.
    """
    width = within // timedelta(microseconds=1)
    start = F.unix_micros(left_time)
    end = F.unix_micros(right_time)
    start_bin = floor_divide(start, max(width, 1))
    end_bin = floor_divide(end, max(width, 1))

    left_binned = left.dropna(subset=[*keys, left_time]).withColumn("_cell", start_bin)
    right_binned = right.dropna(subset=[*keys, right_time]).withColumn(
        "_cell", F.explode(F.array(end_bin - 1, end_bin))
    )
    pairs = _salted_join(left_binned, right_binned, [*keys, "_cell"], rows_per_task)
    return pairs.filter((end - start).between(0, width)).drop("_cell")
