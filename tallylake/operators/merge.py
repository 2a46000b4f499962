"""Row-level MERGE, UPDATE and DELETE operations as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import is_true
from tallylake.operators.audits import require_unique
from tallylake.operators.joins import lookup_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def join_old_and_new(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join two uniquely keyed DataFrames, packing the non-key columns of `old` into structs `old` and `new`.

    A struct is null where its side lacks the key. Comparing the structs treats null as equal to null and NaN to NaN.
    """
    values = F.struct(*(name for name in old.columns if name not in keys))
    return old.select(*keys, values.alias("old")).join(
        new.select(*keys, values.alias("new")), list(keys), "full"
    )


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of a uniquely keyed source with no target match. The target shuffles only its distinct keys."""
    return source.join(target.select(*keys).distinct(), list(keys), "left_anti").select(
        *source.columns
    )


def merge_insert_only(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append source rows whose key is not in the target. As in SQL, duplicates within the source are all inserted."""
    return target.unionByName(
        lookup_join(source, target.select(*keys).distinct(), keys, "left_anti")
    )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    guard: Callable[[Column, Column], Column] | None = None,
    source_is_unique: bool = False,
) -> DataFrame:
    """Upsert whole rows by key and record the result for each row in `outcome`.

    The outcomes are 'inserted', 'updated', 'kept' (no matching source row) and 'stale' (`guard(old, new)` is not
    true). A source with duplicate keys is rejected; `source_is_unique` skips that validation pass.
    """
    if not source_is_unique:
        require_unique(source.dropna(subset=list(keys)), keys)
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(guard(old, new) if guard else F.lit(True), "updated")
        .otherwise("stale")
    )
    classified = join_old_and_new(target, source, keys).withColumn("outcome", outcome)
    row = F.when(F.col("outcome").isin("inserted", "updated"), new).otherwise(old)
    return (
        classified.withColumn("row", row)
        .select(*keys, "row.*", "outcome")
        .select(*target.columns, "outcome")
    )


def classify_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of a uniquely keyed source with its upsert `outcome`: 'inserted', 'updated' or 'unchanged'.

    The target may have duplicate keys. A key's target rows all equal the source row if and only if their min and max
    do, so they are aggregated to those two before the join.
    """
    values = F.struct(*(name for name in target.columns if name not in keys))
    target_bounds = target.groupBy(*keys).agg(
        F.min(values).alias("_least"), F.max(values).alias("_greatest")
    )
    outcome = (
        F.when(F.isnull("_least"), "inserted")
        .when((F.col("_least") == values) & (F.col("_greatest") == values), "unchanged")
        .otherwise("updated")
    )
    return source.join(target_bounds, list(keys), "left").select(
        *target.columns, outcome.alias("outcome")
    )


def replace_keys(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete all target rows whose key is in a uniquely keyed source, then insert the source rows."""
    return (
        lookup_join(target, source.select(*keys), keys, "left_anti")
        .select(*target.columns)
        .unionByName(source)
    )


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns where the predicate is true, preserving their types. All expressions read the original row."""
    return df.withColumns(
        {
            name: F.when(predicate, value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )


def backfill_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Overwrite an existing column in every row, preserving its declared type."""
    return update_where(df, F.lit(True), {name: value})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove the rows where the predicate is true. As in SQL, rows where it is null are kept."""
    return df.filter(~is_true(predicate))
