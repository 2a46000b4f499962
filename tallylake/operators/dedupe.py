"""Deduplication and top-N selection per key.

Spark plans a filter on `row_number` as a window group limit that also runs before the shuffle. Each task therefore
shuffles at most N rows per key, so a hot key holding a third of the table costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.sizing import task_salt


def _rank_and_limit(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Nulls sort lowest."""
    return _rank_and_limit(
        rows, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` values. Nulls sort lowest."""
    return _rank_and_limit(
        rows, keys, [F.asc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based rank in `rank_col`.

    With few keys and very many input tasks, even the per-task top rows could overload a single reducer, so a salted
    first pass narrows down the candidates.
    """
    salted = rows.withColumn("_shard", task_salt())
    candidates = _rank_and_limit(salted, [*keys, "_shard"], order_by, n, rank_col).drop(
        "_shard"
    )
    return _rank_and_limit(candidates, keys, order_by, n, rank_col)


def sample_per_key(
    rows: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int
) -> DataFrame:
    """Return a uniform sample of `n` rows per key, or all of a key's rows if it has fewer.

    Sampling uses a seeded hash of the unique `id_col`, so it is independent of row order, partitioning and retries.
    """
    sample_hash = F.xxhash64(F.lit(seed), id_col)
    return top_per_key(rows, keys, [sample_hash.asc(), F.asc(id_col)], n, "_rank").drop(
        "_rank"
    )
