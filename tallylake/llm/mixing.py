"""Mix data sources to target weights using Poisson sampling with replacement."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.runtime import broadcast_if_small, materialize, unwrap_row, wrap_row
from tallylake.session import create_small_dataframe


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`. `mean` must be positive.

    Terms are computed in log space to avoid underflow for means in the thousands. The search is truncated where the
    remaining tail probability is negligible at double precision.
    """

    def accumulate_cdf(state: Column, count: Column) -> Column:
        cdf = state["reached"] + F.exp(state["log_next"])
        return F.struct(
            cdf.alias("reached"),
            (state["log_next"] + F.log(mean / count)).alias("log_next"),
            F.when(cdf <= state["level"], count)
            .otherwise(state["found"])
            .alias("found"),
            state["level"].alias("level"),
        )

    counts = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12).cast("int"))
    initial_state = F.struct(
        F.lit(0.0).alias("reached"),
        (-mean).alias("log_next"),
        F.lit(0).alias("found"),
        probability.alias("level"),
    )
    return F.aggregate(
        counts, initial_state, accumulate_cdf, lambda state: state["found"]
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute the sampling rate each source needs to reach its target share.

    Returns (source, size, share, rate), where rate is the expected number of copies per document.

    Shares are proportional to `weights` if given, with unlisted sources excluded, and otherwise to
    size^(1/temperature). A temperature of 1 preserves the source distribution and higher values flatten it. The
    target size is `epochs` times the corpus size. `size` is the document size expression, defaulting to the character
    length of `text`; null counts as 0. Null sources form their own group. Missing and zero-size sources are excluded,
    and shares are normalized over the rest.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    doc_sizes = docs.select(
        F.col("source").cast("string"),
        (F.length("text") if size is None else size).alias("size"),
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [
            (source, float(weight)) for source, weight in weights.items() if weight
        ]
        weights_df = create_small_dataframe(
            docs.sparkSession, weight_rows, "listed string, weight double"
        )
        weighted = source_sizes.join(
            weights_df, F.col("source").eqNullSafe(F.col("listed"))
        )
    total_size = source_sizes.agg(F.sum("size")).first()[0]
    total_weight = weighted.agg(F.sum("weight")).first()[0]
    share = F.col("weight") / F.lit(total_weight).cast("double")
    rate = share * epochs * total_size / F.col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Poisson-sample each document at its source's rate and return the copies in random order.

    `rates` has one row per source, as returned by `compute_sampling_rates`. The output keeps all document columns and
    adds or overwrites rate, copy (zero-based), n_copies and shuffle_key. It is sorted by shuffle_key.

    Sampling uses a hash of the seed, doc_id and text, so it is deterministic regardless of partitioning or executor
    loss. Rows with the same doc_id and text, including nulls, get the same random value. Sources without a rate are
    dropped.
    """
    source_rates = rates.filter("rate > 0").select(
        F.col("source").cast("string").alias("rated"), "rate"
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("identity")
    rows = docs.select(wrap_row(), F.col("source").cast("string"), doc_hash)
    row_bytes = 32 + F.coalesce(F.octet_length("rated"), F.lit(0))
    with_rates = rows.join(
        broadcast_if_small(source_rates, row_bytes),
        F.col("source").eqNullSafe(F.col("rated")),
    )
    uniform_sample = F.shiftrightunsigned("identity", 24) / 2**40
    with_counts = with_rates.withColumn(
        "n_copies", poisson_quantile(uniform_sample, F.col("rate"))
    )
    copies = with_counts.select(
        "*",
        F.posexplode(F.array_repeat(F.lit(True), "n_copies")).alias("copy", "present"),
    )
    extra_columns = {name: F.col(name) for name in ("rate", "copy", "n_copies")}
    mixed = copies.select(
        unwrap_row(
            docs.columns, **extra_columns, shuffle_key=F.xxhash64("identity", "copy")
        )
    )
    return mixed.orderBy("shuffle_key")
