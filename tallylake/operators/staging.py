"""Validation of unpublished changes. A stage is a change set with a `stage_id`, a `base_batch_id` and a `staged_at`.

Every operator here handles all stages in one pass and returns one row per stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import is_true
from tallylake.operators.history import is_live


def audit_stages(
    staged: DataFrame, keys: Sequence[str], is_valid: Column, current_batch: int | None
) -> DataFrame:
    """Count each stage's null keys, duplicate keys, and non-delete rows for which `is_valid` is not true.

    A stage is `sound` if it has none of these, and `stale` if any row is based on a batch older than `current_batch`.
    """
    per_key = staged.groupBy("stage_id", *keys).agg(
        F.count("*").alias("rows"),
        F.count_if(is_live() & ~is_true(is_valid)).alias("invalid"),
        F.min("base_batch_id").alias("base"),
        F.min("staged_at").alias("staged_at"),
    )
    keys_not_null = reduce(and_, map(F.isnotnull, keys))
    audits = per_key.groupBy("stage_id").agg(
        F.min("staged_at").alias("staged_at"),
        F.sum("rows").alias("staged_rows"),
        F.sum(F.when(keys_not_null, 0).otherwise(F.col("rows"))).alias("null_keys"),
        F.count_if(keys_not_null & (F.col("rows") > 1)).alias("repeated_keys"),
        F.sum("invalid").alias("invalid_rows"),
        is_true(F.min("base") < F.lit(current_batch)).alias("stale"),
    )
    return audits.withColumn(
        "sound", F.expr("null_keys + repeated_keys + invalid_rows = 0")
    )


def compute_stage_effects(
    staged: DataFrame, state: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the write conflicts and row count change that publishing each valid (`sound`) stage would cause.

    `overtaken` is true if any of its keys changed after its base batch, `rivals` lists the stages that share a key
    with it, including itself, and `growth` is the net number of rows it would add to the state. Valid stages have
    unique keys, so the rows per key are bounded by the number of stages. Only batches after the oldest base are read.
    """
    writes_by_key = staged.groupBy(*keys).agg(
        F.collect_list(
            F.struct("stage_id", "base_batch_id", is_live().alias("live"))
        ).alias("claims")
    )
    recent_history = history.filter(
        F.col("batch_id") > F.lit(staged.agg(F.min("base_batch_id")).first()[0])
    )
    last_changes = recent_history.groupBy(*keys).agg(
        F.max("batch_id").alias("last_batch")
    )
    existing_keys = state.select(*keys, F.lit(True).alias("stored"))
    joined = writes_by_key.join(last_changes, list(keys), "left").join(
        existing_keys, list(keys), "left"
    )
    overlapping_stages = F.array_sort(F.col("claims.stage_id")).alias("rivals")
    per_overlap_group = (
        joined.select(F.inline("claims"), overlapping_stages, "last_batch", "stored")
        .groupBy("stage_id", "rivals")
        .agg(
            F.count_if(F.col("last_batch") > F.col("base_batch_id")).alias("overtaken"),
            (F.count_if("live") - F.count("stored")).alias("growth"),
        )
    )
    stage_pairs = per_overlap_group.withColumn("rival", F.explode("rivals"))
    return stage_pairs.groupBy("stage_id").agg(
        (F.max("overtaken") > 0).alias("overtaken"),
        F.collect_set("rival").alias("rivals"),
        F.sum(F.when(F.col("rival") == F.col("stage_id"), F.col("growth"))).alias(
            "growth"
        ),
    )
