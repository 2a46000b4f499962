"""Partition sizing and skew detection for query tuning. These affect performance only, never results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions import quoted

MIB = 1024 * 1024
# Default row count above which a key is considered hot. Operators may override it.
ROWS_PER_TASK = 50_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the partition count set by `scale_shuffle_partitions`, to distinguish it from a user-configured value.
_CHOSEN_PARTITIONS_KEY = "spark.tallylake.chosenShuffleWidth"
_INPUT_BYTES_PER_REDUCER = 32 * MIB
_MAX_WIDTH = 2**17
# Track at most N hot keys per reducer. Any key beyond that limit has less than 1/N of an average reducer's rows.
_HOT_KEYS_PER_REDUCER = 10
_ROW_GROUP_BYTES = 128 * MIB
_SAMPLES_PER_HOT_KEY = 100
_TASK_SHARDS = 256


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


def estimated_bytes(rows: DataFrame) -> int:
    """Return Catalyst's size estimate for a DataFrame without running a job. For scans, it is based on file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    )


def scale_shuffle_partitions(scan: DataFrame) -> DataFrame:
    """Scale up the session's shuffle partition count for a large scan, unless the user has configured it.

    AQE coalesces small partitions but never adds any, so the count is only ever increased. Returns `scan` unchanged.
    """
    conf = scan.sparkSession.conf
    if conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and conf.get(
        _INITIAL_PARTITIONS_KEY, None
    ) == conf.get(_CHOSEN_PARTITIONS_KEY, None):
        if (
            num_partitions := estimated_bytes(scan) // _INPUT_BYTES_PER_REDUCER
        ) > get_shuffle_partitions(scan.sparkSession):
            for key in (_INITIAL_PARTITIONS_KEY, _CHOSEN_PARTITIONS_KEY):
                conf.set(key, str(min(num_partitions, _MAX_WIDTH)))
    return scan


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if most cores would otherwise be idle.

    This affects only small tables, because Parquet row groups are not splittable. Large tables skip the check.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if not MIB < estimated_bytes(scan) < num_cores * _ROW_GROUP_BYTES:
        return scan
    non_empty_partitions = scan.select(F.spark_partition_id()).distinct().collect()
    return (
        scan.repartition(num_cores)
        if 2 * len(non_empty_partitions) < num_cores
        else scan
    )


def task_salt() -> Column:
    """Return a salt that is constant within a task. It spreads a group across reducers at no map-side cost."""
    return F.spark_partition_id() % _TASK_SHARDS


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys with too many rows for one task. `tasks` maps each key's hash to the number of tasks it needs."""

    keys: Sequence[str]
    tasks: Mapping[int, int]

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str], rows_per_task: int) -> HotKeys:
        """Detect hot keys from a sample sized to include about 100 rows of a key at the `rows_per_task` threshold."""
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / rows_per_task)
        sampled = rows.select(F.expr(_key_hash_sql(keys)).alias("key")).sample(
            fraction, seed=1
        )
        key_loads = sampled.groupBy("key").agg(
            (F.count("*") / (rows_per_task * fraction)).alias("load")
        )
        num_reducers = max(
            get_shuffle_partitions(rows.sparkSession),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        hot_keys = (
            key_loads.filter("load > 1")
            .orderBy(F.desc("load"))
            .take(_HOT_KEYS_PER_REDUCER * num_reducers)
        )
        return cls(keys, {key_hash: math.ceil(load) for key_hash, load in hot_keys})

    def __bool__(self) -> bool:
        return bool(self.tasks)

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether a row's key is hot."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.tasks)
        return (
            F.expr(f"{_key_hash_sql(self.keys)} IN ({hashes})")
            if self
            else F.lit(False)
        )

    def tasks_needed(self) -> Column:
        """Return a column with the number of tasks a row's key needs, or 1 if the key is not hot."""
        if not self:
            return F.lit(1)
        entries = ", ".join(
            f"{key_hash}L, {num_tasks}" for key_hash, num_tasks in self.tasks.items()
        )
        return F.when(
            self.is_hot(), F.expr(f"map({entries})[{_key_hash_sql(self.keys)}]")
        ).otherwise(1)
