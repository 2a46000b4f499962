"""SparkSession creation and utilities for working with an existing session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Force AQE skew join optimisation even if it adds a shuffle. Also applied to every write and checkpoint.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None of them affect results."""
    builder = SparkSession.builder.appName("tallylake").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def session_with(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Create an isolated session on the same SparkContext, with config overrides that do not affect other jobs."""
    new_session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited_settings, **settings}.items():
        new_session.conf.set(key, str(value))
    return new_session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply the settings that the user has not set explicitly.

    Settings are reference-counted, so contexts may overlap, including across threads. The first context to apply a
    setting determines its value, and the last to exit unsets it.
    """
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _settings_ref_counts[id(spark), key]:
                spark.conf.set(key, str(settings[key]))
            _settings_ref_counts[id(spark), key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[id(spark), key] -= 1
                if not _settings_ref_counts[id(spark), key]:
                    del _settings_ref_counts[id(spark), key]
                    spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so it can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows (e.g. one per day or commit), using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
