"""Writer configuration shared by all output formats."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

from tallylake.session import SKEW_SETTINGS, default_settings
from tallylake.sizing import MIB, estimated_bytes
from tallylake.sources.folders import file_options

# Size bounds for row groups and shuffle partitions. Small inputs use a smaller target to keep all cores busy.
_MIN_PIECE_BYTES = 4 * MIB
_MAX_PIECE_BYTES = 64 * MIB


@contextmanager
def writing(
    rows: DataFrame, gather_by: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield a configured writer for `rows`. Its session settings apply only inside the `with` block.

    Pass the partition columns as `gather_by` to rebalance on them, which writes one file per small partition and
    splits skewed partitions across tasks.
    """
    spark = rows.sparkSession
    bytes_per_core = estimated_bytes(rows) // spark.sparkContext.defaultParallelism
    target_bytes = min(max(bytes_per_core, _MIN_PIECE_BYTES), _MAX_PIECE_BYTES)
    # Unlike the default INT96, TIMESTAMP_MICROS has statistics that let a scan skip row groups.
    settings: dict[str, object] = {
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **SKEW_SETTINGS,
    }
    if target_bytes < _MAX_PIECE_BYTES:
        settings["parquet.block.size"] = target_bytes
    if gather_by:
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = target_bytes
        # With many small partitions, opening the files costs more than writing the data.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "16k"
        rows = rows.hint("rebalance", *gather_by)
    with default_settings(spark, settings):
        yield rows.write.options(**file_options(spark))
