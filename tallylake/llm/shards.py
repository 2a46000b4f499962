"""Batched lookups by integer id. Spark shuffles one row per (block, shard) pair instead of one per item.

Each shard holds a contiguous range of ids. A block of work sends one request per shard and gets one reply from each.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import is_run_start
from tallylake.llm.runtime import map_batches

SHARDS = "shard long, data binary"
MESSAGES = "block int, shard long, data binary"
# Offsets within a shard are stored as uint16.
MAX_SHARD_SIZE = 2**16
_FEW_BLOCKS_PER_CORE = 4
_MESSAGE_SCHEMA = pa.schema(
    {"block": pa.int32(), "shard": pa.int64(), "data": pa.binary()}
)


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays, including their dtypes and shapes, into a single binary value."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize arrays written by `serialize_arrays`."""
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays


def build_messages(
    block: int, payloads: Iterable[tuple[int, Sequence[np.ndarray]]]
) -> pa.Table:
    """Build a block's request or reply messages from (shard, arrays) pairs."""
    rows = [
        {"block": block, "shard": int(shard), "data": serialize_arrays(*arrays)}
        for shard, arrays in payloads
    ]
    return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)


def build_requests(block: int, item_ids: np.ndarray, shard_size: int) -> pa.Table:
    """Build one request per shard with the shard-local offsets of `item_ids`, which must be in ascending order."""
    shards, offsets = np.divmod(item_ids, shard_size)
    starts = np.flatnonzero(is_run_start(shards))
    return build_messages(
        block, zip(shards[starts], zip(np.split(offsets.astype(np.uint16), starts[1:])))
    )


def _handle_requests(
    batches: Iterator[pa.RecordBatch], answer: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] is None:
                shard_arrays = deserialize_arrays(row["data"])
            else:
                yield from build_messages(
                    row["block"],
                    [
                        (
                            row["shard"],
                            answer(*shard_arrays, *deserialize_arrays(row["data"])),
                        )
                    ],
                ).to_batches()


def query_shards(
    shards: DataFrame,
    requests: DataFrame,
    answer: Callable[..., list[np.ndarray]],
    num_partitions: int,
) -> DataFrame:
    """Call `answer` for each request, passing the shard's arrays followed by the request's arrays.

    Requests are streamed after their shard is loaded, so a task holds only one shard and one batch in memory,
    regardless of how many blocks query it.
    """
    combined = requests.unionByName(shards, allowMissingColumns=True)
    partitioned = combined.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("shard", "block"),
        partial(_handle_requests, answer=answer),
        MESSAGES,
    )


def repartition_by_block(df: DataFrame, num_blocks: int) -> DataFrame:
    """Prepare for grouping by `block`. With few blocks, each gets its own partition, as hashing would cause skew."""
    has_few_blocks = (
        num_blocks
        <= _FEW_BLOCKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(num_blocks, "block") if has_few_blocks else df


def concat_replies(replies: pa.Table) -> list[np.ndarray]:
    """Concatenate the corresponding arrays of a block's replies in shard order."""
    payloads = (
        deserialize_arrays(replies["data"][index].as_py())
        for index in np.argsort(replies["shard"].to_numpy())
    )
    return [np.concatenate(arrays) for arrays in zip(*payloads)]
