"""Find keys shared by multiple documents, optimized for the case where almost all keys occur in only one.

A posting records that an owner contains a key. There is roughly one posting per word in the corpus, so postings are
shuffled as packed binary blocks, and only those with shared keys are expanded into rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallylake.llm.arrays import is_run_start, run_lengths, to_blobs
from tallylake.llm.runtime import choose_group_count, map_batches, map_groups
from tallylake.llm.words import text_bytes

# Equal-length arrays by column name. Must include the 64-bit integer columns `key` (a hash) and `owner`.
Postings = dict[str, np.ndarray]

# Owner counts are capped at this value. A key that reaches it is considered hot.
HOT_KEY_THRESHOLD = 32
_POSTINGS_PER_CHUNK = 2**20
_POSTINGS_PER_BUCKET = 2**21
_POSTINGS_PER_BATCH = 2**16
# Sorting needs several times its input size in memory, so each bucket is subpartitioned by this many leading key bits.
_SUBPARTITION_BITS = 3


def _chunk_postings(parts: Iterable[Postings]) -> Iterator[Postings]:
    buffer: list[Postings] = []

    def flush() -> Postings:
        chunk = {
            name: np.concatenate([part[name] for part in buffer]) for name in buffer[0]
        }
        buffer.clear()
        return chunk

    for part in parts:
        buffer.append(part)
        if sum(len(buffered["key"]) for buffered in buffer) >= _POSTINGS_PER_CHUNK:
            yield flush()
    if buffer:
        yield flush()


def _find_repeated_keys(
    keys: np.ndarray, owners: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return posting indices, 1-based owner ranks and distinct owner counts for keys seen over `threshold` times."""
    indices = np.argsort(keys)
    lengths = run_lengths(is_run_start(keys[indices]))
    indices = indices[np.repeat(lengths > threshold, lengths)]
    indices = indices[np.lexsort((owners[indices], keys[indices]))]
    is_new_key = is_run_start(keys[indices])
    lengths = run_lengths(is_new_key)
    running_count = np.cumsum(is_new_key | is_run_start(owners[indices]))
    ranks = running_count - np.repeat(running_count[is_new_key], lengths) + 1
    return indices, ranks, np.repeat(ranks[np.cumsum(lengths) - 1], lengths)


def _bucket_postings(postings: Postings, buckets: int) -> pa.RecordBatch:
    """Pack postings into buckets by key. Hot-key overflow is known to be shared, so it is bucketed by owner instead."""
    bucket_ids = postings["key"] % buckets
    indices, ranks, _ = _find_repeated_keys(
        postings["key"], postings["owner"], HOT_KEY_THRESHOLD
    )
    overflow = indices[ranks > HOT_KEY_THRESHOLD]
    bucket_ids[overflow] = buckets + postings["owner"][overflow] % buckets
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    is_new_bucket = is_run_start(bucket_ids[order])
    blobs = {
        name: to_blobs(values[order], run_lengths(is_new_bucket))
        for name, values in postings.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[is_new_bucket]], **blobs})


def _iter_subpartitions(keys: np.ndarray) -> Iterator[np.ndarray]:
    partition_ids = (keys.view(np.uint64) >> (64 - _SUBPARTITION_BITS)).astype(np.uint8)
    return (
        np.flatnonzero(partition_ids == partition_id)
        for partition_id in range(2**_SUBPARTITION_BITS)
    )


def _count_owners(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Return the number of distinct owners of each posting's key, capped at `HOT_KEY_THRESHOLD`."""
    owner_counts = np.ones(len(keys), np.int32)
    for subpartition in _iter_subpartitions(keys):
        indices, _, counts = _find_repeated_keys(
            keys[subpartition], owners[subpartition], 1
        )
        owner_counts[subpartition[indices]] = np.minimum(counts, HOT_KEY_THRESHOLD)
    return owner_counts


def _min_posting_per_key(postings: Postings, order_by: Sequence[str]) -> Postings:
    """For each posting, return the lexicographic minimum of the `order_by` columns among postings with its key."""
    keys = postings["key"]
    min_columns = {name: np.empty_like(postings[name]) for name in order_by}
    for subpartition in _iter_subpartitions(keys) if order_by else ():
        indices = subpartition[np.argsort(keys[subpartition])]
        is_new_key = is_run_start(keys[indices])
        is_tied = np.ones(len(indices), bool)
        for name, column in min_columns.items():
            values = np.where(
                is_tied, postings[name][indices], np.iinfo(column.dtype).max
            )
            column[indices] = minima = np.repeat(
                np.minimum.reduceat(values, np.flatnonzero(is_new_key)),
                run_lengths(is_new_key),
            )
            is_tied &= values == minima
    return {f"first_{name}": column for name, column in min_columns.items()}


def _keep_shared(
    blocks: pa.Table, types: dict[str, type], buckets: int, first_by: Sequence[str]
) -> pa.Table:
    def unpack_column(name: str) -> np.ndarray:
        return text_bytes(blocks[name])[0].view(types[name])

    if blocks["bucket"][0].as_py() < buckets:
        owner_counts = _count_owners(unpack_column("key"), unpack_column("owner"))
    else:
        owner_counts = np.full(len(unpack_column("key")), HOT_KEY_THRESHOLD, np.int32)
    is_shared = owner_counts > 1
    postings = {name: unpack_column(name)[is_shared] for name in types}
    result = pa.table(
        {
            **postings,
            "holders": owner_counts[is_shared],
            **_min_posting_per_key(postings, first_by),
        }
    )
    return pa.Table.from_batches(result.to_batches(_POSTINGS_PER_BATCH), result.schema)


def find_shared_postings(
    docs: DataFrame,
    extract_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]],
    types: dict[str, type],
    estimated_postings: int,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Return postings whose key has at least two owners, with the owner count in `holders`.

    `types` maps the posting columns, in order, to their dtypes, and `estimated_postings` is the approximate total
    count. `holders` is capped at `HOT_KEY_THRESHOLD`. To limit skew, a key sends its bucket the postings of at most
    that many owners per million postings. For each column in `first_by`, `first_<name>` holds its value in the key's
    first posting when ordered by those columns. These values are not reliable for hot keys.
    """
    buckets = choose_group_count(
        docs.sparkSession, estimated_postings, _POSTINGS_PER_BUCKET
    )
    block_schema = ", ".join(["bucket long", *(f"{name} binary" for name in types)])
    # Use a deterministic row order so that a retried task assigns each posting to the same bucket.
    docs = docs.sortWithinPartitions(F.xxhash64(*docs.columns))
    blocks = map_batches(
        docs,
        lambda batches: (
            _bucket_postings(chunk, buckets)
            for chunk in _chunk_postings(extract_postings(batches))
        ),
        block_schema,
    )
    output_types = {
        **types,
        "holders": np.int32,
        **{f"first_{name}": types[name] for name in first_by},
    }
    output_schema = pa.schema(
        {name: pa.from_numpy_dtype(dtype) for name, dtype in output_types.items()}
    )
    keep_shared = partial(_keep_shared, types=types, buckets=buckets, first_by=first_by)
    return map_groups(blocks, ["bucket"], keep_shared, from_arrow_schema(output_schema))
