"""Split tokenized documents into pieces and bin-pack them into as few training sequences as possible."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.llm.arrays import counts_to_run_ids, concat_ranges, to_blobs
from tallylake.llm.bin_completion import pack_bins
from tallylake.llm.runtime import (
    map_batches,
    map_groups,
    materialize,
    unwrap_row,
    wrap_row,
)
from tallylake.llm.tokens import encoder_for
from tallylake.llm.words import text_slices

SEQUENCE_TOKENS = 2048


def default_tokenizer() -> Path:
    """Return the path of the byte-level BPE tokenizer in the directory set by the TOKENIZER_DIR env variable."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(tokenizer.value)
    for batch in text_slices(batches):
        token_ids, token_counts = encoder.encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id)
        num_full_pieces = token_counts // capacity
        first_length = token_counts % capacity + 1
        doc_indices = counts_to_run_ids(num_full_pieces + 1)
        piece_indices = concat_ranges(0, num_full_pieces + 1)
        lengths = np.where(piece_indices == 0, first_length[doc_indices], capacity)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_length[doc_indices] + piece_indices * capacity - lengths,
            "length": lengths,
            "ids": to_blobs(token_ids, lengths),
        }
        yield pa.record_batch(columns)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | Path | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) in full, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns doc_id, piece (zero-based), start, length and ids (little-endian uint32). Only a document's first piece can
    be shorter than `capacity`. `tokenizer` is the path to a `tokenizers` library file on the driver. Null or empty
    text produces only `end_id`. Duplicate rows and rows with a null ID are processed normally. Other columns are
    ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer or default_tokenizer()).read_text("utf-8")
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    split_fn = partial(
        _tokenize_and_split, tokenizer=tokenizer_bc, capacity=capacity, end_id=end_id
    )
    return map_batches(
        texts, split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Bin-pack a shard's pieces into sequences, using the unique ID of each sequence's first piece as its ID."""
    lengths = shard["length"].to_pylist()
    piece_ids = shard["number"].to_numpy()
    rows_by_length = defaultdict(list)
    for row in np.argsort(-piece_ids).tolist():
        rows_by_length[lengths[row]].append(row)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for sizes in pack_bins(lengths, capacity, steps_per_piece * len(lengths)):
        rows = [rows_by_length[size].pop() for size in sizes]
        sequence_ids[rows], offsets[rows] = piece_ids[rows[0]], np.cumsum(sizes) - sizes
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_shard: int = 16_384,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Bin-pack pieces into gapless sequences of at most `capacity` tokens, aiming to minimize the sequence count.

    Reads only `length`, keeps all columns, and adds or overwrites sequence_id and offset. Full-length pieces skip the
    shuffle. The rest are distributed evenly across shards regardless of their IDs, and each shard is packed by bin
    completion within a budget of search steps. Pieces of equal length are assigned in input order. Raises ValueError
    if any length is null or outside the range 1 to `capacity`.
    """
    length = F.col("length").cast("long")
    # Materialize the generated IDs before they are used so that task retries cannot change them.
    with_ids = materialize(
        pieces.select(
            wrap_row(), length, F.monotonically_increasing_id().alias("number")
        )
    )
    is_valid = length.between(1, capacity).eqNullSafe(True)
    num_invalid, num_partial = with_ids.agg(
        F.count_if(~is_valid), F.count_if(length < capacity)
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {capacity}"
        )

    shard = F.pmod(
        F.xxhash64("number"), F.lit(max(math.ceil(num_partial / pieces_per_shard), 1))
    )
    pack_fn = partial(_pack_shard, capacity=capacity, steps_per_piece=steps_per_piece)
    schema = (
        StructType([with_ids.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = map_groups(
        with_ids.filter(length < capacity).withColumn("shard", shard),
        ["shard"],
        pack_fn,
        schema,
    )
    all_pieces = packed.union(
        with_ids.filter(length == capacity).select("row", "number", F.lit(0))
    )
    return all_pieces.select(
        unwrap_row(
            pieces.columns, sequence_id=F.col("sequence_id"), offset=F.col("offset")
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, concatenated token ids, doc_ids and offsets."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.expr("pieces.doc_id doc_ids"),
            F.expr("pieces.offset offsets"),
        )
    )
