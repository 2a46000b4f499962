from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import tokens
from tallylake.llm.bin_completion import best_fit_decreasing, pack_bins, lower_bound
from tallylake.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    default_tokenizer,
    pack_pieces,
)
from tallylake.llm.queries import packed_documents
from tallylake.session import create_small_dataframe
from tests.llm.support import documents, edge_case_documents
from tests.support import assert_rows

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "a",
    "the",
    "É",
    "'s",
    "1",
    "!",
    " ",
    " ",
    "\x85",
    "\x1c",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(default_tokenizer()))


def min_bin_count(sizes, capacity, loads=()) -> int:
    if not sizes:
        return len(loads)
    options = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(sizes[1:], capacity, option)
        for option in options
        if option[-1] <= capacity
    )


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_and_count_sequences(packed, capacity) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed.orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        bounds = [0, *accumulate(piece.length for piece in pieces)]
        assert [piece.offset for piece in pieces] == bounds[:-1] and bounds[
            -1
        ] <= capacity
    return len(sequences)


@settings(max_examples=400)
@given(
    st.lists(st.integers(4, 12), max_size=9) | st.lists(st.integers(1, 24), max_size=8)
)
def test_bin_completion_is_optimal(sizes):
    bins = pack_bins(sizes, 24, max_steps=10**6)
    assert sorted(sum(bins, [])) == sorted(sizes) and all(
        sum(items) <= 24 for items in bins
    )
    assert lower_bound(sizes, 24) <= len(bins) == min_bin_count(sizes, 24)


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [5, 4, 4, 3, 2, 2] * 50
    assert len(pack_bins(sizes, 10, 10**5)) == 100 < len(best_fit_decreasing(sizes, 10))
    assert pack_bins(sizes, 10, 0) == best_fit_decreasing(sizes, 10)
    assert sorted(sum(pack_bins(sizes, 10, 90), [])) == sorted(sizes)


@settings(max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer, texts):
    ids, counts = tokens.encoder_for(default_tokenizer().read_text("utf-8")).encode(
        pa.array(texts, pa.string())
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids.tolist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cache_overflow_does_not_change_token_ids(monkeypatch, corpus, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 64)
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 2_000)
    tokenizer_json = default_tokenizer().with_name(name).read_text("utf-8")
    encoder = tokens.Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    for _, text, _ in corpus[:30]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_query_packs_all_pieces_near_optimally(spark, corpus, corpus_dir, tokenizer):
    pieces = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(corpus, tokenizer, 2048)
    ]
    packed = packed_documents(spark, corpus_dir)
    assert_rows(packed.drop("sequence_id", "offset"), pieces)
    assert (
        validate_and_count_sequences(packed, 2048)
        <= math.ceil(sum(piece[3] for piece in pieces) / 2048) + 1
    )


def test_assembled_sequences_preserve_all_tokens_across_shards(
    spark, corpus, tokenizer
):
    rows = (
        corpus[:40]
        + edge_case_documents()
        + [(1000 + extra, " a" * (255 + extra), "a") for extra in (0, 1, 256, 257)]
    )
    packed = pack_pieces(
        split_into_pieces(documents(spark, rows), capacity=256),
        256,
        pieces_per_shard=20,
    )
    validate_and_count_sequences(packed, 256)
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 256])
    ]
    expected = [(piece[0], piece[4]) for piece in expected_pieces(rows, tokenizer, 256)]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_preserves_extra_columns_and_overwrites_conflicting_columns(spark):
    pieces = documents(
        spark, [(doc_id, f"text {doc_id}", None) for doc_id in range(1, 9)]
    )
    packed = pack_pieces(pieces.withColumn("length", pieces["doc_id"]), 9)
    assert (
        packed.columns == [*pieces.columns, "sequence_id"]
        and validate_and_count_sequences(packed, 9) == 4
    )
    assert_rows(
        packed.drop("length", "offset", "sequence_id"),
        pieces.drop("length", "offset").collect(),
    )


def test_empty_input_and_invalid_piece_lengths(spark):
    assert_rows(pack_pieces(split_into_pieces(documents(spark, []))), [])
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_small_dataframe(
                spark, [(0,), (None,), (2049,), (2048,)], "length int"
            )
        )
