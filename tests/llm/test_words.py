from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.postings import (
    HOT_KEY_THRESHOLD,
    _bucket_postings,
    find_shared_postings,
)
from tallylake.llm.words import Words, ngrams, text_slices
from tests.llm.support import split_words
from tests.support import assert_rows

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\x00\x1c  \t\n\x0b\x0c\r", max_size=40), max_size=8
)


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 3))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, counts = ngrams(words.hashes(), words.counts, n)
    expected = [
        list(zip(*(split_words(text)[start:] for start in range(n)))) for text in texts
    ]
    assert counts.tolist() == list(map(len, expected))
    pairs = set(zip(hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(hashes.tolist())) == len({ngram for _, ngram in pairs})


def test_text_slices_do_not_split_rows():
    texts = ["a" * 30, None, "", "b" * 500, "c", "d" * 99]
    slices = list(text_slices([pa.record_batch({"text": texts})], size=100))
    assert (
        len(slices) > 1
        and sum((batch["text"].to_pylist() for batch in slices), []) == texts
    )


def test_returns_only_postings_for_keys_with_multiple_owners(spark):
    def generate_postings(batches):
        for batch in batches:
            owners = batch["id"].to_numpy()
            for keys in (owners * 0 - 1, owners // 2, owners + 1_000, owners + 1_000):
                yield {"key": keys, "owner": owners}

    shared = find_shared_postings(
        spark.range(0, 101, 1, 2),
        generate_postings,
        {"key": np.int64, "owner": np.int64},
        10**7,
    )
    assert_rows(
        shared,
        [(-1, owner, HOT_KEY_THRESHOLD) for owner in range(101)]
        + [(owner // 2, owner, 2) for owner in range(100)],
    )


def test_hot_key_is_distributed_across_buckets():
    bucketed = _bucket_postings(
        {"key": np.full(10_000, 7), "owner": np.arange(10_000)}, buckets=20
    )
    sizes = [len(blob) // 8 for blob in bucketed["key"].to_pylist()]
    assert sum(sizes) == 10_000 and max(sizes) <= 500
