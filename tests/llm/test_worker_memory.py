from __future__ import annotations

import mmap
import os
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import tokens
from tallylake.llm.jaccard import _order_sets
from tallylake.llm.packing import split_into_pieces, default_tokenizer
from tallylake.llm.runtime import map_batches, map_cogroups, map_groups
from tests.llm.support import random_words

# Idle Python workers are reused round-robin, so run enough tasks to reach those that ran the previous step.
NUM_TASKS = 48


def measure_peak_bytes(func) -> int:
    """Return the peak bytes allocated by NumPy and Python while `func` runs, excluding earlier allocations."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("kind", ["batches", "groups", "cogroups"])
def test_worker_tokenizer_cache_is_cleared_between_steps(spark, kind):
    def count_cached_encoders(*_):
        return pa.table({"held": [tokens.encoder_for.cache_info().currsize]})

    split_into_pieces(
        spark.range(0, 4, 1, 4).selectExpr("id AS doc_id", "'some words' AS text")
    ).collect()
    df = spark.range(4 * NUM_TASKS).repartition(NUM_TASKS, "id")
    cache_sizes = {
        "batches": map_batches(
            df,
            lambda batches: (count_cached_encoders().to_batches()[0] for _ in batches),
            "held long",
        ),
        "groups": map_groups(df, ["id"], count_cached_encoders, "held long"),
        "cogroups": map_cogroups(df, df, "id", count_cached_encoders, "held long"),
    }
    assert {row.held for row in cache_sizes[kind].collect()} == {0}


def test_tasks_in_same_step_reuse_cached_tokenizer(spark):
    tokenizer_json = spark.sparkContext.broadcast(
        default_tokenizer().read_text("utf-8")
    )

    def count_cache_hits(batches):
        tokens.encoder_for(tokenizer_json.value)
        return (
            pa.record_batch({"hits": [tokens.encoder_for.cache_info().hits]})
            for _ in batches
        )

    num_tasks = max(NUM_TASKS, 6 * spark.sparkContext.defaultParallelism)
    assert any(
        row.hits
        for row in map_batches(
            spark.range(0, num_tasks, 1, num_tasks), count_cache_hits, "hits long"
        ).collect()
    )


def test_worker_releases_freed_memory_between_steps(spark):
    def measure_rss(batches):
        for _ in batches:
            pages = int(Path("/proc/self/statm").read_text().split()[1])
            yield pa.record_batch(
                {"worker": [os.getpid()], "mib": [pages * mmap.PAGESIZE >> 20]}
            )

    def allocate_and_free(batches):
        buffers = [pa.repeat(1, 2**17) for _ in range(128)]
        buffers.clear()
        return measure_rss(batches)

    [(worker_pid, rss_before)] = map_batches(
        spark.range(0, 1, 1, 1), allocate_and_free, "worker long, mib long"
    ).collect()
    rss_after = dict(
        map_batches(
            spark.range(0, NUM_TASKS, 1, NUM_TASKS),
            measure_rss,
            "worker long, mib long",
        ).collect()
    )
    assert rss_after[worker_pid] < rss_before - 64


def test_token_id_cache_is_not_copied_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 2**17)
    encoder = tokens.Encoder(default_tokenizer().read_text("utf-8"))
    texts = [pa.array([" ".join(random_words(seed, 200))]) for seed in range(300)]
    counts = []
    encoder.encode(texts[0])
    assert (
        measure_peak_bytes(
            lambda: counts.extend(len(encoder.encode(text)[0]) for text in texts)
        )
        < 4 * 2**17
    )
    assert sum(counts) > 2 * 2**17


def test_order_sets_does_not_copy_postings(monkeypatch):
    row_ids = np.arange(2**17)
    constants = {
        name: np.full_like(row_ids, value)
        for name, value in {"size": 512, "copies": 1, "holders": 2}.items()
    }
    postings = pa.table({"set_id": row_ids % 256, "key": -row_ids, **constants})
    allocated_bytes = []

    def record_allocated_bytes(owner_counts, counts, overlaps):
        allocated_bytes.append(pa.total_allocated_bytes())
        return np.ones_like(counts)

    monkeypatch.setattr("tallylake.llm.jaccard.choose_matches", record_allocated_bytes)
    baseline_bytes = pa.total_allocated_bytes()
    ordered = _order_sets(postings, 80)
    assert allocated_bytes[0] - baseline_bytes < postings.nbytes / 2
    assert ordered["shingles"].to_pylist() == [
        np.sort(-row_ids[set_id::256]).tobytes() for set_id in range(256)
    ]
