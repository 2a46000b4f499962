from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm.quality import TrainingConfig, features, fit_classifier, with_scores
from tallylake.llm.queries import quality_scores
from tallylake.session import create_small_dataframe
from tests.llm.support import (
    documents,
    edge_case_documents,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_classifies_held_out_documents_accurately(spark, data_root):
    labels = dict(
        read_sample_rows(data_root, "labels", "doc_id", "quality", scale="sf0.01")
    )
    scored = quality_scores(spark, str(data_root / "sf0.01")).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_leak_into_training(spark, corpus, data_root, tmp_path):
    labels = read_sample_rows(data_root, "labels", "doc_id", "quality")
    baseline = collect_sorted_rows(
        quality_scores(spark, write_documents(tmp_path, corpus, labels))
    )
    flipped = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels
    ]
    assert_rows(
        quality_scores(spark, write_documents(tmp_path, corpus, flipped)), baseline
    )
    assert len(baseline) == len(corpus) and all(
        0 <= score <= 1 for _, _, score, _ in baseline
    )


def test_weight_updates_match_ftrl_proximal(spark):
    config = TrainingConfig(merges=2, passes=2, bits=10, l1=0.2)
    labels = create_small_dataframe(
        spark, [(1, 1), (1, 1), (1, 7), (1, None), (None, 0), (2, 0)], LABEL_SCHEMA
    )
    weights = fit_classifier(documents(spark, [(1, "a b a Cc!", "a")]), labels, config)

    indexes, values, _ = features(pa.array(["a b a Cc!"]), config.bits)
    z, n = [0.0] * len(values), [0.0] * len(values)

    def weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for _ in range(4):
        error = (
            1
            / (1 + math.exp(-sum(weight(i) * value for i, value in enumerate(values))))
            - 1
        )
        for i, gradient in enumerate(error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * weight(i)
            n[i] += gradient**2
    assert weights[indexes] == pytest.approx(
        [weight(i) for i in range(len(values))], abs=1e-5
    )
    assert not np.delete(weights, indexes).any()


def test_sharded_training_learns_from_a_bounded_sample(spark):
    # Synthetic data: the low-quality documents are all-caps spam.
    rows = [
        (doc_id, f"calm words {doc_id}" if doc_id % 2 else f"BUY!! NOW!! {doc_id}", "a")
        for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    labels = create_small_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(400)], LABEL_SCHEMA
    )
    weights = fit_classifier(
        docs, labels, TrainingConfig(max_examples=90, examples_per_shard=30, merges=2)
    )
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in collect_sorted_rows(
            with_scores(docs, weights), "doc_id", "score"
        )
    )


def test_scores_are_one_half_without_training_examples(spark):
    weights = fit_classifier(
        documents(spark, []),
        create_small_dataframe(spark, [], LABEL_SCHEMA),
        TrainingConfig(merges=1),
    )
    scored = with_scores(documents(spark, edge_case_documents()), weights)
    assert_rows(
        scored.select("doc_id", "score"),
        [(row[0], 0.5) for row in edge_case_documents()],
    )
    assert_rows(with_scores(documents(spark, []), weights), [])
