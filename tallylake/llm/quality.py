"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are unigrams and bigrams of both the raw words and their word shapes. A shape encodes only case, punctuation,
approximate length and whether the word repeats the previous one, so it generalizes to unseen words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    is_run_start,
    counts_to_offsets,
    mix64,
    counts_to_run_ids,
    run_lengths,
    run_sums,
)
from tallylake.llm.runtime import (
    broadcast_if_small,
    discard,
    map_groups,
    ship_library,
    materialize,
)
from tallylake.llm.words import Words, ngrams, text_slices
from tallylake.llm.workers import run_step

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[128:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to `max_examples` labelled documents are sampled by id hash and partitioned into shards. In each of `merges`
    rounds, every shard trains for `passes` epochs from the shared state, and the updates are averaged. `alpha` and
    `beta` control the per-feature learning rate, `l1` and `l2` are the penalties, and there are 2^`bits` features.
    """

    max_examples: int = 20_000
    examples_per_shard: int = 2_000
    merges: int = 3
    passes: int = 3
    bits: int = 18
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the accumulated adjusted gradients `z` and squared gradients `n`."""
        soft_thresholded = z - np.clip(z, -self.l1, self.l1)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    edge_positions = (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    )
    shapes = np.minimum((words.ends - words.starts) // 4, 4).view(
        np.uint64
    ) * np.uint64(2)
    shapes += is_run_start(hashes, counts_to_run_ids(words.counts))
    for positions in edge_positions:
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[words.data[positions]]
    return mix64(shapes)


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as concatenated indices, concatenated values and the feature count per text.

    Each value is sqrt(n-gram count / word count), which normalizes for text length. Every text also gets a bias feature
    and a feature for its log-scale length bucket.
    """
    words = Words.of(texts, lower=False)
    hashes = words.hashes()
    row_ids = np.arange(len(texts))
    ngram_groups = [
        ngrams(tokens, words.counts, n)
        for tokens in (hashes, _hash_word_shapes(words, hashes))
        for n in (1, 2)
    ]
    flat_indices = np.concatenate(
        [
            counts_to_run_ids(gram_counts) << bits
            | (grams >> (64 - bits)).view(np.int64)
            for grams, gram_counts in ngram_groups
        ]
    )
    flat_indices.sort()
    is_first = is_run_start(flat_indices)
    flat_indices = flat_indices[is_first]
    values = np.sqrt(run_lengths(is_first) / words.counts[flat_indices >> bits])
    counts = np.bincount(flat_indices >> bits, minlength=len(row_ids))
    bias_and_length = np.column_stack(
        (np.zeros_like(row_ids), 1 + np.frexp(words.counts)[1])
    ).ravel()
    insert_positions = np.repeat(counts_to_offsets(counts)[:-1], 2)
    indices = np.insert(flat_indices, insert_positions, bias_and_length) & (2**bits - 1)
    return (
        indices.astype(np.int32),
        np.insert(values, insert_positions, 1).astype(np.float32),
        counts + 2,
    )


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _train_ftrl_shard(
    shard: pa.Table, state: Broadcast, training: TrainingConfig
) -> pa.Table:
    """Run online FTRL updates on one shard and return the state deltas of the features that changed."""
    shard = shard.sort_by([("order", "ascending"), ("label", "ascending")])
    examples = []
    for batch in text_slices(shard.to_batches()):
        indices, values, counts = features(batch["text"], training.bits)
        split_points = np.cumsum(counts)[:-1]
        examples += zip(
            np.split(indices, split_points),
            np.split(values, split_points),
            batch["label"].to_pylist(),
        )
    z, n = local_state = state.value.copy()
    for indices, values, label in examples * training.passes:
        old_n = n[indices]
        weights = training.weights(z[indices], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
        )
        n[indices] = new_n
    delta = local_state - state.value
    changed = np.flatnonzero(delta.any(axis=0))
    return pa.table(
        {"feature": changed, "pull": delta[0, changed], "squares": delta[1, changed]}
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit and return weights that predict `labels` (doc_id, label) using only the text of `docs` (doc_id, text).

    Rows with a null id or a label other than 0 or 1 are ignored. Examples are deduplicated by (text, label), and null
    text is treated as empty. With no examples, all weights are 0 and every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    sampled_labels = materialize(
        valid_labels.distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(training.max_examples)
    )
    texts = docs.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    examples = materialize(
        texts.join(broadcast_if_small(sampled_labels, 24), "doc_id")
        .select("text", "label")
        .distinct()
    )
    num_shards = max(math.ceil(examples.count() / training.examples_per_shard), 1)
    shards = examples.withColumn("order", F.xxhash64("text")).withColumn(
        "shard", F.pmod("order", F.lit(num_shards))
    )

    state = np.zeros((2, 2**training.bits))
    for _ in range(training.merges):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        train_shard = partial(
            _train_ftrl_shard, state=broadcast_state, training=training
        )
        deltas = map_groups(
            shards, ["shard"], train_shard, "feature long, pull double, squares double"
        )
        feature_ids, *sums = (
            column.to_numpy()
            for column in deltas.groupBy("feature").sum("pull", "squares").toArrow()
        )
        state[:, feature_ids] += np.array(sums) / num_shards
        broadcast_state.unpersist()
    discard(sampled_labels, examples)
    return training.weights(*state)


def with_scores(
    docs: DataFrame, weights: np.ndarray, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the predicted probability that each row's full `text` has label 1.

    Null text is scored as empty, and identical texts get identical scores. Preserves all rows and needs no shuffle.
    """
    ship_library(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)
    bits = len(weights).bit_length() - 1

    def compute_margins(texts: pa.Array) -> Iterator[np.ndarray]:
        for batch in text_slices([pa.record_batch({"text": texts})]):
            indices, values, counts = features(batch["text"], bits)
            yield run_sums(broadcast_weights.value[indices] * values, counts)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(np.concatenate([np.empty(0), *run_step(compute_margins, texts)]))
        )

    return docs.withColumn(
        output_col, F.arrow_udf(score, "double")(F.col("text").cast("string"))
    )
