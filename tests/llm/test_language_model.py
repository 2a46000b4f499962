from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallylake.llm.gru import END_SYMBOL, Network, NetworkConfig
from tallylake.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tallylake.llm.queries import language_model_scores
from tests.llm.support import documents, edge_case_documents, split_words
from tests.support import assert_rows, collect_sorted_rows

TINY_SIZES = NetworkConfig(classes=3, members=4, embedding=3, hidden=5, window=4)


def random_network() -> Network:
    return Network(
        TINY_SIZES,
        np.random.default_rng(0).normal(0, 0.6, len(Network(TINY_SIZES).flat)),
    )


def reference_log_probability(network: Network, symbols) -> float:
    """Compute a document's log probability with the standard GRU equations, one symbol at a time."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(TINY_SIZES.hidden), 0.0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = np.split(
            network.entry @ np.append(network.embeddings[previous], 1), 3
        )
        hidden_proj = np.split(network.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, TINY_SIZES.members)
        total += log_softmax(network.to_class @ np.append(state, 1))[class_id]
        total += log_softmax(network.to_member[class_id] @ np.append(state, 1))[
            member_id
        ]
    return total


def reference_unigram_scores(rows, train_rows):
    counts = Counter(
        token for _, text, _ in train_rows for token in (*split_words(text), None)
    )
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, _ in rows:
        freqs = [counts[token] for token in (*split_words(text), None)]
        yield doc_id, len(freqs), np.count_nonzero(freqs), math.fsum(
            math.log10((c + 0.5) / denominator) for c in freqs
        )


def test_state_is_carried_across_windows_and_reset_between_documents():
    network = random_network()
    rng = np.random.default_rng(1)
    texts = [
        [*rng.integers(1, TINY_SIZES.symbols, length), END_SYMBOL]
        for length in (0, 37, 3, 4, 20, 0, 11, 30, 9)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts], rel=1e-5
    )


def test_gradients_match_finite_differences():
    network = random_network()
    gradient = Network(TINY_SIZES)
    rng = np.random.default_rng(2)
    symbols = rng.integers(0, TINY_SIZES.symbols, (7, 3))
    state = rng.normal(0, 0.5, (TINY_SIZES.hidden, 3)).astype("f4")
    symbols[3, 1] = END_SYMBOL
    network.run(symbols[:-1], symbols[1:], state, gradient)

    def loss(params):
        return (
            -Network(TINY_SIZES, params)
            .run(symbols[:-1], symbols[1:], state)[0]
            .sum(dtype=float)
        )

    steps = np.eye(len(network.flat)) / 200
    numerical_gradient = [
        100 * (loss(network.flat + step) - loss(network.flat - step)) for step in steps
    ]
    assert gradient.flat == pytest.approx(numerical_gradient, abs=5e-3)


def test_query_has_exact_counts_and_beats_baseline_on_held_out_documents(
    spark, corpus, corpus_dir
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    train_rows = [row for row in corpus if not is_held_out(row[0])]
    scored = language_model_scores(spark, corpus_dir)
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(corpus, train_rows),
    )
    rows = scored.collect()
    assert {row.train_tokens for row in rows} == {
        sum(len(split_words(text)) + 1 for _, text, _ in train_rows)
    }
    assert all(
        row.held_out == is_held_out(row.doc_id) and -math.inf < row.score < 0
        for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.85


def test_untrained_model_matches_unigram_model_even_when_words_share_a_symbol(
    spark, corpus
):
    model = train_language_model(
        documents(spark, corpus[50:]),
        TrainingConfig(merges=1, rate=0, listed_words=300),
    )
    scored = score_documents(documents(spark, corpus), model)
    assert_rows(
        scored.select("doc_id", "n_tokens", "n_known", "base_score"),
        reference_unigram_scores(corpus, corpus[50:]),
    )
    # For unseen words, the model reserves a 0.5 pseudocount in each of its 512 suffix buckets; the baseline reserves just one.
    per_token = math.log10(
        (model.tokens + 0.5 * (model.distinct + 1))
        / (model.tokens + 0.5 * (model.distinct + 512))
    )
    for n_tokens, base_score, score in collect_sorted_rows(
        scored, "n_tokens", "base_score", "score"
    ):
        assert score == pytest.approx(base_score + n_tokens * per_token, rel=1e-5)


def test_averaged_model_replicas_learn_word_order(spark):
    rng = random.Random(3)
    cycle = "one two three four five six seven".split() * 8
    rows = [
        (doc_id, " ".join(cycle[rng.randrange(7) : rng.randrange(30, 56)]), "a")
        for doc_id in range(300)
    ]
    model = train_language_model(
        documents(spark, rows), TrainingConfig(merges=2, tokens_per_task=2_000)
    )
    eval_docs = documents(
        spark, [(1, " ".join(cycle), "a"), (2, " ".join(reversed(cycle)), "a")]
    )
    (_, forward_ppl), (_, reversed_ppl) = collect_sorted_rows(
        score_documents(eval_docs, model), "doc_id", "perplexity"
    )
    assert forward_ppl < 3 and reversed_ppl > 7


def test_no_training_documents(spark):
    model = train_language_model(documents(spark, []), TrainingConfig(merges=1))
    scored = score_documents(documents(spark, edge_case_documents()), model)
    assert_rows(
        scored.filter("score < 0").drop("score", "perplexity"),
        reference_unigram_scores(edge_case_documents(), []),
    )
    assert_rows(score_documents(documents(spark, []), model), [])
