"""Train a word-level recurrent language model on a corpus and use it to score whole documents.

A document is tokenized into words, with ASCII letters lowercased, followed by an end token. The network predicts
symbols: the end token and the most frequent words have dedicated symbols, and all other words are bucketed by a hash of
their three-byte suffix. A bucket's probability is divided among its words by their counts in the full training corpus.
Counts use additive smoothing of 0.5, and each bucket reserves a pseudocount of 0.5 for words unseen in training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.arrays import (
    is_run_start,
    search_sorted,
    run_lengths,
    run_sums,
    to_lists,
)
from tallylake.llm.gru import END_SYMBOL, Network, NetworkConfig
from tallylake.llm.runtime import map_batches, materialize
from tallylake.llm.words import Words, hash_spans, text_slices

# The low bits of a token's key hold its suffix hash. The end token has key 0.
_NUM_SUFFIXES = 512
# About 2.5 million tokens.
_SLICES_PER_BLOCK = 32
_MIN_LANES = 8
_MAX_LANES = 384
_WANTED_UPDATES = 150


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Documents are partitioned into `merges` shards, each read once. Every task trains a replica of the network on
    roughly `tokens_per_task` or more tokens of a shard, and the replicas' parameters are then averaged. The
    `listed_words` most frequent words are broadcast with their counts; all other counts are looked up with a join.
    """

    sizes: NetworkConfig = NetworkConfig()
    merges: int = 4
    rate: float = 0.02
    tokens_per_task: int = 1_000_000
    listed_words: int = 2**18


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens sorted by key, plus the symbol and smoothed count of each suffix bucket."""

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    ending_symbols: np.ndarray
    frequencies: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count. The count is 0 for out-of-vocabulary tokens."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        indices, in_vocab = search_sorted(self.keys, unique_keys)
        symbols = np.where(
            in_vocab,
            self.symbols[indices],
            self.ending_symbols[unique_keys % _NUM_SUFFIXES],
        )
        return symbols[inverse], (self.counts[indices] * in_vocab)[inverse]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized per-token counts, total and distinct token counts, vocabulary and network."""

    counts: DataFrame
    tokens: int
    distinct: int
    lexicon: Broadcast
    sizes: NetworkConfig
    parameters: np.ndarray


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token keys of all texts and the token count per text."""
    words = Words.of(texts)
    suffix_hashes = hash_spans(
        words.data, np.maximum(words.starts, words.ends - 3), words.ends
    ).view(np.int64)
    keys = words.hashes().view(np.int64) & -_NUM_SUFFIXES | suffix_hashes & (
        _NUM_SUFFIXES - 1
    )
    return np.insert(keys, np.cumsum(words.counts), 0), words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in batched(
        (_token_keys(rows["text"])[0] for rows in text_slices(batches)),
        _SLICES_PER_BLOCK,
    ):
        keys = np.concatenate(block)
        keys.sort()
        run_starts = is_run_start(keys)
        yield pa.record_batch(
            {"key": keys[run_starts], "count": run_lengths(run_starts)}
        )


def _build_vocabulary(
    counts: DataFrame, training: TrainingConfig
) -> tuple[Vocabulary, int, int]:
    """Return the vocabulary and the total and distinct token counts. Collects only a bounded number of rows."""
    by_suffix = (
        counts.groupBy(F.pmod("key", F.lit(_NUM_SUFFIXES)))
        .agg(F.sum("count"), F.count("*"))
        .toArrow()
    )
    suffixes, token_counts, distinct_counts = (
        column.to_numpy() for column in by_suffix
    )
    top_tokens = (
        counts.orderBy(F.col("key") != 0, F.desc("count"), "key")
        .limit(training.listed_words)
        .toArrow()
    )
    keys, top_counts = (
        column.to_numpy() if len(top_tokens) else np.zeros(1, np.int64)
        for column in top_tokens
    )

    cutoff = min(
        training.sizes.symbols - _NUM_SUFFIXES, 1 + np.count_nonzero(top_counts[1:] > 1)
    )
    suffix_counts = np.full(_NUM_SUFFIXES, 0.5)
    suffix_counts[suffixes] += token_counts + 0.5 * distinct_counts
    np.subtract.at(
        suffix_counts,
        keys[:cutoff] % _NUM_SUFFIXES,
        top_counts[:cutoff] + 0.5 * (top_counts[:cutoff] > 0),
    )
    # After the end symbol, assign ids by descending frequency so that each class holds symbols of similar frequency.
    smoothed_counts = np.concatenate((top_counts[:cutoff] + 0.5, suffix_counts))
    order = np.concatenate(
        ([END_SYMBOL], 1 + np.argsort(-smoothed_counts[1:], kind="stable"))
    )
    symbol_ids = np.argsort(order).astype(np.int32)
    symbols = np.concatenate(
        (symbol_ids[:cutoff], symbol_ids[cutoff:][keys[cutoff:] % _NUM_SUFFIXES])
    )
    frequencies = np.full(training.sizes.symbols, 1e-6)
    frequencies[symbol_ids] = smoothed_counts
    by_key = np.argsort(keys)
    lexicon = Vocabulary(
        keys[by_key],
        top_counts[by_key],
        symbols[by_key],
        symbol_ids[cutoff:],
        frequencies,
    )
    return lexicon, int(token_counts.sum()), int(distinct_counts.sum())


def _train_replica(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    sizes: NetworkConfig,
    parameters: np.ndarray,
    lanes: int,
    rate: float,
) -> Iterator[pa.RecordBatch]:
    network = Network(sizes, parameters)
    symbols = (
        lexicon.value.look_up(_token_keys(rows["text"])[0])[0]
        for rows in text_slices(batches)
    )
    if num_tokens := network.learn(
        map(np.concatenate, batched(symbols, _SLICES_PER_BLOCK)), lanes, rate
    ):
        yield pa.record_batch(
            {
                "seen": [num_tokens],
                "parameters": to_lists(network.flat, [len(network.flat)]),
            }
        )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in the `text` column and train the network on all of them.

    Null texts are treated as empty, and duplicate rows count each time. Empty input leaves the network untrained.
    """
    if training.sizes.symbols <= _NUM_SUFFIXES:
        raise ValueError(f"the network needs more than {_NUM_SUFFIXES} symbols")
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = map_batches(texts, _count_tokens, "key long, count long")
    counts = materialize(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    lexicon, num_tokens, num_distinct = _build_vocabulary(counts, training)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    sizes = training.sizes
    tokens_per_shard = num_tokens // training.merges
    num_tasks = max(math.ceil(tokens_per_shard / training.tokens_per_task), 1)
    lanes = min(
        max(
            tokens_per_shard // (num_tasks * sizes.window * _WANTED_UPDATES), _MIN_LANES
        ),
        _MAX_LANES,
    )
    parameters = Network.untrained(sizes, lexicon.frequencies).flat
    for shard_id in range(training.merges):
        shard = texts.filter(
            F.pmod(F.xxhash64("text"), F.lit(training.merges)) == shard_id
        ).coalesce(num_tasks)
        rate = training.rate * (1 - shard_id / training.merges) ** 1.5
        train = partial(
            _train_replica,
            lexicon=lexicon_bc,
            sizes=sizes,
            parameters=parameters,
            lanes=lanes,
            rate=rate,
        )
        replicas = map_batches(shard, train, "seen long, parameters array<float>")
        values = replicas.select(
            "seen", F.posexplode("parameters").alias("place", "value")
        )
        averaged = (
            values.groupBy("place")
            .agg(F.expr("sum(seen * double(value)) / sum(seen)"))
            .toArrow()
        )
        parameters = parameters.copy()
        parameters[averaged[0].to_numpy()] = averaged[1].to_numpy()
    return LanguageModel(
        counts, num_tokens, num_distinct, lexicon_bc, sizes, parameters
    )


def _encode_texts(
    rows: pa.RecordBatch, lexicon: Vocabulary
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Encode texts as symbols and compute the per-text statistics that depend only on the vocabulary."""
    keys, lengths = _token_keys(rows["text"])
    symbols, counts = lexicon.look_up(keys)
    in_vocab = counts > 0
    out_of_vocab = ~in_vocab & (symbols != END_SYMBOL)
    log_counts = np.log10(counts + 0.5) * ~out_of_vocab
    is_suffix_symbol = symbols == lexicon.ending_symbols[keys & (_NUM_SUFFIXES - 1)]
    columns = {
        "doc_id": rows["doc_id"],
        "n_tokens": lengths,
        "n_listed": run_sums(in_vocab.astype(np.int64), lengths),
        "listed_logs": run_sums(log_counts, lengths),
        "shares": run_sums(
            (log_counts - np.log10(lexicon.frequencies)[symbols]) * is_suffix_symbol,
            lengths,
        ),
        "unlisted": to_lists(
            keys[out_of_vocab], run_sums(out_of_vocab.astype(np.int64), lengths)
        ),
    }
    return symbols, pa.record_batch(columns)


def _score_batches(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    sizes: NetworkConfig,
    parameters: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    network = Network(sizes, parameters)
    for block in batched(
        (_encode_texts(rows, lexicon.value) for rows in text_slices(batches)),
        _SLICES_PER_BLOCK,
    ):
        symbols, stats = zip(*block)
        rows = pa.concat_batches(stats)
        scores = network.log_likelihoods(
            np.concatenate(symbols), rows["n_tokens"].to_numpy()
        )
        yield rows.append_column("network", pa.array(scores / math.log(10)))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each document in `docs` (doc_id, text).

    Returns for each row: doc_id; n_tokens; n_known, the number of its tokens seen in training; base_score, the smoothed
    unigram log10 probability; score, the model's log10 probability; and per-token perplexity. A null text is treated as
    empty and has only the end token. Rows with duplicate or null ids are scored independently. Other columns are
    ignored.
    """
    score = partial(
        _score_batches,
        lexicon=model.lexicon,
        sizes=model.sizes,
        parameters=model.parameters,
    )
    schema = "n_tokens long, n_listed long, listed_logs double, shares double, unlisted array<long>, network double"
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Materialize the row ids before using them so that task retries cannot change them.
    stats = map_batches(texts, score, f"doc_id long, {schema}")
    stats = materialize(stats.withColumn("row", F.monotonically_increasing_id()))
    oov_stats = (
        stats.select("row", F.explode("unlisted").alias("key"))
        .join(model.counts, "key")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_found"),
            F.sum(F.log10(2 * F.col("count") + 1)).alias("gain"),
        )
    )
    oov_log_counts = F.col("n_unlisted") * math.log10(0.5) + F.coalesce(
        "gain", F.lit(0.0)
    )
    log_normalizer = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    scored = (
        stats.withColumn("n_unlisted", F.size("unlisted"))
        .join(oov_stats, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_listed") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
            (
                F.col("listed_logs")
                + oov_log_counts
                - F.col("n_tokens") * log_normalizer
            ).alias("base_score"),
            (F.col("network") + F.col("shares") + oov_log_counts).alias("score"),
        )
    )
    return scored.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
