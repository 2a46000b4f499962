"""Query entry points that take (spark, data_dir) and apply each operator to its input table."""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.llm.extraction import extract_articles, induce_wrappers
from tallylake.llm.fingerprints import with_fingerprints
from tallylake.llm.graph_search import nearest_neighbours
from tallylake.llm.jaccard import jaccard_groups
from tallylake.llm.language_model import score_documents, train_language_model
from tallylake.llm.lines import drop_boilerplate_lines
from tallylake.llm.mixing import mix_sources, compute_sampling_rates
from tallylake.llm.neighbour_graph import build_graph
from tallylake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tallylake.llm.passages import find_repeated_passages, remove_passages
from tallylake.llm.quality import fit_classifier, with_scores
from tallylake.sizing import repartition_small_scan, scale_shuffle_partitions
from tallylake.sources.inputs import input_path

# Minimum quality score to keep a document. Below 0.5 because dropping good text costs more than keeping bad text.
MIN_QUALITY = 0.3
_FOLDS, _QUALITY_FOLD, _LANGUAGE_FOLD = 5, 0, 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return scale_shuffle_partitions(spark.read.parquet(input_path(data_dir, name)))


def _is_held_out(fold: int) -> Column:
    """Return whether a row is in the given holdout fold (one fifth of the ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a recurrent model trained on the corpus and under a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_held_out(_LANGUAGE_FOLD)
    model = train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(repartition_small_scan(docs), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, *, tokenizer: str | Path | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(
        repartition_small_scan(read_table(spark, data_dir, "documents")), tokenizer
    )
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


def training_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer: str | Path | None = None
) -> DataFrame:
    """Return the packed training sequences with their token ids and source documents."""
    return assemble_sequences(
        pack_pieces(
            split_into_pieces(
                repartition_small_scan(read_table(spark, data_dir, "documents")),
                tokenizer,
            )
        )
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the k nearest other embeddings by inner product for each embedding whose id is divisible by `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_graph(embeddings), embeddings.filter(F.col("vec_id") % every == 0), k
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus in random order, with each source's share proportional to the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, compute_sampling_rates(docs))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates, along with its link count."""
    return jaccard_groups(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    return with_fingerprints(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).select("doc_id", "fingerprint")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(read_table(spark, data_dir, "pages"))
    return extract_articles(pages, induce_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove source-specific boilerplate lines from each document."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> np.ndarray:
    """Train a classifier on `docs` using the quality labels in `data_dir`, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(_QUALITY_FOLD))
    return fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good quality and whether it meets `MIN_QUALITY`."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = with_scores(
        repartition_small_scan(docs), fit_quality_classifier(spark, docs, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out(_QUALITY_FOLD).alias("held_out"), "score", predicted
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text from an earlier document."""
    docs = repartition_small_scan(read_table(spark, data_dir, "documents"))
    return remove_passages(docs, find_repeated_passages(docs))
