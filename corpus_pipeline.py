"""Build a training sequence plan from raw documents: filter, clean, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions import quoted
from tallylake.llm.jaccard import drop_jaccard_duplicates
from tallylake.llm.lines import drop_boilerplate_lines
from tallylake.llm.mixing import mix_sources, compute_sampling_rates
from tallylake.llm.packing import split_into_pieces, pack_pieces
from tallylake.llm.quality import with_scores
from tallylake.llm.queries import MIN_QUALITY, fit_quality_classifier, read_table
from tallylake.llm.runtime import discard, materialize, unwrap_row
from tallylake.session import build_session
from tallylake.sizing import repartition_small_scan


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack all columns but `text` into a `row` struct so they are not overwritten."""
    passthrough_cols = (quoted(name) for name in docs.columns if name != "text")
    return docs.select(
        F.struct(*passthrough_cols).alias("row"), "doc_id", "source", "text"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `data_dir`. Null text is scored as empty."""
    scored = with_scores(
        _pack_passthrough_columns(repartition_small_scan(docs)),
        fit_quality_classifier(spark, docs, data_dir),
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select(
        unwrap_row(docs.columns, text=F.col("text"))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and recompute n_chars. Documents that become empty are kept."""
    cleaned = drop_boilerplate_lines(_pack_passthrough_columns(docs))
    return cleaned.select(
        unwrap_row(
            docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long")
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest doc_id per group. Documents with no words are all kept."""
    return drop_jaccard_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample so each source's share is proportional to the square root of its size. Copies keep their doc_id."""
    return mix_sources(
        _pack_passthrough_columns(docs), compute_sampling_rates(docs)
    ).select(unwrap_row(docs.columns, text=F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split each document copy into pieces and pack them into sequences. Null or empty text is a one-token piece."""
    pieces = split_into_pieces(repartition_small_scan(docs))
    return pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
        )
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_by_source),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, data_dir, "documents")
    intermediates = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        discard(*intermediates)
        intermediates = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
