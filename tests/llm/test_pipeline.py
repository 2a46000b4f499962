from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallylake.llm.queries import read_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    read_sample_rows,
    write_documents,
)
from tests.llm.test_jaccard import brute_force
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import assert_rows, collect_sorted_rows


def test_each_stage_processes_previous_stage_output(
    spark, corpus, corpus_dir, data_root, tmp_path
):
    docs = read_table(spark, corpus_dir, "documents").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], corpus_dir).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))
    for result in results[1:-1]:
        assert result.dtypes == docs.dtypes and set(
            collect_sorted_rows(result, "score", "rate", "copy")
        ) == {("extra",) * 3}
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted_rows(result, "doc_id", "text", "source")
        for result in results[1:-1]
    )

    retained_ids = {row[0] for row in filtered}
    labels = read_sample_rows(data_root, "labels", "doc_id", "quality")
    confusion = Counter((label, doc_id in retained_ids) for doc_id, label in labels)
    assert (
        set(filtered) < set(corpus)
        and not confusion[1, False]
        and confusion[0, False] > 3 * confusion[0, True]
    )
    assert [row[0] for row in cleaned] == [
        row[0] for row in filtered
    ] and cleaned != filtered
    assert results[2].filter("NOT n_chars <=> length(text)").isEmpty()
    assert set(deduplicated) == {
        row
        for row, reference in zip(cleaned, brute_force(cleaned))
        if reference[0] == reference[2]
    }
    assert set(mixed) < set(deduplicated) and len(set(mixed)) < len(mixed)
    assert_rows(
        results[-1].filter("piece = 0").select("doc_id"), [row[:1] for row in mixed]
    )
    validate_and_count_sequences(results[-1], 2048)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_documents(tmp_path, []))
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert_rows(packed, [])
