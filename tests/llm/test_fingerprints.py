from __future__ import annotations

import hashlib
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from tallylake.llm.fingerprints import (
    LANES,
    concat_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    with_fingerprints,
)
from tallylake.session import create_small_dataframe
from tests.llm.support import documents, edge_case_documents
from tests.support import assert_rows, get_physical_plan


def reference_fingerprint(text):
    lanes = [0] * LANES
    for paragraph in filter(
        None, (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
    ):
        seed = xxhash.xxh64_intdigest(hashlib.md5(paragraph.encode()).digest(), 42)
        for lane in range(LANES):
            lanes[lane] += (
                int.from_bytes(
                    xxhash.xxh64_digest(struct.pack("<i", lane), seed), signed=True
                )
                >> 47
                | 1
            )
    return "".join(f"{lane % 2**32:08X}" for lane in lanes)


def test_fingerprints_match_reference_without_python_udf_or_shuffle(spark):
    fingerprinted_df = with_fingerprints(
        documents(spark, edge_case_documents()).withColumn("fingerprint", F.lit(1))
    )
    assert_rows(
        fingerprinted_df.select("text", "fingerprint"),
        [(text, reference_fingerprint(text)) for _, text, _ in edge_case_documents()],
    )
    assert not any(
        keyword in get_physical_plan(fingerprinted_df)
        for keyword in ("Python", "Arrow", "hashpartitioning")
    )
    assert_rows(with_fingerprints(documents(spark, [])), [])


def test_paragraph_inserts_and_deletes_are_order_independent(spark):
    pairs = [
        ("a\nb", "c"),
        ("a\na", "a"),
        (None, "x\n\n y "),
        ("", None),
        ("p\n" * 70_000, "p\nq"),
    ]
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    pairs_df = with_fingerprints(
        pairs_df, first="a", second="b", both=F.concat_ws("\n", "b", "a")
    )
    checks_df = pairs_df.select(
        insert_paragraphs("first", "b") == F.col("both"),
        delete_paragraphs("both", "b") == F.col("first"),
        concat_fingerprints("first", "second") == F.col("both"),
        (F.col("first") == F.col("both")) == F.col("b").isNull(),
    )
    assert_rows(checks_df, [(True,) * 4] * len(pairs))


def test_estimate_similarity_approximates_paragraph_jaccard(spark):
    def make_paragraphs(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 600))

    cases = [
        (make_paragraphs(0), make_paragraphs(offset), (600 - offset) / (600 + offset))
        for offset in (60, 200, 400, 600)
    ]
    cases += [("a\nb", "b\na", 1.0), (None, "", 1.0), ("", "a", 0.0)]
    pairs_df = create_small_dataframe(spark, cases, "a string, b string, exact double")
    results = pairs_df.select(
        estimate_similarity(fingerprint("a"), fingerprint("b")), "exact"
    ).collect()
    assert [row[0] for row in results] == pytest.approx(
        [row[1] for row in results], abs=0.15
    )
    assert [row[0] for row in results[-3:]] == [1.0, 1.0, 0.0]


def test_null_fingerprint_propagates_null(spark):
    null_fingerprint = F.lit(None).cast("string")
    valid_fingerprint = fingerprint(F.lit("a"))
    result_columns = (
        estimate_similarity(null_fingerprint, valid_fingerprint),
        concat_fingerprints(valid_fingerprint, null_fingerprint),
        insert_paragraphs(null_fingerprint, F.lit("a")),
    )
    assert_rows(spark.range(1).select(*result_columns), [(None, None, None)])
