from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from tallylake.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tallylake.llm.queries import mixed_documents
from tallylake.session import create_small_dataframe
from tests.llm.support import documents, edge_case_documents
from tests.support import assert_rows, collect_sorted_rows


def quantile(probability, mean):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    cases = list(
        product((1e-9, 0.01, 0.37, 0.5, 0.99, 0.999999), (1e-4, 0.5, 1.0, 7.3, 2000.0))
    )
    df = create_small_dataframe(spark, cases, "level double, mean double")
    df = df.withColumn("count", poisson_quantile(F.col("level"), F.col("mean")))
    assert_rows(df, [(*case, quantile(*case)) for case in cases])


def test_mix_matches_target_proportions_regardless_of_partitioning(spark):
    sources = ["web"] * 6_000 + ["books"] * 500 + [None] * 1_000 + ["spam"] * 500
    docs = documents(
        spark, [(doc_id, "ten chars.", source) for doc_id, source in enumerate(sources)]
    )
    rates = compute_sampling_rates(
        docs, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=1.5
    )
    assert_rows(
        rates.select("source", "share", "rate"),
        [("web", 0.5, 1.0), ("books", 0.25, 6.0), (None, 0.25, 3.0)],
    )

    mixed = mix_sources(docs, rates).collect()
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"web": 6_000, "books": 3_000, None: 3_000}, rel=0.06
    )
    assert len({row.source for row in mixed[:50]}) == 3 and {
        row.identity for row in mixed
    } == {"extra"}
    assert [row.shuffle_key for row in mixed] == sorted(
        row.shuffle_key for row in mixed
    )
    copy_counts = {row.doc_id: row.n_copies for row in mixed}
    expected_copies = [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row["copy"]) for row in mixed) == expected_copies
    assert (
        mix_sources(docs.repartition(7), rates).collect()
        == mixed
        != mix_sources(docs, rates, seed=1).collect()
    )


def test_temperature_flattens_source_distribution(spark):
    docs = documents(
        spark,
        [
            (1, "x" * 90, "large"),
            (2, "x" * 10, "small"),
            (3, None, "hollow"),
            (4, "", "hollow"),
        ],
    )
    assert_rows(
        compute_sampling_rates(docs),
        [("large", 90, 0.75, 75 / 90), ("small", 10, 0.25, 2.5)],
    )


def test_edge_case_rows_are_sampled_normally(spark):
    rates = create_small_dataframe(
        spark,
        [(source, 30.0) for source in ("a", "b", "", None)],
        "source string, rate double",
    )
    first_copies = mix_sources(documents(spark, edge_case_documents()), rates).filter(
        "copy = 0"
    )
    assert_rows(first_copies.select("doc_id", "text", "source"), edge_case_documents())


def test_query_returns_copies_of_whole_documents(spark, corpus, corpus_dir):
    mixed = collect_sorted_rows(
        mixed_documents(spark, corpus_dir), "doc_id", "text", "source"
    )
    assert set(mixed) <= set(corpus) and len(set(mixed)) > len(corpus) / 2


def test_empty_input_and_invalid_weights(spark):
    docs = documents(spark, [])
    assert_rows(mix_sources(docs, compute_sampling_rates(docs)), [])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"a": -1})
