from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tallylake.llm import jaccard
from tallylake.llm.components import connected_components
from tallylake.llm.jaccard import (
    choose_matches,
    jaccard_groups,
    drop_jaccard_duplicates,
)
from tallylake.llm.queries import near_duplicate_groups
from tallylake.session import create_small_dataframe
from tests.llm.support import (
    assert_matches_statement,
    documents,
    replace_words,
    edge_case_documents,
    random_words,
    make_shingles,
    split_words,
)
from tests.support import assert_rows


def brute_force(rows, n=5, percent=80):
    shingle_sets = [make_shingles(split_words(text), n) for _, text, _ in rows]
    groups, link_counts = list(range(len(rows))), [0] * len(rows)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b)):
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            groups = [groups[i] if group == groups[j] else group for group in groups]
    member_ids = [
        [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            (min(doc_ids, default=None) for doc_ids in member_ids),
            link_counts,
        )
    )


def near_duplicate_documents() -> list[tuple]:
    """Return near-duplicates on both sides of the threshold, a transitive chain, exact duplicates and texts sharing a passage."""
    rng = random.Random(1)
    base_words = random_words("base", 120)
    chain_words = random_words("chain", 400)
    shared_passage = random_words("passage", 40)
    word_lists = [
        replace_words(base_words, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(90)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    word_lists += [random_words("copied", 30)] * 60
    word_lists += [shared_passage + random_words(i, i % 12) for i in range(50)]
    word_lists += [
        random_words("edge", 104),
        random_words("edge", 84),
        random_words("beyond", 104),
        random_words("beyond", 83),
    ]
    rng.shuffle(word_lists)
    return [(doc_id, " ".join(words), "a") for doc_id, words in enumerate(word_lists)]


def test_groups_and_link_counts_match_brute_force_across_small_blocks(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    assert_rows(
        jaccard_groups(documents(spark, rows), sets_per_block=7), brute_force(rows)
    )


def test_groups_match_brute_force_when_every_shingle_is_common(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randint(0, 14))), "a")
        for doc_id in range(200)
    ]
    assert_rows(
        jaccard_groups(documents(spark, rows), n=2, percent=60),
        brute_force(rows, 2, 60),
    )


def test_near_duplicate_groups_matches_sql_statement(spark, corpus_dir):
    assert_matches_statement(near_duplicate_groups, spark, corpus_dir)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = near_duplicate_documents() + edge_case_documents()
    expected = {
        row
        for row, (doc_id, _, min_doc_id, _) in zip(rows, brute_force(rows))
        if doc_id == min_doc_id
    }
    docs_df = documents(spark, rows)
    deduplicated_df = drop_jaccard_duplicates(docs_df, sets_per_block=7)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text", "source"), expected)


def test_connects_large_near_duplicate_group_without_comparing_all_blocks(
    spark, monkeypatch
):
    base_words = random_words("base", 300)
    original_compare = jaccard._compared
    compared_row_counts = []
    rows = [
        (doc_id, " ".join(replace_words(base_words, doc_id)), "a")
        for doc_id in range(300)
    ]
    monkeypatch.setattr(
        jaccard,
        "_compared",
        lambda sets_df, threshold: compared_row_counts.append(sets_df.count())
        or original_compare(sets_df, threshold),
    )
    groups_df = jaccard_groups(
        documents(spark, rows), sets_per_block=10, count_links=False
    )
    assert_rows(groups_df, [(doc_id, 296, 0) for doc_id in range(300)])
    assert sum(compared_row_counts) <= 3 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert_rows(jaccard_groups(documents(spark, [])), [])


def test_prefix_extends_over_rare_shingles_and_stops_before_common_shingle():
    rare_frequencies = [2] * 20
    mixed_frequencies = [2] * 7 + [10_000] * 13
    matches = choose_matches(
        np.array(rare_frequencies + mixed_frequencies + [2]),
        np.array([20, 20, 1]),
        np.array([16, 16, 1]),
    )
    assert matches[0] > matches[1] == 3 and matches[2] == 1


def test_connected_components_on_long_shuffled_path(spark):
    nodes = random.Random(3).sample(range(-40, 40), 80)
    edges_df = create_small_dataframe(
        spark,
        [*zip(nodes, nodes[1:]), (100, 101), (101, 100), (200, 200)],
        "a long, b long",
    )
    assert_rows(
        connected_components(edges_df),
        [(node, -40) for node in range(-39, 40)] + [(101, 100)],
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError):
        jaccard_groups(documents(spark, []), percent=0)
