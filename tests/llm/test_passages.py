from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import passages
from tallylake.llm.passages import (
    MatchConfig,
    compact_windows,
    find_repeated_passages,
    remove_passages,
)
from tallylake.llm.queries import documents_without_repeats
from tests.llm.support import (
    documents,
    replace_words,
    edge_case_documents,
    random_words,
    make_shingles,
    split_words,
)
from tests.support import assert_rows


def find_exact_duplicate_positions(rows, length=50) -> dict[int, set[int]]:
    """Return each document's word positions in `length`-word spans that also occur in a document with a smaller ID."""
    first_seen, positions = {}, defaultdict(set)
    for doc_id, words in sorted(
        (row[0], split_words(row[1])) for row in rows if row[0] is not None
    ):
        for start in range(len(words) - length + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + length]), doc_id)
                < doc_id
            ):
                positions[doc_id].update(range(start, start + length))
    return positions


def find_near_duplicate_positions(texts, length=50) -> dict[int, set[int]]:
    """Return each text's word positions in `length`-word spans that have a near-duplicate in an earlier text.

    Near-duplicate spans share their first and last five words and have a Jaccard similarity of at least 0.8.
    """
    seen = defaultdict(set)
    positions = defaultdict(set)
    for doc_id, words in enumerate(texts):
        spans = [
            words[start : start + length] for start in range(len(words) - length + 1)
        ]
        spans = [
            ((*span[:5], *span[-5:]), frozenset(make_shingles(span))) for span in spans
        ]
        for start, (boundary_key, shingles) in enumerate(spans):
            if any(
                len(shingles & other) >= 0.8 * len(shingles | other)
                for other in seen[boundary_key]
            ):
                positions[doc_id].update(range(start, start + length))
        for boundary_key, shingles in spans:
            seen[boundary_key].add(shingles)
    return positions


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(-5, 5), max_size=25), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_each_long_subsequence_is_in_one_window_centred_on_its_min_hash(texts, width):
    hashes = np.array(sum(texts, []), np.int64) << 32
    windows = list(
        zip(*compact_windows(hashes, np.array(list(map(len, texts))), width))
    )
    for text_index, values in enumerate(texts):
        for start in range(len(values)):
            for end in range(start + width, len(values) + 1):
                (centre,) = (
                    c
                    for text, a, c, b in windows
                    if text == text_index and a <= start <= c < end <= b
                )
                assert values[centre] == min(values[start:end])


def test_removes_only_injected_duplicate_passages(spark):
    at_threshold = random_words("fifty", 50)
    short = random_words("short", 49)
    long = random_words("near", 300)

    def pad_text(seed, *passage):
        return " ".join(
            [
                *random_words((seed, "before"), 30),
                *passage,
                *random_words((seed, "after"), 30),
            ]
        )

    rows = [
        (1, pad_text(1, *at_threshold, "|", *short), "a"),
        (2, pad_text(2, *long), "a"),
        (3, pad_text(3, *short), "a"),
    ]
    duplicates = [
        (doc_id, pad_text(doc_id, *at_threshold), "a") for doc_id in range(10, 110)
    ]
    duplicates += [
        (4, pad_text(4, *replace_words(long, 70, 140), "added"), "a"),
        (5, pad_text(5, *long[:150], "new", *long[150:]), "a"),
    ]
    duplicates.append(
        (6, "  " + "\n".join(at_threshold).title().replace("É", "é"), "a")
    )
    docs = documents(spark, rows + duplicates + edge_case_documents())
    expected = [(doc_id, text, 0) for doc_id, text, _ in rows + edge_case_documents()]
    expected += [(doc_id, pad_text(doc_id), 50) for doc_id in range(10, 110)]
    expected += [(4, pad_text(4, "added"), 300), (5, pad_text(5), 301), (6, "  ", 50)]
    cleaned = remove_passages(docs, find_repeated_passages(docs))
    assert_rows(cleaned.select("doc_id", "text", "n_words_removed"), expected)


def test_finds_all_exact_duplicates_and_reports_correct_similarity(spark):
    rng = random.Random(4)
    base = random_words("base", 200)
    phrases = [random_words(seed, 12) for seed in range(9)]
    texts = [
        *(random_words(("pad", i), 45) + phrase for i, phrase in enumerate(phrases)),
        sum(phrases, []),
    ]
    texts += [
        sum(phrases[2:], []),
        ["same"] * 60,
        ["same"] * 90,
        phrases[0] * 6,
        phrases[0] * 9,
    ]
    texts += [
        replace_words(base, *rng.sample(range(0, 200, 9), rng.randint(0, 9)))
        for _ in range(80)
    ]
    rows = [(doc_id, " ".join(words), "a") for doc_id, words in enumerate(texts)]
    covered = defaultdict(set)
    for match in find_repeated_passages(documents(spark, rows)).collect():
        target = make_shingles(texts[match.doc_id][match.start : match.end])
        source = make_shingles(
            texts[match.source_id][match.source_start : match.source_end]
        )
        assert (
            match.similarity
            == pytest.approx(len(target & source) / len(target | source))
            and match.similarity >= 0.8
        )
        assert match.source_id < match.doc_id and match.end - match.start >= 50
        covered[match.doc_id].update(range(match.start, match.end))
    duplicates = find_exact_duplicate_positions(rows)
    assert {10, 12, 14} < duplicates.keys() and all(
        positions <= covered[doc_id] for doc_id, positions in duplicates.items()
    )


@pytest.mark.parametrize("fragments", [0, 40])
def test_finds_near_duplicates_despite_earlier_less_similar_variants(spark, fragments):
    texts, duplicate_ids = [], []
    for cluster in range(12):
        base = random_words(("family", cluster), 90)
        for i in range(fragments):
            texts += [
                base[start : start + 40] + random_words((cluster, i, start), 15)
                for start in (0, 17, 34, 50)
            ]
        texts += [replace_words(base, *range(offset, 90, 15)) for offset in (2, 7, 12)]
        texts += [base, replace_words(base, 45)]
        duplicate_ids.append(len(texts) - 1)
    rows = [(doc_id, " ".join(words), "a") for doc_id, words in enumerate(texts)]
    covered = defaultdict(set)
    for match in find_repeated_passages(documents(spark, rows)).collect():
        target = make_shingles(texts[match.doc_id][match.start : match.end])
        source = make_shingles(
            texts[match.source_id][match.source_start : match.source_end]
        )
        assert (
            match.similarity
            == pytest.approx(len(target & source) / len(target | source))
            and match.similarity >= 0.8
        )
        assert match.source_id < match.doc_id and match.end - match.start >= 50
        covered[match.doc_id].update(range(match.start, match.end))
    duplicates = find_near_duplicate_positions(texts)
    assert list(duplicates) == duplicate_ids
    assert [
        doc_id
        for doc_id, positions in duplicates.items()
        if not positions <= covered[doc_id]
    ] == []


def test_match_count_scales_linearly_with_cluster_size(spark):
    base = random_words("crowd", 160)
    texts = [replace_words(base, *range(offset, 160, 15)) for offset in (2, 7, 12)] + [
        base
    ]
    for variant in range(100):
        words = [
            f"own{variant}" if pos in (45, 90) else word
            for pos, word in enumerate(base)
        ]
        texts.append(words[variant % 10 : 130 + variant // 10])
    matches = find_repeated_passages(
        documents(spark, [(n, " ".join(words), "a") for n, words in enumerate(texts)])
    )
    covered = defaultdict(set)
    rows = matches.collect()
    for row in rows:
        covered[row.doc_id].update(range(row.start, row.end))
    assert [
        doc_id
        for doc_id in range(4, len(texts))
        if len(covered[doc_id]) != len(texts[doc_id])
    ] == []
    assert len(rows) <= 5 * len(texts)


def settled(target, sources, left, cluster_size, matching) -> list[tuple]:
    """Match target shingles against a block of source shingle arrays.

    Return (source_id, start, end) for matches that cover any of the unmatched word positions in `left`.
    """
    probes = np.unique(
        target[
            passages._select_probe_shingles(
                target,
                sum(np.isin(target, source) for source in sources),
                left,
                matching,
            )
        ]
    )
    excerpts = [
        {"doc_id": n, "version": 0, "start": 0, "shingles": source.tobytes()}
        for n, source in enumerate(sources)
    ]
    query = excerpts[0] | {
        "doc_id": len(sources),
        "shingles": target.tobytes(),
        "left": left,
        "probes": probes,
    }
    matches = passages._match_excerpt_block(
        *map(pa.Table.from_pylist, ([query | {"crowd": cluster_size}], excerpts)),
        matching,
    )
    return [(row["source_id"], row["start"], row["end"]) for row in matches.to_pylist()]


@pytest.mark.parametrize("vocabulary", [6, 30, 10**6])
def test_candidate_pruning_preserves_all_pairs_coverage(vocabulary):
    rng = np.random.default_rng(vocabulary)
    config = MatchConfig(min_words=12, n=3)
    hits = 0
    for _ in range(25):
        base, variants = (
            rng.integers(0, vocabulary, 50).repeat(
                rng.integers(1, rng.choice([2, 2, 4]), 50)
            ),
            [],
        )
        deletions = rng.choice([0, 2])
        mutation_rate = rng.choice([0.05, 0.15, 0.3])
        for _ in range(80):
            variant = np.where(
                rng.random(len(base)) < mutation_rate,
                rng.integers(0, 200, len(base)),
                base,
            )
            variants.append(
                np.delete(variant, rng.integers(0, len(variant), deletions))[
                    rng.integers(15) :
                ]
            )
        target = variants.pop()
        segments_by_source = (
            passages._find_similar_segments(target, variant, config)
            for variant in variants
        )
        all_matches = [
            (source_id, start, end + 2)
            for source_id, segments in enumerate(segments_by_source)
            for start, end, *_ in segments
        ]
        for unmatched in (
            np.unique(rng.integers(0, len(target) + 2, count)) for count in (1, 3, 40)
        ):
            expected = [
                match
                for match in all_matches
                if any(match[1] <= pos < match[2] for pos in unmatched)
            ]
            assert settled(target, variants, unmatched, 2, config) == expected
            pruned = settled(target, variants, unmatched, len(variants), config)
            assert set(pruned) <= set(expected)
            assert all(
                any(a <= pos < b for _, a, b in pruned)
                for pos in unmatched
                if any(a <= pos < b for _, a, b in expected)
            )
            hits += bool(expected)
    assert hits > 25


def test_dissimilar_variant_is_not_compared_with_entire_cluster(monkeypatch):
    base = np.arange(150)
    positions = np.arange(150)
    screened = []
    original_filter = passages._promising
    sources = [
        np.where(positions // 5 == i % 30, base + 1_000 * (i + 1), base)
        for i in range(500)
    ]
    target = np.where(positions % 30 >= 25, -base, base)
    monkeypatch.setattr(
        passages,
        "_promising",
        lambda rows, *args: screened.extend(rows) or original_filter(rows, *args),
    )
    assert (
        settled(
            target, sources, np.arange(154), len(sources), MatchConfig(min_words=70)
        )
        == []
    )
    assert 0 < len(screened) < 20


def test_query_removes_duplicate_passages_and_preserves_all_rows(
    spark, corpus, corpus_dir
):
    cleaned = documents_without_repeats(spark, corpus_dir).collect()
    duplicates = find_exact_duplicate_positions(corpus)
    assert len(cleaned) == len(corpus) and duplicates
    for row in cleaned:
        assert (
            len(duplicates[row.doc_id])
            <= row.n_words_removed
            == row.n_words - len(split_words(row.text))
        )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert_rows(remove_passages(docs, find_repeated_passages(docs)), [])
