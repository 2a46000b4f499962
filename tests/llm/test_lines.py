from __future__ import annotations

from tallylake.llm.lines import drop_boilerplate_lines, extract_host
from tallylake.llm.queries import documents_without_boilerplate
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    assert_matches_statement,
    documents,
)
from tests.support import assert_rows


def test_boilerplate_lines_are_detected_per_host(spark):
    rows = [
        (1, "Menu\nfirst\n\n Menu \r\nhalf", "https://user@A.example:8080/1"),
        (2, "second\nMenu\n\nhalf", "http://a.example/2"),
        (3, "Menu", "//a.example"),
        (4, "echo\necho\necho\n", "https://a.example?page=4"),
        (5, None, "https://a.example/5"),
        (6, "Menu\nelsewhere", "https://b.example/"),
        *[(7, "a much copied article", "https://b.example/copy")] * 5,
        (8, "stray\nx", None),
        (None, "stray\ny", "no address"),
    ]
    docs = documents(spark, rows, "doc_id long, text string, url string")
    cleaned = drop_boilerplate_lines(
        docs, extract_host("url"), max_ratio=0.5, min_pages=2
    )
    assert cleaned.columns == [*docs.columns, "n_lines", "n_lines_dropped"]
    expected = [
        (1, "first\n\nhalf", 5, 2),
        (2, "second\n\nhalf", 4, 1),
        (3, "", 1, 1),
        (4, "echo\necho\necho\n", 4, 0),
    ]
    expected += [
        (5, None, 0, 0),
        (6, "Menu\nelsewhere", 2, 0),
        (8, "x", 2, 1),
        (None, "y", 2, 1),
    ]
    expected += [(7, "a much copied article", 1, 0)] * 5
    assert_rows(
        cleaned.drop("url"),
        [
            (*row[:2], *["extra"] * len(CONFLICTING_COLUMN_NAMES), *row[2:])
            for row in expected
        ],
    )


def test_query_matches_reference_sql(spark, corpus_dir, data_root):
    assert_matches_statement(documents_without_boilerplate, spark, corpus_dir)
    assert_matches_statement(
        documents_without_boilerplate, spark, str(data_root / "sf0.01")
    )


def test_pages_with_many_lines(spark):
    boilerplate = "\n".join(map(str, range(30_000)))
    docs = documents(
        spark, [(doc_id, f"{boilerplate}\nown {doc_id}", "a") for doc_id in range(3)]
    )
    assert_rows(
        drop_boilerplate_lines(docs).select("text"),
        [(f"own {doc_id}",) for doc_id in range(3)],
    )


def test_empty_input(spark):
    assert_rows(drop_boilerplate_lines(documents(spark, [])), [])
