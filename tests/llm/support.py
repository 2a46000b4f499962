"""Synthetic test documents, including edge cases, and pure-Python reference implementations of basic text operations."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.session import create_small_dataframe
from tallylake.statements import get_statement
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key count size page lines dropped score rate copy identity version length offset node host a.b".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_shingles(words: Sequence[str], n: int = 5) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n, 0) + 1)
    } - {()}


def random_words(seed: object, num_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(5, 12)))
        for _ in range(num_words)
    ]


def replace_words(words: Sequence[str], *positions: int) -> list[str]:
    return [
        f"edit{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def edge_case_documents() -> list[tuple]:
    """Return documents with nulls, empty and very long texts, unusual whitespace, duplicate rows and duplicate ids."""
    duplicate_text = " ".join(random_words("story", 70))
    return [
        (900, None, "a"),
        (901, "", "a"),
        (902, " \t\r\n\x0b\x0c", None),
        (903, "One", "a"),
        (904, "one", None),
        (905, "ÉCOLE x y \x00 \x1c 😀\n\nend ", "b"),
        (906, " ".join(random_words("long", 12_000)), "b"),
        (907, "x" * 3_000 + "a", "b"),
        (908, "x" * 3_000 + "b", "b"),
        (909, "again " * 400, "b"),
        (910, duplicate_text, "a"),
        (910, duplicate_text, "a"),
        (910, "another text under the same id", "a"),
        (None, duplicate_text.replace(" ", "\n", 3), "a"),
        (None, None, None),
        (-(2**63), "the smallest id of all", ""),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        .repartition(3)
    )


def write_documents(
    folder: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write (doc_id, text, source) rows and (doc_id, quality) labels as Parquet, and return the folder path."""
    long_type, string_type = pa.int64(), pa.string()
    document_rows = [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in rows
    ]
    tables = {
        "documents": (
            document_rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
        ),
        "labels": (labels, {"doc_id": long_type, "quality": pa.int32()}),
    }
    for name, (table_rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_statement(query, spark: SparkSession, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(get_statement(query)).to_arrow_table()
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_rows(actual_df, zip(*expected.to_pydict().values()))


def read_sample_rows(
    data_root: Path, table_name: str, *column_names: str, scale: str = "sf0.001"
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                data_root / scale / f"{table_name}.parquet", columns=list(column_names)
            )
            .to_pydict()
            .values()
        )
    )
