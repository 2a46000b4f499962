"""Test helpers for building small tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.schemas import INPUT_TABLES


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def january(day: int) -> date:
    return date(2026, 1, day)


def make_delivery(
    day: int,
    event_id: str,
    transaction_id: str | None,
    status: str,
    happened: str,
    **overrides,
) -> dict:
    """Build a test delivery for a day in January 2026. `happened` is the event time in that month, e.g. '01T10:00'."""
    return {
        "dt": january(day),
        "event_id": event_id,
        "transaction_id": transaction_id,
        "event_type": status,
        "status": status,
        "event_timestamp": parse_utc(f"2026-01-{happened}"),
        **overrides,
    }


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing columns with nulls."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_feed(feed_dir: Path, deliveries: Iterable[Mapping]) -> str:
    """Append each delivery to the JSON Lines file in its date partition."""
    for row in deliveries:
        fields = {name: value for name, value in row.items() if name != "dt"}
        (partition_dir := feed_dir / f"dt={row['dt']}").mkdir(
            parents=True, exist_ok=True
        )
        with (partition_dir / "events.jsonl").open("a", encoding="utf-8") as file:
            print(json.dumps(fields, default=datetime.isoformat), file=file)
    return str(feed_dir)


def list_data_files(root: str | Path) -> set[Path]:
    return {path for path in Path(root).rglob("*.parquet") if path.is_file()}


def read_documented_columns() -> dict[str, list[str]]:
    """Return each job's output columns as documented in JOBS.md."""
    markdown = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    entries = re.findall(
        r"^- `(\w+)`: .*\n  - Reads: .*\n  - Returns: (.*)$", markdown, re.MULTILINE
    )
    return {job_name: columns.split(", ") for job_name, columns in entries}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each node."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the scan nodes in a plan whose output is shuffled before it reaches any join."""
    shuffled_scans, node_stack = [], []
    for line in plan.partition("\n\n")[0].splitlines()[1:]:
        node = line.lstrip(" :+-*")
        depth = len(line) - len(line.lstrip(" :+-"))
        node_stack = [(level, name) for level, name in node_stack if level < depth] + [
            (depth, node)
        ]
        exchange_or_join = next(
            (
                name
                for _, name in reversed(node_stack)
                if re.match(r"Exchange|\w+Join", name)
            ),
            "",
        )
        if node.startswith("Scan") and exchange_or_join.startswith("Exchange"):
            shuffled_scans.append(node)
    return shuffled_scans


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Missing columns are null, and omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: Sequence) -> list:
    return [
        (
            value is not None,
            f"{value + 0.0:.7e}" if isinstance(value, float) else str(value),
        )
        for value in row
    ]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with UTC timestamps, optionally selecting only the given columns."""
    return _to_sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-11, abs_tol=1e-11)
    return found == expected


def _assert_same_rows(
    found: list[tuple], expected: list[tuple], prefix: str = ""
) -> None:
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{prefix}found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"{prefix}found {len(found)} rows, expected {len(expected)}"


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    _assert_same_rows(
        collect_sorted_rows(df), sorted(map(tuple, expected), key=_sort_key)
    )


def _columns(table: pa.Table) -> list[tuple]:
    """Return column names and types, ignoring list element nullability because only Spark reports it."""
    return [
        (f.name, pa.list_(f.type.value_type) if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_matches_sql(df: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that the DataFrame's columns, types and rows match a DuckDB query over the tables in `data_dir`."""
    found = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _columns(found) == _columns(expected)
    _assert_same_rows(
        _to_sorted_tuples(found), _to_sorted_tuples(expected), f"{data_dir}: "
    )
