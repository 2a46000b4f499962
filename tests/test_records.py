"""Tests for schema-validated writes of synthetic log records, permits and trips."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake import schemas
from tallylake.errors import SchemaError
from tallylake.plans.recipes.reading import enforce_schema, scratch_table_name
from tallylake.plans.records import logs
from tests.support import assert_rows, list_data_files, make_dataframe, parse_utc

NOON = parse_utc("2026-01-29T12:00")
RECORD = {
    "level": "error",
    "event_time": NOON,
    "message": "failed",
    "call_stack": ["f", "g"],
}
SCHEMA_MISMATCH_RECORDS = {
    "unknown": {**RECORD, "user_id": "u"},
    "misnamed": {name.removeprefix("call_"): value for name, value in RECORD.items()},
    "mistyped": {**RECORD, "event_time": "noon"},
}


def write_files(directory, *records) -> str:
    directory.mkdir(parents=True)
    for index, record in enumerate(records):
        pq.write_table(pa.Table.from_pylist([record]), directory / f"{index}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "job", [logs.logs_schema_violations, logs.logs_partitioned_load, enforce_schema]
)
@pytest.mark.parametrize("others", [[], [RECORD]], ids=["alone", "beside a good file"])
@pytest.mark.parametrize("fault", SCHEMA_MISMATCH_RECORDS)
def test_rejects_files_with_incompatible_schema(
    spark, tmp_path, root, job, others, fault
):
    write_files(
        tmp_path / "data" / "app_logs.parquet", *others, SCHEMA_MISMATCH_RECORDS[fault]
    )
    with pytest.raises(SchemaError):
        job(spark, str(tmp_path / "data"), output=root)
    assert not list_data_files(root)


def test_batches_are_appended_or_rejected_independently(spark, tmp_path, root):
    batches = {"good": RECORD, "bare": {"b": 1, "a": 1, "level": 1}}
    paths = {
        name: write_files(tmp_path / name, record, record)
        for name, record in batches.items()
    }
    table = logs.get_or_create_log_table(spark, root)
    expected = [
        ("good", "", "", "", True, 2, 4),
        ("bare", "a,b", "event_time,message", "level", False, 0, 0),
    ]
    assert_rows(logs.append_compatible_batches(table, paths), expected)
    assert_rows(table.read(), [RECORD.values()] * 2)


def test_inserting_literal_rows_preserves_arrays(spark):
    table_name = scratch_table_name(spark, "logs")
    source_df = make_dataframe(spark, [RECORD, {}], schemas.LOG_RECORD.toNullable())
    literal_rows = [
        ("info", NOON, "it's", stack) for stack in (None, [], ["b", "a", "b"])
    ]
    assert_rows(
        logs.load_and_insert(source_df, literal_rows, table_name),
        [RECORD.values(), *literal_rows],
    )
    spark.sql(
        f"INSERT INTO {table_name} VALUES ('warning', TIMESTAMP '2026-01-29 12:00:00Z', 'by SQL', array('x', 'y'))"
    )
    assert_rows(
        spark.table(table_name).filter("level = 'warning'"),
        [("warning", NOON, "by SQL", ["x", "y"])],
    )
