"""Tests for table publishing, versioning, branching and maintenance."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F
from tallylake.operators.audits import fingerprint
from tallylake.operators.dedupe import latest_per_key
from tallylake.operators.schema import rename_columns
from tallylake.tables.history import TrackedTable
from tests.support import assert_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_tracked_table_update_rewrites_only_affected_partition(spark, root):
    df = spark.range(100).selectExpr("id", "0 AS value")
    table = TrackedTable.create(spark, root, df.schema.toNullable(), ["id"])
    table.apply(df.withColumn("op", F.lit("insert")))
    files_before = set(table.state.read().inputFiles())
    table.apply(spark.range(7, 8).selectExpr("id", "1 AS value", "'update' AS op"))
    assert (
        len(files_before) == 8
        and len(files_before - set(table.state.read().inputFiles())) == 1
    )
    assert_rows(table.state.read().groupBy("value").count(), [(0, 99), (1, 1)])
