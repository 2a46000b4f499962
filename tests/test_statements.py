"""Test that every job with deterministic output matches its reference SQL statement."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallylake.jobs import all_jobs
from tallylake.plans.trips import files, loading
from tallylake.session import run_concurrently
from tallylake.statements import statement, get_statement
from tests.support import assert_matches_sql, read_documented_columns, get_physical_plan

JOBS_WITH_SQL = {name: job for name, job in all_jobs().items() if get_statement(job)}
# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned ordered windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\([^,]* NULLS "
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dirs, write_plans, name):
    def check_job(data_dir: str) -> None:
        result_df = JOBS_WITH_SQL[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, get_statement(JOBS_WITH_SQL[name]))
        assert result_df.columns == read_documented_columns()[name]
        assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))

    run_concurrently(
        spark, *(partial(check_job, data_dir) for data_dir in data_dirs.values())
    )
    assert not any(map(UNSCALABLE_OPERATOR_PATTERN.search, write_plans))


@pytest.mark.parametrize(
    ("job", "contents"),
    [
        (loading.taxi_daily_partition_load, "trips_per_pickup_day"),
        (loading.taxi_repartition_hourly, "trips_per_pickup_hour"),
    ],
)
def test_partition_summary_matches_sql_excluding_file_counts(
    spark, data_dir, job, contents
):
    summary_df = job(spark, data_dir)
    assert_matches_sql(summary_df.drop("file_count"), data_dir, statement(contents))
    assert summary_df.filter(
        ~F.col("file_count").between(1, F.col("row_count"))
    ).isEmpty()


def test_compaction_summary_matches_sql_excluding_file_counts(spark, data_dir):
    summary_df = files.taxi_compaction(spark, data_dir, load_file_bytes=2_000)
    assert_matches_sql(
        summary_df.drop("files_before", "files_after"),
        data_dir,
        statement("trips_per_source_month"),
    )
    assert summary_df.filter("files_after != 1 OR files_before < 4").isEmpty()
