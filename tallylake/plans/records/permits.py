"""Film permits: JSON ingestion and write-audit-publish (WAP) using table branches.

Permits have no unique key, so changes are staged as a full unpublished table version rather than a keyed changeset.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.jobs import job
from tallylake.operators.audits import audit_column_values
from tallylake.operators.merge import union_all
from tallylake.operators.schema import conform_to_schema
from tallylake.sources.catalog import NamedTable, create_namespace
from tallylake.sources.folders import checkpoint, scratch_folder, work_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.json_files import read_documents, write_documents
from tallylake.tables.changes import delete_rows
from tallylake.tables.versioned import VersionedTable

# The borough whose permits are deleted, and the boroughs expected to remain afterwards.
WITHDRAWN_BOROUGH = "Manhattan"
REMAINING_BOROUGHS = ("Queens", "Brooklyn", "Bronx", "Staten Island")


class AuditResult(NamedTuple):
    """The pass/fail status of a branch audit, with the findings from `audit_column_values`."""

    passed: bool
    findings: DataFrame


def publish_if_boroughs_match(
    table: VersionedTable, branch: str, expected: Sequence[str]
) -> AuditResult:
    """Publish a branch only if its boroughs exactly match `expected`. Findings are checkpointed to outlive it."""
    findings = checkpoint(
        audit_column_values(table.open_branch(branch).read(), "borough", expected)
    )
    passed = findings.filter("finding != 'ok'").isEmpty()
    if passed:
        table.publish(branch)
    return AuditResult(passed, findings)


def count_boroughs(**tables: DataFrame) -> DataFrame:
    """Count the permits per borough, with one count column for each named DataFrame."""
    tagged = union_all(
        df.select("borough", F.lit(name).alias("origin")) for name, df in tables.items()
    )
    return tagged.groupBy("borough").agg(
        *(F.count_if(F.col("origin") == name).alias(name) for name in tables)
    )


def insert_with_audit(
    table: VersionedTable,
    permits: DataFrame,
    expected: Sequence[str] = REMAINING_BOROUGHS,
) -> DataFrame:
    """Insert permits by position on a temporary branch, publish it if the audit passes, and drop the branch.

    Returns each borough's audit finding with its staged and published row counts.
    """
    branch_name = uuid.uuid4().hex
    table.create_branch(branch_name).append(permits.toDF(*table.head.schema.names))
    findings = publish_if_boroughs_match(table, branch_name, expected).findings
    table.drop_branch(branch_name)

    published_counts = count_boroughs(published=table.read())
    return findings.join(
        published_counts, F.expr("value <=> borough"), "left"
    ).selectExpr(
        "value AS borough",
        "finding",
        "row_count AS staged_permits",
        "coalesce(published, 0) AS published_permits",
    )


def round_trip_json(permits: DataFrame) -> DataFrame:
    """Export permits as multiline JSON and read them back. Fields missing from every permit are filled with nulls."""
    path = f"{scratch_folder(permits.sparkSession)}/export"
    write_documents(permits, path)
    return conform_to_schema(read_documents(permits.sparkSession, path), schemas.PERMIT)


def _create_permits_table(
    spark: SparkSession, data_dir: str, output: str | None
) -> VersionedTable:
    permits = read_input(spark, data_dir, "film_permits")
    return VersionedTable.create_as(permits, f"{work_folder(spark, output)}/permits")


@job
def permits_json_load(
    spark: SparkSession,
    data_dir: str,
    *,
    namespace: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the permits from multiline JSON into a table, and count them per borough."""
    namespace = create_namespace(spark, work_folder(spark, output), namespace)
    permits = round_trip_json(read_input(spark, data_dir, "film_permits"))
    by_borough = (
        NamedTable.create_as(permits, f"{namespace}.permits").read().groupBy("borough")
    )
    return by_borough.agg(
        F.count("*").alias("permit_cnt"),
        F.count_distinct("permit_id").alias("distinct_permits"),
        F.coalesce(F.sum(F.length("streets")), F.lit(0)).alias("street_chars"),
    )


@job
def permits_write_audit_publish(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stage the deletion of one borough's permits, and publish it only if exactly the other four boroughs remain."""
    table = _create_permits_table(spark, data_dir, output)
    branch_name = "withdraw_borough"
    staged = delete_rows(
        table.create_branch(branch_name), F.col("borough") == WITHDRAWN_BOROUGH
    )

    main_before_publish = table.refresh().read()
    audit_result = publish_if_boroughs_match(table, branch_name, REMAINING_BOROUGHS)
    counts = count_boroughs(
        permits_while_staged=main_before_publish,
        staged_permits=staged.read(),
        published_permits=table.read(),
    )
    return counts.withColumn("audit_passed", F.lit(audit_result.passed))


@job
def permits_abandon_branch(
    spark: SparkSession, data_dir: str, *, pattern: str = "%", output: str | None = None
) -> DataFrame:
    """Delete boroughs matching `pattern` on a branch, drop it without publishing, and compare its counts with main."""
    table = _create_permits_table(spark, data_dir, output)
    branch_name = "trial_delete"
    delete_rows(table.create_branch(branch_name), F.col("borough").like(pattern))

    branch_counts = checkpoint(
        count_boroughs(permits=table.open_branch(branch_name).read()).toDF(
            "surviving", "permits"
        )
    )
    table.drop_branch(branch_name)
    main_counts = count_boroughs(main_permits=table.refresh().read())
    return main_counts.join(
        branch_counts, F.expr("borough <=> surviving"), "left"
    ).selectExpr("borough", "coalesce(permits, 0) AS branch_permits", "main_permits")
