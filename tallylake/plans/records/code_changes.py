"""Incremental loading of code changes: earlier loads are appended, and the latest is upserted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake import schemas
from tallylake.jobs import job
from tallylake.operators.audits import require_equal
from tallylake.operators.joins import lookup_join
from tallylake.operators.merge import classify_upsert, replace_keys
from tallylake.sources.folders import checkpoint, work_folder
from tallylake.sources.inputs import read_input
from tallylake.sources.parquet import PartitionField
from tallylake.tables.changes import rewrite_affected_partitions
from tallylake.tables.versioned import VersionedTable


def upsert_changed(table: VersionedTable, source: DataFrame) -> DataFrame:
    """Upsert rows on the table's `identifier` columns, skipping unchanged rows, and return each key's `outcome`.

    Exact duplicates in `source` are dropped. The upsert is a single commit that rewrites only the affected partitions.
    """
    keys = table.head.properties["identifier"]
    target = table.read()
    classified = checkpoint(classify_upsert(target, source.distinct(), keys))
    changed = classified.filter("outcome != 'unchanged'").drop("outcome")
    if changed.isEmpty():
        table.commit("upsert")
    else:
        rewrite_affected_partitions(
            table,
            changed,
            "upsert",
            lambda existing: replace_keys(existing, changed, keys),
        )
    return classified.select(*keys, "outcome")


@job
def commits_append_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append each earlier load of code changes, upsert the latest, and return the table with each row's outcome."""
    commits = read_input(spark, data_dir, "code_commits")
    row_counts = dict(commits.groupBy("load_no").count().collect())
    latest_load = max(row_counts, default=0)
    root = f"{work_folder(spark, output)}/code_changes"
    layout = [PartitionField.by_key(commits, "id")]
    table = VersionedTable.create_new(
        spark, root, schemas.CODE_CHANGE, layout, identifier=["id"]
    )

    earlier_loads = table.write_parts(
        commits.filter(F.col("load_no") < latest_load), "load_no", gather=False
    )
    for load_no in sorted(earlier_loads, key=int):
        table.add(earlier_loads[load_no], load_no=int(load_no))
    require_equal(
        "rows after the appends",
        table.read().count(),
        sum(row_counts.values()) - row_counts.get(latest_load, 0),
    )

    outcomes = upsert_changed(
        table, commits.filter(F.col("load_no") == latest_load).drop("load_no")
    )
    return lookup_join(table.read(), outcomes, ["id"]).fillna({"outcome": "kept"})
