"""Data quality checks. Each runs as a distributed aggregation, and only its result is collected to the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.errors import AuditError
from tallylake.functions import quoted


def require_equal(check_name: str, actual: object, expected: object) -> None:
    """Raise `AuditError` if `actual` does not equal `expected`."""
    if actual != expected:
        raise AuditError(f"{check_name}: found {actual}, expected {expected}")


def audit_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting all rows, rows with a null in the key, and distinct and duplicate non-null keys."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    key_counts = key_counts.select(
        reduce(and_, map(F.isnotnull, keys)).alias("_keyed"), "_rows"
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows) FILTER (WHERE NOT _keyed), 0) AS null_key_rows",
        "count_if(_keyed) AS distinct_keys",
        "count_if(_keyed AND _rows > 1) AS repeated_keys",
        "coalesce(sum(_rows - 1) FILTER (WHERE _keyed), 0) AS surplus_rows",
    ).selectExpr("*", "null_key_rows = 0 AND surplus_rows = 0 AS passed")


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `AuditError` if any key is null or duplicated."""
    audit = audit_keys(df, keys).first()
    if not audit.passed:
        raise AuditError(
            f"key {list(keys)}: {audit.repeated_keys} repeated, null in {audit.null_key_rows} rows"
        )


def audit_value_set(
    counts: DataFrame, group_cols: Sequence[str], expected: Column
) -> DataFrame:
    """Compare each group's values with its expected set, reporting both unexpected and missing values.

    `counts` has the `group_cols` columns, `value` and `row_count`; `expected` is an array that may depend on the group.
    The result adds `finding`: 'ok', 'unexpected' (including null), or 'missing' with a row count of 0.
    """
    groups = (
        counts.select(*group_cols).distinct()
        if group_cols
        else counts.sparkSession.range(1, numPartitions=1)
    )
    expected_values = groups.select(
        *group_cols, F.explode(expected).alias("value"), F.lit(True).alias("_expected")
    )
    grouped = counts.unionByName(expected_values, allowMissingColumns=True).groupBy(
        *group_cols, "value"
    )
    finding = (
        F.when(F.count("_expected") == 0, "unexpected")
        .when(F.count("row_count") == 0, "missing")
        .otherwise("ok")
    )
    return grouped.agg(
        finding.alias("finding"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
    )


def audit_column_values(
    df: DataFrame, column: str, expected: Sequence[str]
) -> DataFrame:
    """Run `audit_value_set` on one column across the whole table."""
    counts = df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("row_count")
    )
    return audit_value_set(counts, [], F.lit(list(expected)))


def count_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the rows violating each named rule in a single pass. The 'any' rule counts rows violating at least one."""
    violation_conditions = {
        **violation_conditions,
        "any": reduce(or_, violation_conditions.values()),
    }
    rule_counts = [
        F.struct(F.lit(rule).alias("rule"), F.count_if(condition).alias("violations"))
        for rule, condition in violation_conditions.items()
    ]
    totals = df.agg(
        F.array(*rule_counts).alias("rules"), F.count("*").alias("checked_rows")
    )
    return totals.select(F.inline("rules"), "checked_rows").withColumn(
        "passed", F.col("violations") == 0
    )


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of 64-bit row hashes, for comparing two tables without shuffling their rows.

    Spark's hash skips nulls, so each column is hashed together with its null flag.
    """
    hash_args = ", ".join(
        f"{quoted(name)}, {quoted(name)} IS NULL" for name in sorted(df.columns)
    )
    count, digest = df.selectExpr(
        "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(38, 0)))"
    ).first()
    return count, int(digest or 0)
