from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tallylake.errors import AuditError
from tallylake.operators import audits, merge
from tallylake.session import create_small_dataframe
from tests.support import assert_rows


@pytest.fixture
def keyed(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, value double")


def test_insert_only_skips_existing_keys_but_keeps_duplicates_and_nulls(keyed):
    target_df = keyed(("a", 1.0), (None, 2.0))
    source_df = keyed(("a", 9.0), ("b", 3.0), ("b", 3.0), (None, 2.0))
    expected = [("a", 1.0), ("b", 3.0), ("b", 3.0), (None, 2.0), (None, 2.0)]
    assert_rows(merge.merge_insert_only(target_df, source_df, ["key"]), expected)


def test_upsert_replaces_whole_rows_even_with_nulls(keyed):
    merged_df = merge.merge_upsert(
        keyed(("a", 1.0), ("b", 2.0)), keyed(("b", None), ("c", None)), ["key"]
    )
    assert_rows(
        merged_df, [("a", 1.0, "kept"), ("b", None, "updated"), ("c", None, "inserted")]
    )


def test_upsert_updates_only_when_guard_is_true(keyed):
    target_df = keyed(("a", 5.0), ("b", 5.0), ("c", 5.0))
    source_df = keyed(("a", 6.0), ("b", 4.0), ("c", None))
    merged_df = merge.merge_upsert(
        target_df,
        source_df,
        ["key"],
        guard=lambda old, new: new["value"] > old["value"],
    )
    assert_rows(
        merged_df, [("a", 6.0, "updated"), ("b", 5.0, "stale"), ("c", 5.0, "stale")]
    )


def test_upsert_rejects_duplicate_source_keys(keyed):
    with pytest.raises(AuditError, match="1 repeated"):
        merge.merge_upsert(keyed(("a", 1.0)), keyed(("a", 2.0), ("a", 3.0)), ["key"])


def test_key_is_unchanged_only_if_all_target_rows_match_source(keyed):
    target_df = keyed(
        ("same", math.nan),
        ("same", math.nan),
        ("null", None),
        ("mixed", 1.0),
        ("mixed", None),
    )
    source_df = keyed(("same", math.nan), ("null", None), ("mixed", 1.0), ("new", None))
    assert_rows(
        merge.classify_upsert(target_df, source_df, ["key"]).drop("value"),
        [
            ("same", "unchanged"),
            ("null", "unchanged"),
            ("mixed", "updated"),
            ("new", "inserted"),
        ],
    )


def test_update_assignments_use_original_values_and_preserve_types(spark):
    df = create_small_dataframe(spark, [(1, 2), (None, 3), (5, 4)], "a int, b long")
    swapped_df = merge.update_where(
        df, F.col("a") < F.col("b"), {"a": F.col("b"), "b": F.col("a")}
    )
    assert swapped_df.dtypes == df.dtypes
    assert_rows(swapped_df, [(2, 1), (None, 3), (5, 4)])


def test_delete_keeps_rows_whose_predicate_is_null(keyed):
    df = keyed(("a", 1.0), ("b", 9.0), ("c", None), ("d", math.nan))
    assert_rows(merge.delete_where(df, F.col("value") > 4), [("a", 1.0), ("c", None)])


def test_key_audit_accounts_for_every_row(keyed):
    df = keyed(("a", 1.0), ("a", 1.0), ("a", 2.0), ("A", 1.0), (None, 1.0), (None, 1.0))
    assert_rows(audits.audit_keys(df, ["key"]), [(6, 2, 2, 1, 2, False)])


def test_value_audit_detects_mismatch_despite_equal_cardinality(keyed):
    findings_df = audits.audit_column_values(
        keyed(("a", 1.0), ("a", 1.0), (None, 1.0)), "key", ["a", "b"]
    )
    assert_rows(
        findings_df, [("a", "ok", 2), ("b", "missing", 0), (None, "unexpected", 1)]
    )


def test_fingerprint_ignores_row_order_but_not_null_position(spark):
    def compute_fingerprint(*rows):
        return audits.fingerprint(
            create_small_dataframe(spark, rows, "a string, b string")
        )

    assert (
        compute_fingerprint(("x", None), ("y", "z"))
        == compute_fingerprint(("y", "z"), ("x", None))
        != compute_fingerprint((None, "x"), ("y", "z"))
    )
