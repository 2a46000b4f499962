from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.functions import times
from tallylake.functions.money import Money, sum_amounts
from tallylake.functions.numbers import finite_or_null, floor_divide, safe_ratio
from tallylake.session import create_small_dataframe
from tests.support import assert_rows, parse_utc

AMOUNTS = st.floats(-1e20, 1e20) | st.integers(-(10**17), 10**17).map(
    lambda thousandths: thousandths / 1000
)


@given(amounts=st.lists(AMOUNTS, min_size=100, max_size=100))
@example(
    amounts=[
        0.125,
        -0.125,
        1.005,
        2.675,
        0.004,
        -0.0,
        19.99,
        9_999_999_999_999.99,
        1e13,
        1e20,
    ]
)
@example(amounts=[4.711114811897469e16])
def test_cents_match_decimal_arithmetic(spark, amounts):
    for amount, cents in (
        create_small_dataframe(spark, zip(amounts), "x double")
        .select("x", Money.of("x").cents)
        .collect()
    ):
        if abs(amount) < 2**53:
            assert cents == (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP)
        else:
            # At this magnitude several integers round to the same double, so accept any of them.
            assert cents % 100 == 0 and float(cents / 100) == amount


def test_sums_are_exact_and_ignore_non_finite_values(spark):
    amounts = [0.1] * 10 + [1e15, -1e15, None, math.nan, math.inf, -math.inf]
    df = create_small_dataframe(spark, zip(amounts), "amount double").repartition(5)
    assert df.agg(sum_amounts("amount")).first()[0] == 1.0
    assert df.filter("false").agg(sum_amounts("amount")).first()[0] == 0.0


def test_undefined_ratios_and_non_finite_values_become_null(spark):
    pairs = [(6.0, 4.0), (1.0, 0.0), (1.0, -0.0), (None, 2.0), (math.inf, None)]
    df = create_small_dataframe(spark, pairs, "a double, b double")
    expected = [(1.5, 6.0), (None, 1.0), (None, 1.0), (None, None), (None, None)]
    assert_rows(df.select(safe_ratio("a", "b"), finite_or_null("a")), expected)


def test_floor_divide_rounds_down_without_precision_loss(spark):
    values = [7, -7, -6, 0, 2**62 + 1]
    quotients_df = create_small_dataframe(spark, zip(values), "value long").select(
        floor_divide(F.col("value"), 3)
    )
    assert_rows(quotients_df, [(value // 3,) for value in values])


def test_parse_instant_requires_valid_timestamp_with_timezone(spark):
    expected_by_input = {
        "2026-01-05T10:00:00Z": parse_utc("2026-01-05T10:00"),
        "2026-01-05T15:45:00+05:45": parse_utc("2026-01-05T10:00"),
        "2026-01-05T05:00:00.25-0500": parse_utc("2026-01-05T10:00:00.25"),
        "2026-01-05T10:00:00,5Z": parse_utc("2026-01-05T10:00:00.5"),
        "2026-01-05T11:00+01": parse_utc("2026-01-05T10:00"),
        "20260105T100000Z": parse_utc("2026-01-05T10:00"),
        "2026-01-05T10:00:00": None,
        "2026-01-05": None,
        "2026-02-30T10:00:00Z": None,
        "2026-01-05T25:00:00Z": None,
        " 2026-01-05T10:00:00Z": None,
        "now": None,
        "": None,
    }
    df = create_small_dataframe(spark, zip(expected_by_input), "text string")
    assert_rows(
        df.select("text", times.parse_instant("text")), expected_by_input.items()
    )


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    df = create_small_dataframe(
        spark,
        [
            (parse_utc("2026-01-05T23:59:59.999"),),
            (parse_utc("1969-12-31T23:59:59.5"),),
        ],
        "at timestamp",
    )
    result_df = df.select(
        times.utc_date("at").cast("string"),
        times.utc_hour("at"),
        times.format_epoch_millis(F.unix_millis("at")),
        times.seconds_between(F.lit(parse_utc("1970-01-01")), "at"),
    )
    assert_rows(
        result_df,
        [
            (
                "2026-01-05",
                parse_utc("2026-01-05T23:00"),
                "2026-01-05 23:59:59 UTC",
                1_767_657_599,
            ),
            (
                "1969-12-31",
                parse_utc("1969-12-31T23:00"),
                "1969-12-31 23:59:59 UTC",
                -1,
            ),
        ],
    )
