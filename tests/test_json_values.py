"""Tests for strict JSON parsing, using synthetic lines that are deliberately extreme or malformed."""

from __future__ import annotations

import json
import math
import random

from tallylake import schemas
from tallylake.plans.payments.feed import profile_feed_fields, parse_and_validate_lines
from tallylake.session import create_small_dataframe
from tests.support import assert_rows, january

JSON_ID_FIELDS = '"event_id": "e\\u00e9\\"", "transaction_id": 7'
REPEATED = '{"k": 1, "k": 2}'
LONG = "9" * 1_200
DEEP = "[" * 1_100 + "]" * 1_100


def make_feed_df(spark, lines):
    return create_small_dataframe(
        spark, [(january(1), line) for line in lines], schemas.FEED_LINE
    )


def test_parses_valid_lines_unsupported_by_fast_parser(spark):
    expected_by_line = {
        f'{{{JSON_ID_FIELDS}, "meta": {REPEATED}, "amount": 1}}': (1.0, None, None),
        f'{{{JSON_ID_FIELDS}, "amount": {REPEATED}}}': (None, None, "bad_amount"),
        f' {{{JSON_ID_FIELDS}, "other": {LONG}, "amount": -2.5e1, "status": null}}\r': (
            -25.0,
            None,
            None,
        ),
        f'{{"other": {DEEP}, {JSON_ID_FIELDS}, "amount": "3", "status": ""}}': (
            None,
            "",
            "bad_amount",
        ),
        f'{{{JSON_ID_FIELDS}, "{"n" * 60_000}": true, "amount": null, "status": 1.50}}': (
            None,
            "1.50",
            None,
        ),
        f'{{{JSON_ID_FIELDS}, "amount": {LONG}, "status": {LONG}}}': (
            math.inf,
            LONG,
            None,
        ),
    }
    parsed_df = parse_and_validate_lines(make_feed_df(spark, expected_by_line)).select(
        "event_id", "transaction_id", "amount", "status", "reason"
    )
    assert_rows(
        parsed_df, [('eé"', "7", *fields) for fields in expected_by_line.values()]
    )


def test_field_profile_includes_lines_unsupported_by_fast_parser(spark):
    lines = [
        f'{{"a": {REPEATED}, "b": null}}',
        f'{{"a": {LONG}, "b": false, "b": false}}',
        f'{{"a": {DEEP}, "": "x"}}',
    ]
    expected_fields = [
        ("a", "object"),
        ("a", "number"),
        ("a", "array"),
        ("b", "null"),
        ("b", "boolean"),
        ("", "string"),
    ]
    assert_rows(
        profile_feed_fields(make_feed_df(spark, lines)).drop("first_dt", "last_dt"),
        [(*field, 1) for field in expected_fields],
    )


def test_fallback_parser_accepts_only_valid_json(spark):
    rng = random.Random(0)
    valid_json = (
        r'[1, -0.5e+3, {"a": [], "b": {}}, "x\n\u00e9", true, null, [[0], {"c": "}"}]]'
    )
    lines = []
    for event_id in range(1_500):
        pos = rng.randrange(len(valid_json))
        mutated_json = (
            valid_json[:pos]
            + rng.choice(["", *'[]{}:,"\\ 0e.-sn\t\x01'])
            + valid_json[pos + rng.randrange(3) :]
        )
        lines.append(
            f'{{"amount": {REPEATED}, "event_id": {event_id}, "other": {mutated_json}}}'
        )

    def is_valid_json(line: str) -> bool:
        try:
            return bool(json.loads(line))
        except ValueError:
            return False

    expected_ids = [
        (str(event_id),) for event_id, line in enumerate(lines) if is_valid_json(line)
    ]
    assert 100 < len(expected_ids) < 1_000
    assert_rows(
        parse_and_validate_lines(make_feed_df(spark, lines))
        .select("event_id")
        .dropna(),
        expected_ids,
    )
