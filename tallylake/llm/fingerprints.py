"""Additive fingerprints: a homomorphic multiset hash of a text's paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a vector of `LANES` odd integers between -2^16 and 2^16, and a fingerprint is the
hex-encoded sum of these vectors modulo 2^32. Fingerprints are therefore independent of paragraph order, and a
paragraph can be inserted or deleted without reading the rest of the text. The terms are small relative to the modulus,
so the sum is also a random projection of the multiset and can be used to estimate similarity. The hash is not
cryptographically secure: collisions can be constructed deliberately.

A paragraph is a line with surrounding whitespace trimmed; blank lines are ignored. A null text is treated as empty,
and a text with no paragraphs has an all-zero fingerprint. Operations on a null fingerprint return null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName, as_column

LANES = 128
_MODULUS, _DIGITS = 2**32, 8
_WHITESPACE = " \t\v\f\r"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _text_to_vector(text: ColumnOrName) -> Column:
    lines = F.split(F.coalesce(as_column(text).cast("string"), F.lit("")), "\n")
    paragraphs = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE))), ""
    )
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.md5(paragraph)))

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc,
            lambda value, lane: value
            + F.shiftright(F.xxhash64(digest, lane), 47).bitwiseOR(1),
        )

    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), LANES), add_digest
    )


def _encode_fingerprint(vector: Column) -> Column:
    hex_lanes = F.transform(
        vector,
        lambda value: F.substring(
            F.hex(F.pmod(value, _MODULUS) + _MODULUS), 2, _DIGITS
        ),
    )
    return F.concat_ws("", hex_lanes)


def _decode_fingerprint(fingerprint: ColumnOrName) -> Column:
    """Decode a fingerprint into an array of signed (two's complement) lane values."""

    def decode_lanes(raw_bytes: Column) -> Column:
        def decode_lane(start: Column) -> Column:
            value = F.conv(
                F.hex(F.substring(raw_bytes, start, _DIGITS // 2)), 16, 10
            ).cast("long")
            return (value + _MODULUS // 2) % _MODULUS - _MODULUS // 2

        starts = F.sequence(F.lit(1), F.lit(LANES * _DIGITS // 2), F.lit(_DIGITS // 2))
        return F.when(raw_bytes.isNotNull(), F.transform(starts, decode_lane))

    return _let(F.unhex(as_column(fingerprint)), decode_lanes)


def _update_fingerprint(fingerprint: ColumnOrName, vector: Column, sign: int) -> Column:
    summed = F.zip_with(
        _decode_fingerprint(fingerprint),
        vector,
        lambda value, delta: value + sign * delta,
    )
    return _let(
        summed, lambda lanes: F.when(lanes.isNotNull(), _encode_fingerprint(lanes))
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of a full text."""
    return _encode_fingerprint(_text_to_vector(text))


def insert_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` at any position."""
    return _update_fingerprint(fingerprint, _text_to_vector(text), 1)


def delete_paragraphs(fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text`. A missing paragraph gets a count of -1."""
    return _update_fingerprint(fingerprint, _text_to_vector(text), -1)


def concat_fingerprints(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Compute the fingerprint of two texts joined by a newline, using only their fingerprints."""
    return _update_fingerprint(first, _decode_fingerprint(second), 1)


def estimate_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints.

    Equal fingerprints give exactly 1; otherwise the error is about 0.05. Repeated paragraphs carry more weight.
    """

    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def estimate_jaccard(pair: Column) -> Column:
        sum_of_squares = dot(pair[0], pair[0]) + dot(pair[1], pair[1])
        estimate = _let(
            dot(pair[0], pair[1]),
            lambda overlap: F.try_divide(overlap, sum_of_squares - overlap),
        )
        clamped = F.least(
            F.greatest(F.coalesce(estimate, F.lit(1.0)), F.lit(0.0)), F.lit(1.0)
        )
        return F.when(pair[0].isNotNull() & pair[1].isNotNull(), clamped)

    return _let(
        F.array(_decode_fingerprint(first), _decode_fingerprint(second)),
        estimate_jaccard,
    )


def with_fingerprints(docs: DataFrame, **text_cols: ColumnOrName) -> DataFrame:
    """Add a fingerprint column named after each keyword argument, defaulting to `fingerprint="text"`.

    Existing columns with those names are replaced. All rows are preserved, including duplicates, with no shuffle.
    """
    return docs.withColumns(
        {
            name: fingerprint(text)
            for name, text in (text_cols or {"fingerprint": "text"}).items()
        }
    )
