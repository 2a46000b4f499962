"""Strict JSON object parsing using native Spark functions.

Spark's parser rejects some valid JSON: numbers over 1,000 digits, nesting over 1,000 levels, and duplicate keys in a
variant. The few rejected lines that still look like objects are reparsed with a fallback tokenizer.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName, quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Random field name, so a malformed line cannot close the JSON wrapper early and be accepted as valid.
_SENTINEL = f"s{uuid.uuid4().hex[:12]}"

# Token patterns for JSON strings and other scalars, and the grammar as a pushdown automaton. Each transition maps the
# top stack state and the next token type (s: string, n: other scalar) to the states that replace it. An object expects
# a first key (o), a subsequent key (k), a colon (c), a value (v) or a comma (e). An array expects a first value (a), a
# subsequent value (w) or a comma (f). A valid line starts in state 0 and ends in state z.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?|true|false|null"
_STATE_TRANSITIONS = {
    "0{": "oz",
    "os": "c",
    "ks": "c",
    "c:": "v",
    "e,": "k",
    "o}": "",
    "e}": "",
    "f,": "w",
    "a]": "",
    "f]": "",
} | {
    state + token_type: pushed_state + next_state
    for state, next_state in ("ve", "af", "wf")
    for token_type, pushed_state in (("s", ""), ("n", ""), ("{", "o"), ("[", "a"))
}


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let-binding that evaluates `value` once and exposes it to `body` as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _object_members_sql(json_col: str) -> str:
    """Build SQL that returns an object's raw keys and values, alternating, or null if the input is not one object."""
    transitions = ", ".join(
        f"'{key}', '{states}'" for key, states in _STATE_TRANSITIONS.items()
    )
    token_type = f"""CASE WHEN token LIKE '"_%' THEN 's' WHEN token RLIKE r'^(?:{_LITERAL_PATTERN})$' THEN 'n'
        WHEN contains('[]{{}}:,', token) THEN token END"""
    members = """CASE
        WHEN seen.stack IN ('oz', 'kz', 'vz') AND token <> '}' THEN array_append(seen.members, token)
        WHEN length(seen.stack) > 2 THEN array_append(
            slice(seen.members, 1, size(seen.members) - 1), element_at(seen.members, -1) || token)
        ELSE seen.members END"""
    stack = f"try_element_at(map({transitions}), left(seen.stack, 1) || {token_type}) || substr(seen.stack, 2)"
    return rf"""aggregate(
        regexp_extract_all({json_col}, r'{_STRING_PATTERN}|{_LITERAL_PATTERN}|[^ \t\r\n]', 0),
        named_struct('stack', '0', 'members', CAST(array() AS array<string>)),
        (seen, token) -> named_struct('stack', {stack}, 'members', {members}),
        seen -> if(seen.stack = 'z', seen.members, NULL))"""


def _cast_value_sql(source: str, data_type: str) -> str:
    """Build SQL that casts a raw JSON value to a string or variant. In a variant, objects and arrays are left empty."""
    string_sql = f"""if({source} LIKE '"%', get_json_object('[' || {source} || ']', '$[0]'), nullif({source}, 'null'))"""
    variant_sql = f"""CASE left({source}, 1) WHEN '{{' THEN parse_json('{{}}') WHEN '[' THEN parse_json('[]')
        ELSE nvl(CAST(try_cast({source} AS double) AS variant), try_parse_json({source})) END"""
    return string_sql if data_type == "string" else variant_sql


def _parse_with_tokenizer(json_col: str, fields: Mapping[str, str] | None) -> Column:
    name = _cast_value_sql("members[place]", "string")
    entries = f"""transform(filter(sequence(0, size(members), 2), place -> place < size(members)),
        place -> named_struct('name', {name}, 'source', members[place + 1]))"""
    names = (
        f"array({', '.join(map(repr, fields))})"
        if fields
        else "array_distinct(entries.name)"
    )
    sources = f"transform({names}, wanted -> try_element_at(filter(entries, each -> each.name = wanted), -1).source)"
    casts = {
        dtype: f"transform(sources, source -> {_cast_value_sql('source', dtype)})"
        for dtype in ("string", "variant")
    }
    if fields:
        struct_args = ", ".join(
            f"'{field}', {dtype}s[{i}]"
            for i, (field, dtype) in enumerate(fields.items())
        )
        struct = f"named_struct({struct_args}, '{_SENTINEL}', int(NULL))"
        result = _let(
            "strings", casts["string"], _let("variants", casts["variant"], struct)
        )
    else:
        result = f"map_from_arrays({names}, {casts['variant']})"
    parse_sql = _let("entries", entries, _let("sources", sources, result))
    return F.expr(
        _let(
            "members",
            _object_members_sql(json_col),
            f"if(members IS NULL, NULL, {parse_sql})",
        )
    )


def with_json_object(
    df: DataFrame,
    output_col: str,
    json_col: str,
    fields: Mapping[str, Literal["string", "variant"]] | None = None,
) -> DataFrame:
    """Parse `json_col` into `output_col` as a struct of `fields`, or as a map of variants if no fields are given.

    The result is null unless the input is exactly one complete JSON object. `from_json` stops after the first value
    and ignores trailing text, so the input is wrapped as the first element of a two-element array. Each parsing step
    runs inside a generator, which prevents Catalyst from inlining it into every downstream filter.
    """
    fields_ddl = ", ".join(
        f"{field}: {dtype}" for field, dtype in (fields or {}).items()
    )
    element_type = (
        f"struct<{fields_ddl}, {_SENTINEL}: int>" if fields else "map<string, variant>"
    )
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_col, F.lit(f',{{"{_SENTINEL}":1}}]}}')
    )
    wrapper = F.from_json(
        wrapped_json,
        f"{_SENTINEL} array<{element_type}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    elements = F.col(output_col)[_SENTINEL]
    corrupt = F.col(output_col)["corrupt"]
    parsed = F.when(
        corrupt.isNull() & F.get(elements, 1)[_SENTINEL].isNotNull(), F.get(elements, 0)
    ).when(
        F.btrim(json_col, F.lit(" \t\r\n")).like("{%}"),
        _parse_with_tokenizer(quoted(json_col), fields),
    )
    return df.withColumn(output_col, F.explode(F.array(wrapper))).withColumn(
        output_col, F.explode(F.array(parsed))
    )


def json_type(value: ColumnOrName) -> Column:
    """Return a variant's JSON type ('string', 'number', 'boolean', 'array', 'object' or 'null'), or null if absent."""
    type_map_sql = "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', 'BOO', 'boolean', "
    type_map_sql += "'ARR', 'array', 'OBJ', 'object', 'VOI', 'null')"
    return F.try_element_at(
        F.expr(type_map_sql), F.substring(F.schema_of_variant(value), 1, 3)
    )


def json_number(value: ColumnOrName) -> Column:
    """Cast a variant to double if it is a JSON number. Anything else, including a quoted number, returns null."""
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))
