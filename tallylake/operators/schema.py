"""Schema enforcement, and schema evolution without rewriting files.

Each evolution function takes a schema and returns a new one. A renamed column keeps its former names in its metadata,
and readers request all of them from every file. Spark itself reads missing columns as null and widens numeric types.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructField, StructType

from tallylake.errors import SchemaError
from tallylake.functions import quoted

_FORMER_NAMES = "former_names"

# Maps each type to the types it can be widened to without loss.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


def _current_and_former_names(field: StructField) -> list[str]:
    return [field.name, *field.metadata.get(_FORMER_NAMES, ())]


def _index_fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Index fields by lowercased current and former names, since Spark matches file columns case-insensitively."""
    return {
        name.lower(): field
        for field in schema
        for name in _current_and_former_names(field)
    }


def _get_field(schema: StructType, name: str) -> StructField:
    if name not in schema.names:
        raise SchemaError(f"there is no column {name}")
    return schema[name]


def _replace_field(
    schema: StructType,
    column: str,
    name: str | None = None,
    data_type: DataType | None = None,
    **metadata: object,
) -> StructType:
    old = _get_field(schema, column)
    new = StructField(
        name or old.name,
        data_type or old.dataType,
        old.nullable,
        {**old.metadata, **metadata},
    )
    return StructType([new if field.name == column else field for field in schema])


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether every value of type `source` can be cast to `target` without loss."""
    if isinstance(target, DecimalType) and isinstance(source, DecimalType):
        return (
            target.scale >= source.scale
            and target.precision - target.scale >= source.precision - source.scale
        )
    source_name = source.simpleString()
    return source_name == "void" or target.simpleString() in (
        source_name,
        *_WIDER_TYPES.get(source_name, ()),
    )


def rename_columns(schema: StructType, new_names: Mapping[str, str]) -> StructType:
    """Rename columns, keeping the values in existing files readable under the new names."""
    for old, new in new_names.items():
        if new.lower() in _index_fields_by_name(schema):
            raise SchemaError(f"the name {new} is or has been in use")
        schema = _replace_field(
            schema,
            old,
            name=new,
            **{_FORMER_NAMES: _current_and_former_names(_get_field(schema, old))},
        )
    return schema


def widen_column(schema: StructType, name: str, new_type: DataType) -> StructType:
    """Change a column's type, raising `SchemaError` if the cast would be lossy."""
    widened = _replace_field(schema, name, data_type=new_type)
    check_schema_compatible(schema, widened)
    return widened


def set_column_comment(schema: StructType, name: str, comment: str) -> StructType:
    """Set the comment that describes a column."""
    return _replace_field(schema, name, comment=comment)


def move_column_after(schema: StructType, name: str, after: str) -> StructType:
    """Move a column to just after another."""
    other_fields = [field for field in schema if field.name != name]
    position = other_fields.index(_get_field(schema, after)) + 1
    return StructType(
        [*other_fields[:position], _get_field(schema, name), *other_fields[position:]]
    )


def add_columns(schema: StructType, fields: Iterable[StructField]) -> StructType:
    """Append the fields that are not already in the schema as nullable columns. This is idempotent."""
    new_fields = [field for field in fields if field.name not in schema.names]
    if conflicts := [
        field.name
        for field in new_fields
        if field.name.lower() in _index_fields_by_name(schema)
    ]:
        raise SchemaError(f"old files hold other values under the names {conflicts}")
    return StructType(
        [
            *schema,
            *(StructField(f.name, f.dataType, True, f.metadata) for f in new_fields),
        ]
    )


def union_by_name(schema: StructType, other: StructType) -> StructType:
    """Merge two schemas by column name, adding new columns and widening narrower types."""
    for field in other:
        if field.name in schema.names and not is_lossless_cast(
            schema[field.name].dataType, field.dataType
        ):
            schema = widen_column(schema, field.name, field.dataType)
    return add_columns(schema, other)


class SchemaMismatches(NamedTuple):
    """Sorted names of the columns that make a source schema incompatible with a target schema."""

    unknown: list[str]
    missing: list[str]
    mistyped: list[str]


def find_schema_mismatches(source: StructType, target: StructType) -> SchemaMismatches:
    """Find the source's unknown columns, missing required columns, and columns that would need a lossy cast."""
    by_name = _index_fields_by_name(target)
    pairs = [
        (field, by_name[field.name.lower()])
        for field in source
        if field.name.lower() in by_name
    ]
    return SchemaMismatches(
        sorted(name for name in source.names if name.lower() not in by_name),
        sorted(
            {field.name for field in target if not field.nullable}
            - {expected.name for _, expected in pairs}
        ),
        sorted(
            field.name
            for field, expected in pairs
            if not is_lossless_cast(expected.dataType, field.dataType)
        ),
    )


def check_schema_compatible(source: StructType, target: StructType) -> None:
    """Raise `SchemaError` if the source has duplicate columns or `find_schema_mismatches` reports a mismatch."""
    by_name, (unknown, missing, mistyped) = _index_fields_by_name(
        target
    ), find_schema_mismatches(source, target)
    column_counts = Counter(
        by_name[name.lower()].name for name in source.names if name not in unknown
    )
    errors = [
        *(f"unknown column {name}" for name in unknown),
        *(f"missing column {name}" for name in missing),
        *(
            f"{source[n].simpleString()} does not fit in {by_name[n.lower()].dataType.simpleString()}"
            for n in mistyped
        ),
        *(
            f"column {name} is given twice"
            for name, count in column_counts.items()
            if count > 1
        ),
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast columns to match a compatible schema, filling missing nullable columns with null."""
    check_schema_compatible(df.schema, schema)
    if df.schema.simpleString() == schema.simpleString():
        return df
    by_name = _index_fields_by_name(schema)
    source_cols = {by_name[name.lower()].name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_cols.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
    )


def null_violation_predicates(schema: StructType) -> dict[str, Column]:
    """Map each column that disallows nulls or null elements to a predicate, never null, that flags violating rows."""
    predicates = {}
    for field in schema:
        conditions = [] if field.nullable else [f"{quoted(field.name)} IS NULL"]
        if isinstance(field.dataType, ArrayType) and not field.dataType.containsNull:
            conditions.append(
                f"exists({quoted(field.name)}, element -> element IS NULL) IS TRUE"
            )
        if conditions:
            predicates[field.name] = F.expr(" OR ".join(conditions))
    return predicates


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema and add lazy checks that fail the action on a NOT NULL violation.

    Spark accepts NOT NULL on Parquet tables but does not enforce it. These checks need no extra pass over the data.
    """
    df = conform_to_schema(df, schema)
    for name, violation in null_violation_predicates(schema).items():
        df = df.withColumn(
            name,
            F.when(violation, F.raise_error(f"null in required {name}")).otherwise(
                df[name]
            ),
        )
    return df


def to_storage_schema(schema: StructType) -> StructType:
    """Return the schema for reading files, with every column under its current and former names."""
    return StructType(
        [
            StructField(name, f.dataType, True, f.metadata)
            for f in schema
            for name in _current_and_former_names(f)
        ]
    )


def resolve_renamed_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Coalesce columns read with `to_storage_schema` into `schema`. A file has at most one of a column's names."""
    if df.columns == schema.names:
        return df
    return df.select(
        *(
            (
                F.coalesce(*_current_and_former_names(field)).alias(
                    field.name, metadata=field.metadata
                )
                if _FORMER_NAMES in field.metadata
                else field.name
            )
            for field in schema
        )
    )
