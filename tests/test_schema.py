from __future__ import annotations

import pytest
from pyspark.sql.types import DecimalType, FloatType

from tallylake.errors import SchemaError
from tallylake.operators import schema as evolve
from tallylake.schemas import (
    DOUBLE,
    INT,
    LOG_RECORD,
    LONG,
    STRING,
    columns,
    required_columns,
)

OLD_SCHEMA = columns(id=INT, miles=FloatType(), note=STRING)


@pytest.mark.parametrize(
    ("narrow", "wide"),
    [
        (DOUBLE, FloatType()),
        (LONG, DOUBLE),
        (LONG, INT),
        (STRING, LONG),
        (DecimalType(10, 2), DecimalType(10, 3)),
    ],
)
def test_widen_column_rejects_lossy_type_change(narrow, wide):
    with pytest.raises(SchemaError, match="does not fit"):
        evolve.widen_column(columns(value=narrow), "value", wide)


def test_previous_column_name_cannot_be_reused():
    renamed_schema = evolve.rename_columns(OLD_SCHEMA, {"miles": "distance"})
    with pytest.raises(SchemaError):
        evolve.add_columns(renamed_schema, columns(MILES=DOUBLE))
    with pytest.raises(SchemaError):
        evolve.rename_columns(renamed_schema, {"note": "miles"})


def test_union_by_name_adds_columns_and_only_widens_types():
    merged_schema = evolve.union_by_name(
        columns(a=INT, b=DOUBLE), columns(c=STRING, b=FloatType(), a=LONG)
    )
    assert (
        merged_schema
        == columns(a=LONG, b=DOUBLE, c=STRING)
        == evolve.add_columns(merged_schema, columns(c=STRING))
    )


def test_compatibility_check_reports_all_mismatches():
    with pytest.raises(SchemaError, match="unknown column extra; missing column id"):
        evolve.check_schema_compatible(columns(extra=STRING), required_columns(id=LONG))
