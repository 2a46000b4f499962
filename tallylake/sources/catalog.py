"""Parquet tables and views in the Spark catalog, for data that does not need versioning."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tallylake.errors import ConflictError
from tallylake.functions import literal, quoted
from tallylake.operators.schema import conform_to_schema
from tallylake.schemas import columns
from tallylake.session import create_small_dataframe
from tallylake.sources.folders import qualified
from tallylake.sources.parquet import Layout, partition_columns
from tallylake.sources.writers import writing


def create_namespace(
    spark: SparkSession, location: str, name: str | None = None
) -> str:
    """Create a namespace at `location` if it does not exist. A unique name is generated if none is given."""
    name = name or f"tallylake_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {literal(qualified(spark, location))}"
    )
    return name


@dataclass(frozen=True)
class NamedTable:
    """A catalog table with hidden partitioning: partition columns are derived on write and dropped on read."""

    spark: SparkSession
    name: str
    layout: Layout = ()

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, schema: StructType, layout: Layout = ()
    ) -> NamedTable:
        """Create an empty table if it does not exist."""
        physical_schema = columns(
            schema, **{field.name: field.data_type for field in layout}
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(quoted(field.name) for field in layout)})"
            if layout
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({physical_schema.toDDL()}) USING parquet {partition_clause}"
        )
        return cls(spark, name, layout)

    @classmethod
    def create_as(cls, rows: DataFrame, name: str, layout: Layout = ()) -> NamedTable:
        """Create a table with the schema and data of `rows`. Raises `ConflictError` if it already exists."""
        if rows.sparkSession.catalog.tableExists(name):
            raise ConflictError(f"there is a table {name} already")
        table = cls.create(rows.sparkSession, name, rows.schema.toNullable(), layout)
        table.append(rows)
        return table

    @classmethod
    def register(
        cls, spark: SparkSession, name: str, schema: StructType, path: str
    ) -> NamedTable:
        """Register Parquet files as an external table if it does not exist. Dropping it does not delete the files."""
        location = literal(qualified(spark, path))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
        )
        return cls(spark, name)

    def read(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.spark.table(self.name).drop(*(field.name for field in self.layout))

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating, matching columns by name."""
        partition_exprs = partition_columns(self.layout)
        with writing(
            conform_to_schema(rows, self.read().schema).withColumns(partition_exprs),
            gather_by=list(partition_exprs),
        ) as writer:
            writer.insertInto(self.name)

    def insert(self, rows: DataFrame) -> None:
        """Append rows, matching columns by position."""
        self.append(rows.toDF(*self.read().columns))

    def insert_values(self, rows: Iterable[Sequence[object]]) -> None:
        """Append a few literal rows by position in one write, like INSERT ... VALUES. Lists map to array columns."""
        self.insert(
            create_small_dataframe(self.spark, rows, self.read().schema).coalesce(1)
        )

    def add_columns(self, fields: Iterable[StructField]) -> None:
        """Add any missing columns without rewriting data files. The new columns are null for existing rows."""
        existing_columns = self.read().columns
        if missing_fields := [
            field for field in fields if field.name not in existing_columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({StructType(missing_fields).toDDL()})"
            )


class ViewColumn(NamedTuple):
    """A view column and its source column in the underlying table."""

    name: str
    source: str
    comment: str | None = None


def replace_view(
    table: NamedTable,
    name: str,
    view_columns: Sequence[ViewColumn],
    where: str = "true",
) -> None:
    """Create or replace a persistent view of a table. The view reflects rows appended later."""
    aliases = ", ".join(
        quoted(column.name)
        + (f" COMMENT {literal(column.comment)}" if column.comment else "")
        for column in view_columns
    )
    select_list = ", ".join(quoted(column.source) for column in view_columns)
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({aliases}) AS SELECT {select_list} FROM {table.name} WHERE {where}"
    )
