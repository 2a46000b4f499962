"""Readers for the input tables, which are stored as NAME.parquet in a single data folder."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallylake.errors import SchemaError
from tallylake.schemas import INPUT_TABLES
from tallylake.sizing import scale_shuffle_partitions


def input_path(data_dir: str, table_name: str) -> str:
    """Return the file or folder path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files with their actual schema, merged from all file footers, so that it can be validated."""
    try:
        return scale_shuffle_partitions(
            spark.read.option("mergeSchema", True).parquet(path)
        )
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"the files in {path} disagree on the type of a column"
        ) from error


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job. The table may be partitioned."""
    schema = INPUT_TABLES[table_name]
    df = scale_shuffle_partitions(
        spark.read.schema(schema).parquet(input_path(data_dir, table_name))
    )
    return df if df.columns == schema.names else df.select(*schema.names)
