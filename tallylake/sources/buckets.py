"""Native Spark bucketing for Parquet folders, enabling shuffle-free joins on incrementally loaded tables.

Spark stores bucketing metadata only in its catalog, so the folders are read as partitions of a single external
table. That table does not own the files and is recreated in any session where it is missing.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.functions import literal, quoted
from tallylake.sizing import MIB, estimated_bytes
from tallylake.sources.folders import qualified
from tallylake.sources.writers import writing

_BYTES_PER_BUCKET, _MAX_BUCKETS = 64 * MIB, 16_384


def estimate_bucket_count(*scans: DataFrame) -> int:
    """Estimate a table's bucket count from the combined size of the given scans."""
    return min(
        max(math.ceil(sum(map(estimated_bytes, scans)) / _BYTES_PER_BUCKET), 2),
        _MAX_BUCKETS,
    )


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


class BucketSpec(NamedTuple):
    """The key and bucket count used to hash-partition each write into files. The count is fixed at table creation."""

    key: str
    number: int

    @classmethod
    def for_cluster(
        cls, spark: SparkSession, key: str, num_buckets: int | None = None
    ) -> BucketSpec:
        """Create a spec with `num_buckets` buckets, defaulting to one per core."""
        return cls(key, num_buckets or spark.sparkContext.defaultParallelism)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket, matching the output partitioning of a bucketed scan."""
        return df.repartition(self.number, self.key)

    def write(
        self, bucketed_df: DataFrame, path: str, partition_columns: Sequence[str] = ()
    ) -> None:
        """Write a DataFrame repartitioned by `deal` to a new folder, sorted by key within each file."""
        spark = bucketed_df.sparkSession
        table_name = f"tallylake_{uuid.uuid4().hex}"
        with writing(bucketed_df) as writer:
            writer = (
                writer.bucketBy(self.number, self.key)
                .sortBy(self.key)
                .partitionBy(*partition_columns)
            )
            writer.saveAsTable(table_name, "parquet", path=qualified(spark, path))
        spark.sql(f"DROP TABLE {table_name}")

    def read(
        self, spark: SparkSession, root: str, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read one or more bucketed folders of the table at `root` as a single bucketed scan."""
        root = qualified(spark, root)
        table_name = f"tallylake_{_digest(root, schema.simpleString(), self)}"
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, _folder string) USING parquet PARTITIONED BY (_folder) "
            f"CLUSTERED BY ({quoted(self.key)}) INTO {self.number} BUCKETS LOCATION {literal(root)}"
        )
        locations = {
            literal(_digest(path)): literal(qualified(spark, path)) for path in paths
        }
        partitions_ddl = " ".join(
            f"PARTITION (_folder = {value}) LOCATION {path}"
            for value, path in locations.items()
        )
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions_ddl}")
        return (
            spark.table(table_name)
            .filter(f"_folder IN ({', '.join(locations)})")
            .drop("_folder")
        )
