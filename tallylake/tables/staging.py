"""Write-audit-publish staging for a keyed table. Staged changes are not visible to the table's readers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.times import timestamp_or_now
from tallylake.schemas import LONG, STRING, TIMESTAMP, columns
from tallylake.sources.parquet import folder_name
from tallylake.tables.versioned import Folder, VersionedTable


@dataclass
class StagingTable:
    """Staged changes, with one folder per stage so that each can be read, replaced or dropped independently."""

    stored: VersionedTable

    @classmethod
    def create(cls, spark: SparkSession, root: str, schema: StructType) -> StagingTable:
        """Create the staging table for a table with the given schema, or open it if it already exists."""
        staging_schema = columns(
            columns(stage_id=STRING),
            schema,
            op=STRING,
            base_batch_id=LONG,
            staged_at=TIMESTAMP,
        )
        return cls(VersionedTable.create(spark, root, staging_schema))

    def read(self, stage_id: str | None = None) -> DataFrame:
        """Return the rows of one stage, or of all stages if `stage_id` is None."""
        return (
            self.stored.read() if stage_id is None else self.stored.read_part(stage_id)
        )

    def stage(
        self,
        changes: DataFrame,
        stage_id: str,
        base_batch_id: int,
        staged_at: datetime | None = None,
    ) -> None:
        """Stage changes under `stage_id`, recording the batch they were computed against."""
        metadata_columns = {
            "stage_id": F.lit(stage_id),
            "base_batch_id": F.lit(base_batch_id),
            "staged_at": timestamp_or_now(staged_at),
        }
        folder = self.stored.write(changes.withColumns(metadata_columns))._replace(
            label=folder_name(stage_id)
        )
        self.stored.commit("stage", folders=(*self._without([stage_id]), folder))

    def import_rows(self, staged_df: DataFrame) -> StagingTable:
        """Write multiple stages in one Spark job. Like `stage`, this overwrites existing stages with the same id."""
        self.stored.replace_parts(staged_df, "stage_id")
        return self

    def discard(
        self, stage_ids: Collection[str] = (), older_than: datetime | None = None
    ) -> list[str]:
        """Drop the given stages and any last written before `older_than`, and delete their files.

        Unknown ids are ignored. Returns the result of `VersionedTable.expire`.
        """
        ids_to_drop = set(stage_ids)
        if older_than is not None:
            last_staged_df = (
                self.read()
                .groupBy("stage_id")
                .agg(F.max("staged_at").alias("staged_at"))
            )
            ids_to_drop.update(
                row.stage_id
                for row in last_staged_df.filter(
                    F.col("staged_at") < F.lit(older_than)
                ).collect()
            )
        remaining_folders = self._without(ids_to_drop)
        return (
            []
            if remaining_folders == self.stored.head.folders
            else self.stored.commit("discard", folders=remaining_folders).expire()
        )

    def _without(self, stage_ids: Collection[str]) -> tuple[Folder, ...]:
        excluded_labels = set(map(folder_name, stage_ids))
        return tuple(
            folder
            for folder in self.stored.parts()
            if folder.label not in excluded_labels
        )
