"""Table maintenance: file and partition statistics, small-file compaction and partition evolution."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.errors import TallylakeError
from tallylake.functions import ColumnOrName, literal, quoted
from tallylake.session import session_with
from tallylake.sources.folders import qualified
from tallylake.sources.parquet import PartitionField
from tallylake.tables.versioned import Folder, VersionedTable

# Files smaller than this fraction of the target size are compaction candidates.
SMALL_FILE_RATIO = 0.75


class FileTotals(NamedTuple):
    """The file count, total size and record count of a set of data files."""

    files: int
    size_bytes: int
    records: int


def list_files(
    scan_df: DataFrame, *aggregates: Column, partitions: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the path, size, partition, row count and any extra aggregates for each file with rows in the scan."""
    grouped_by_file = scan_df.groupBy(
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("size_bytes"),
        *partitions,
    )
    return grouped_by_file.agg(F.count("*").alias("record_count"), *aggregates)


def file_totals(scan_df: DataFrame) -> FileTotals:
    """Return the file count, total size and record count across `list_files`."""
    totals = (
        list_files(scan_df)
        .agg(F.count("*"), F.sum("size_bytes"), F.sum("record_count"))
        .first()
    )
    return FileTotals(*(total or 0 for total in totals))


def column_bounds(column_names: Sequence[str]) -> Column:
    """Build an aggregate mapping each numeric column to its null count, NaN count and min/max of the other values."""
    stats_exprs = [
        f"struct(count_if({name} IS NULL) AS null_count, count_if(isnan({name})) AS nan_count, "
        f"min(nanvl({name}, NULL)) AS lower_bound, max(nanvl({name}, NULL)) AS upper_bound)"
        for name in map(quoted, column_names)
    ]
    return F.map_from_arrays(
        F.lit(list(column_names)), F.expr(f"array({', '.join(stats_exprs)})")
    )


def list_partitions(
    scan_df: DataFrame, partitions: Sequence[Column], *aggregates: Column
) -> DataFrame:
    """Return the row count, any extra aggregates and the file count for each partition in the scan."""
    file_count = F.count_distinct("_metadata.file_path").alias("file_count")
    return scan_df.groupBy(*partitions).agg(
        F.count("*").alias("row_count"), *aggregates, file_count
    )


def _sum_file_totals(totals: Iterable[FileTotals]) -> FileTotals:
    return FileTotals(*map(sum, zip((0, 0, 0), *totals)))


def totals_by_partition(
    table: VersionedTable, predicate: Column | str = "true"
) -> dict[Folder, FileTotals]:
    """Return `file_totals` for each partition with matching rows. Without a predicate, only footers are read."""
    if not (partitions := table.partitions()):
        return {}
    qualify_path = cache(partial(qualified, table.spark))
    partitions_by_path = {
        f"{qualify_path(folder.path.removesuffix(folder.partition).rstrip('/'))}/{folder.partition}".rstrip(
            "/"
        ): folder
        for folder in partitions
    }
    # Scans report paths as URIs, so escape plus signs to keep them from being decoded as spaces.
    decoded_path = F.expr("url_decode(replace(file_path, '+', '%2B'))")
    files_df = list_files(table.read().filter(predicate)).withColumn(
        "path", decoded_path
    )
    path_prefixes_sql = "transform(split(path, '/'), (_, depth) -> substring_index(path, '/', depth + 1))"
    partition_path = F.expr(
        f"get(filter({path_prefixes_sql}, above -> above IN ({', '.join(map(literal, partitions_by_path))})), 0)"
    ).alias("owner")
    totals_df = files_df.groupBy(partition_path).agg(
        F.count("*"), F.sum("size_bytes"), F.sum("record_count")
    )
    totals_by_path = {
        path: FileTotals(*totals) for path, *totals in totals_df.collect()
    }
    if None in totals_by_path:
        raise TallylakeError(
            f"{totals_by_path[None].files} files of {table.root} cannot be traced to any of its folders"
        )
    return {
        partition: totals_by_path[path]
        for path, partition in partitions_by_path.items()
        if path in totals_by_path
    }


def _find_compaction_candidates(
    table: VersionedTable, totals: dict[Folder, FileTotals], target_bytes: int
) -> list[Folder]:
    """Return the small-file folders in partitions whose file count can be reduced, unless already compacted."""
    small_file_folders: dict[str, list[Folder]] = {}
    for folder, (file_count, size_bytes, _) in totals.items():
        if size_bytes < SMALL_FILE_RATIO * target_bytes * file_count:
            small_file_folders.setdefault(folder.partition, []).append(folder)
    min_files = table.buckets.number if table.buckets else 1
    previous_targets = table.head.properties.get("compacted", {})
    candidates = []
    for folders in small_file_folders.values():
        file_count, size_bytes, _ = _sum_file_totals(map(totals.get, folders))
        already_compacted = (
            len(folders) == 1
            and previous_targets.get(_get_write_id(folders[0]), 0) >= target_bytes
        )
        if (
            file_count > max(math.ceil(size_bytes / target_bytes), min_files)
            and not already_compacted
        ):
            candidates += folders
    return candidates


def _get_write_id(folder: Folder) -> str:
    return folder.path.removesuffix(folder.partition).rstrip("/").rpartition("/")[2]


def compact_files(table: VersionedTable, target_bytes: int) -> FileTotals:
    """Compact small files to about `target_bytes` each, only in partitions that have several. Rows are unchanged.

    A second run rewrites nothing. For an unpartitioned table, the scan bin-packs files into tasks of the target size,
    which avoids a shuffle. Returns the table's totals before compaction.
    """
    totals = totals_by_partition(table)
    if candidates := _find_compaction_candidates(table, totals, target_bytes):
        compaction_conf = {
            "spark.sql.files.maxPartitionBytes": target_bytes,
            "spark.sql.files.minPartitionNum": 1,
            "spark.sql.files.openCostInBytes": 0,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_bytes,
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
        configured_table = replace(
            table, spark=session_with(table.spark, compaction_conf)
        )
        compacted_folder = configured_table.write(
            configured_table.read_folders(candidates)
        )
        active_write_ids = set(map(_get_write_id, totals))
        previous_targets = {
            write_id: size
            for write_id, size in table.head.properties.get("compacted", {}).items()
            if write_id in active_write_ids
        }
        table.swap(
            "compact",
            candidates,
            [compacted_folder],
            compacted={
                **previous_targets,
                _get_write_id(compacted_folder): target_bytes,
            },
        )
    return _sum_file_totals(totals.values())


def change_partitioning(table: VersionedTable, *layout: PartitionField) -> None:
    """Set a new partition layout and rewrite the folders that use a different one. Rows are unchanged."""
    table.partition_by(*layout)
    unchanged_folders = tuple(
        folder for folder in table.head.folders if folder.layout == layout
    )
    if folders_to_rewrite := [
        folder for folder in table.head.folders if folder.layout != layout
    ]:
        table.commit(
            "rewrite",
            folders=(
                *unchanged_folders,
                table.write(table.read_folders(folders_to_rewrite)),
            ),
        )
