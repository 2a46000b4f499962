"""Shared storage utilities built on the Hadoop FileSystem API, so any Hadoop-compatible file system works.

This is the only module that deletes data, and it deletes only folders whose paths it generated in this process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallylake.errors import ConflictError, TallylakeError
from tallylake.session import SKEW_SETTINGS, default_settings

_owned_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def file_options(spark: SparkSession) -> dict[str, str]:
    """Return write options that disable Hadoop's hidden .crc checksum files on locally mounted file systems.

    They do not affect HDFS or object stores, and a user-configured `fs.file.impl` is never overridden.
    """
    if spark._jsc.hadoopConfiguration().get("fs.file.impl") or spark.conf.get(
        "fs.file.impl", None
    ):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it is unambiguous wherever it is stored."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] not in ("local", "local-cluster"):
            raise TallylakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallylake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_root(df.sparkSession)
    with default_settings(df.sparkSession, SKEW_SETTINGS):
        return df.checkpoint()


def new_folder_path(parent: str, prefix: str) -> str:
    """Generate a unique folder path and register it as owned, so that `delete_owned_folder` can delete it."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    folder = new_folder_path(shared_root(spark), "tallylake")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def work_folder(spark: SparkSession, output: str | None) -> str:
    """Return the root folder for a job's tables: `output` if given, to persist them, or else a new scratch folder."""
    return output.rstrip("/") if output else scratch_folder(spark)


def delete_owned_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder or registered direct subfolder written by this process. Return whether it was deleted."""
    if folder not in _owned_folders:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(folder)
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def discover_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition column names from Hive-style name=value subfolders, outermost first."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/*=*")
    matches = fs.globStatus(pattern)
    if not matches:
        return []
    subfolder = matches[0].getPath().getName()
    return [
        subfolder.partition("=")[0],
        *discover_partition_columns(spark, f"{path}/{subfolder}"),
    ]


def register_written_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return a newly written folder's subfolder names. If it is owned, register each so it can be deleted separately."""
    names = list_names(spark, folder)
    if folder in _owned_folders:
        _owned_folders.update(f"{folder}/{name}" for name in names)
    return names


def move_owned_folder(spark: SparkSession, folder: str, destination: str) -> None:
    """Atomically move a folder written by this process to a new path."""
    fs, target_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if (
        folder not in _owned_folders
        or fs.exists(target_path)
        or not fs.rename(_resolve_hadoop_path(spark, folder)[1], target_path)
    ):
        raise ConflictError(f"cannot move {folder} to {destination}")
    _owned_folders.discard(folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_once(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Atomically create a small file. Raises `ConflictError` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise ConflictError(f"another writer has created {path}")
