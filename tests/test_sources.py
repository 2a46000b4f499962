from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallylake.errors import ConflictError, TallylakeError
from tallylake.schemas import STRING, columns
from tallylake.session import default_settings, create_small_dataframe
from tallylake.sources import folders, json_files
from tallylake.sources.catalog import (
    NamedTable,
    ViewColumn,
    create_namespace,
    replace_view,
)
from tallylake.sources.inputs import input_path, read_input
from tallylake.sources.parquet import PartitionField, write_parquet
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import assert_rows, list_data_files, collect_sorted_rows


def test_partitioned_input_is_read_with_declared_columns(spark, odd_dir, tmp_path):
    history_df = read_input(spark, odd_dir, "transaction_history")
    history_df.write.partitionBy("batch_id").parquet(
        input_path(tmp_path, "transaction_history")
    )
    assert_rows(
        read_input(spark, tmp_path, "transaction_history"),
        collect_sorted_rows(history_df),
    )


def test_write_parquet_splits_only_skewed_partitions_across_tasks(spark, root):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'hot') AS kind"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}
    ):
        write_parquet(df, root, [PartitionField("kind", "value")])
    assert len(list_data_files(f"{root}/kind_value=hot")) > 2
    assert len(list_data_files(f"{root}/kind_value=rare")) == 1


def test_default_settings_do_not_override_user_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_json_documents_respect_row_limit_and_round_trip_strings(spark, root):
    texts = [*EDGE_CASE_STRINGS, "007", 'a "b"\r\nc\\'] * 3
    json_files.write_documents(
        create_small_dataframe(spark, zip(texts), "text string").coalesce(1),
        root,
        rows_per_document=7,
    )
    assert sorted(
        len(json.loads(path.read_text("utf-8"))) for path in Path(root).glob("part-*")
    ) == [2, 7, 7, 7, 7]
    assert_rows(json_files.read_documents(spark, root), zip(texts))


def test_view_reflects_later_appends_with_column_aliases(spark, root):
    namespace = create_namespace(spark, root)
    table = NamedTable.create_as(
        spark.range(3), f"{namespace}.numbers", [PartitionField("id", "value")]
    )
    replace_view(
        table,
        f"{namespace}.large",
        [ViewColumn("number", "id", "It's above 1")],
        "id > 1",
    )
    table.insert(spark.range(7, 8).toDF("anything"))
    assert_rows(spark.table(f"{namespace}.large"), [(2,), (7,)])
    assert [
        (column.name, column.description)
        for column in spark.catalog.listColumns(f"{namespace}.large")
    ] == [("number", "It's above 1")]


def test_named_table_adds_columns_idempotently_and_rejects_duplicate_table_name(
    spark, root
):
    table = NamedTable.create_as(
        spark.range(1), f"{create_namespace(spark, root)}.numbers"
    )
    for _ in range(2):
        table.add_columns(columns(note=STRING))
    table.append(create_small_dataframe(spark, [("new", 1)], "note string, id long"))
    assert_rows(table.read(), [(0, None), (1, "new")])
    with pytest.raises(ConflictError):
        NamedTable.create_as(spark.range(1), table.name)


def test_scratch_folders_use_shared_storage_and_only_owned_folders_are_deleted(
    spark, tmp_path
):
    scratch_dir = folders.scratch_folder(spark)
    assert Path(scratch_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        folders.delete_owned_folder(spark, scratch_dir)
        and not Path(scratch_dir).exists()
    )
    assert not folders.delete_owned_folder(spark, str(tmp_path)) and tmp_path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TallylakeError, match="spark.checkpoint.dir"):
        folders.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))
