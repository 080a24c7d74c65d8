"""Tests for sinks, batch tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit

from starloom.storage.files import list_names
from starloom.storage.sinks import run_concurrently, write_table
from starloom.storage.tables import AppendTable, KeyedTable, PartitionedTable
from starloom.storage.workspace import (
    checkpointed,
    materialize_scoped,
    get_checkpoint_dir,
    new_temp_path,
    work_scope,
    materialize,
)
from tests.comparison import assert_rows_equal

SCHEMA = "k int, v bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), SCHEMA).coalesce(1)


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_temp_path(spark, "a")
    second_path = new_temp_path(spark, "a")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir") + "/a-"
    )


@pytest.mark.parametrize(
    "keep",
    [checkpointed, lambda df: materialize(df, "kept")],
    ids=["checkpoint", "table"],
)
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    def list_data_files():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))

    files_before = list_data_files()
    materialized_df = keep(spark.range(0, 10, 1, 2))
    assert len(list_data_files() - files_before) == 2 and materialized_df.count() == 10


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overwrite_removes_stale_partitions(configure, rows, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_table(rows((1, 1), (2, 2)), str(tmp_path), ["k"])
    assert_rows_equal(write_table(rows((2, 3)), str(tmp_path), ["k"]), [(2, 3)])


def test_append_is_idempotent_per_batch(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    for batch_id in (1, 10, 10, 1):
        table.append(rows((batch_id, 0)), batch_id)
    assert_rows_equal(table.read(), [(1, 0), (10, 0)])
    assert_rows_equal(table.read(batch=1), [(1, 0)])
    assert_rows_equal(table.read_before(10), [(1, 0)])


@pytest.mark.parametrize("compact_after", [1, 2, 8])
def test_upsert_keeps_latest_version(spark, rows, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], ["v"], compact_after)
    table.load(rows((1, None), (1, None), (2, None), (2, None), (None, None)))
    table.upsert(rows((1, 5), (1, 4), (3, 9)), 1)
    table.upsert(rows((4, 1)), 2)
    table.upsert(rows((1, 3), (3, 10)), 3)
    table.upsert(rows((1, 99)), 3)
    assert_rows_equal(
        table.read(), [(1, 5), (2, None), (2, None), (None, None), (3, 10), (4, 1)]
    )


def test_small_upserts_do_not_rewrite_a_large_base(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=2)
    table.load(rows(*((key, 0) for key in range(100))))
    base_files = set(table.read().inputFiles())
    for batch_id in range(1, 5):
        table.upsert(rows((0, batch_id), (batch_id, batch_id)), batch_id)
    assert (
        base_files < set(table.read().inputFiles()) and len(table.unused_folders()) == 3
    )
    assert_rows_equal(
        table.read().where("v > 0"), [(0, 4), (1, 1), (2, 2), (3, 3), (4, 4)]
    )


def test_totals_accumulate_once_per_batch(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"], compact_after=2)
    for batch_id in (0, 1, 1, 2, 3):
        table.accumulate(rows((None, 1), (None, 1), (batch_id, 5)), batch_id)
    assert_rows_equal(table.read(), [(None, 8), (0, 5), (1, 5), (2, 5), (3, 5)])


def test_failed_batch_leaves_table_unchanged(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["k"])
    table.load(rows((1, 1)))
    failing_df = spark.range(8).select(
        lit(1).alias("k"), expr("if(id = 7, raise_error('lost'), id) AS v")
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df, 1)
    assert_rows_equal(table.read(), [(1, 1)])
    assert len(table.unused_folders()) == 1
    table.upsert(rows((1, 2)), 1)
    assert_rows_equal(table.read(), [(1, 2)])
    assert table.unused_folders() == []


def test_only_specified_partitions_are_replaced(spark, rows, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "k")
    table.replace([], rows((1, 1), (2, 2), (3, 3)), 0)
    untouched_files = table.read([1]).inputFiles()
    table.replace([2, 3], rows((2, 20), (4, 40)), 1)
    assert_rows_equal(table.read(), [(1, 1), (2, 20), (4, 40)])
    assert table.read([1]).inputFiles() == untouched_files
    assert sorted(Path(folder).name for folder in table.unused_folders()) == [
        "k=2",
        "k=3",
    ]


def test_scope_cleans_up_only_its_own_temp_tables(spark):
    unscoped_df = materialize(spark.range(3), "outside")
    entries_before = set(list_names(spark, get_checkpoint_dir(spark)))
    with pytest.raises(OSError), work_scope(spark):
        run_concurrently(spark, lambda: materialize(unscoped_df, "in-a-thread"))
        raise OSError("lost")
    result_df = materialize_scoped(
        spark, "result", lambda: materialize(unscoped_df, "step")
    )
    assert [
        name.split("-")[0]
        for name in set(list_names(spark, get_checkpoint_dir(spark))) - entries_before
    ] == ["result"]
    assert_rows_equal(result_df, unscoped_df)
