"""Tests for atomic table writes and scratch storage in the cluster's shared directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from revload.sources import scratch
from revload.sources.lakehouse import (
    BucketSpec,
    ConcurrentWriteError,
    Lakehouse,
    MissingTableError,
    UnsuitableTableError,
)
from tests.books import make_df, parse_timestamp
from tests.results import get_physical_plan, collect_sorted_rows


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df.select("id"))]


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_table_is_readable_by_name_and_by_path(spark, lake, file_format):
    table = Lakehouse(
        spark, f"{lake.root.uri}/it's here", lake.prefix, file_format
    ).silver("t")
    table.overwrite(spark.range(7, 9))
    table.overwrite(spark.range(2))
    state = table.append(spark.range(2, 3))

    assert state.rows == 3
    assert ids(spark.table(f"{lake.prefix}silver.t")) == [0, 1, 2]
    assert ids(table.read_folder()) == [0, 1, 2]
    for recursive in (False, True):
        direct_read_df = spark.read.load(
            table.folder.uri, file_format, recursiveFileLookup=recursive
        )
        assert collect_sorted_rows(direct_read_df) == [(0,), (1,), (2,)]


def test_overwrite_can_read_target_table_and_change_schema(spark, lake):
    table = lake.gold("t")
    table.overwrite(spark.range(2))
    table.overwrite(table.read().select(F.col("id").cast("string").alias("label")))
    assert spark.table(table.name).dtypes == [("label", "string")]
    assert collect_sorted_rows(spark.table(table.name)) == [("0",), ("1",)]


def test_overwrite_preserves_table_properties(spark, lake):
    table = lake.gold("t")
    table.overwrite(spark.range(1))
    properties = "steward = 'O\\'Neil', comment = 'Kept'"
    spark.sql(f"ALTER TABLE {table.name} SET TBLPROPERTIES ({properties})")
    for columns in (["id"], ["id", "id AS added"], ["string(id) AS other"]):
        df = spark.range(2).selectExpr(*columns)
        table.overwrite(df)
        assert spark.table(table.name).dtypes == df.dtypes
        assert collect_sorted_rows(spark.table(table.name)) == collect_sorted_rows(df)
        assert ("steward", "O'Neil") in collect_sorted_rows(
            spark.sql(f"SHOW TBLPROPERTIES {table.name}")
        )
        assert spark.catalog.getTable(table.name).description == "Kept"


@pytest.mark.parametrize("move", range(1, 7))
def test_rewrite_months_is_atomic_when_interrupted(spark, lake, stopped_at, move):
    def make_timestamped_df(*rows):
        return make_df(
            spark, "id long, at timestamp", [(n, parse_timestamp(ts)) for n, ts in rows]
        )

    table = lake.silver("t")
    initial_df = make_timestamped_df(
        (1, "2026-01-31 23:59:59"), (2, "2026-02-01"), (3, None)
    )
    initial_state = table.overwrite(initial_df, monthly_by="at")
    with stopped_at(move, any_move=True):
        replacement_df = make_timestamped_df((4, "2026-02-09"), (5, "2026-03-01"))
        table.rewrite_months(
            initial_state, [2026 * 12 + 1, 2026 * 12 + 2, None], replacement_df
        )
    assert ids(table.read()) == ([1, 2, 3] if move == 1 else [1, 4, 5])
    assert table.state().rows == 3


@pytest.mark.parametrize("write", ["overwrite", "append"])
def test_interrupted_write_leaves_table_unchanged(spark, lake, stopped_at, write):
    table = lake.bronze("t")
    initial_state = table.overwrite(spark.range(2), run=1)
    with stopped_at(1):
        getattr(table, write)(spark.range(5, 9), run=2)
    assert table.state() == initial_state
    assert ids(table.read()) == ids(table.read_folder()) == [0, 1]


def test_partially_written_table_is_not_readable_or_registered(spark, lake):
    table = lake.silver("t")
    failing_df = spark.range(8, numPartitions=4).filter(
        F.assert_true(F.col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    assert not spark.catalog.tableExists(table.name)
    with pytest.raises(MissingTableError):
        table.read()


def test_append_rejects_type_mismatch_and_allows_missing_columns(spark, lake):
    table = lake.silver("t")
    table.overwrite(spark.range(1).withColumn("note", F.lit("x")))
    with pytest.raises(ValueError, match="id"):
        table.append(spark.range(1).select(F.col("id").cast("string")))
    table.append(spark.range(1, 2))
    assert collect_sorted_rows(table.read()) == [(0, "x"), (1, None)]


def test_rewrite_fails_after_concurrent_append(spark, lake):
    table = lake.silver("t")
    stale_state = table.overwrite(spark.range(1))
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(stale_state, spark.range(7, 8))
    assert ids(table.read()) == [0, 1]


def test_second_concurrent_commit_fails(spark, lake, monkeypatch):
    first_writer = lake.silver("t")
    second_writer = lake.silver("t")
    initial_state = first_writer.overwrite(spark.range(1))
    first_writer.append(spark.range(1, 2))
    monkeypatch.setattr(second_writer, "state", lambda: initial_state)
    with pytest.raises(OSError, match="another job"):
        second_writer.append(spark.range(7, 8))
    assert ids(first_writer.read()) == [0, 1]


def test_copied_lakehouse_registers_tables_at_new_location(spark, lake, tmp_path):
    lake.silver("a").overwrite(spark.range(1))
    lake.gold("b").overwrite(spark.range(2))
    shutil.copytree(tmp_path / "lake house", tmp_path / "copy")

    tables = Lakehouse(
        spark, str(tmp_path / "copy"), f"copy_{lake.prefix}"
    ).register_tables()

    assert {name: table.state().rows for name, table in tables.items()} == {
        f"copy_{lake.prefix}silver.a": 1,
        f"copy_{lake.prefix}gold.b": 2,
    }
    assert all(
        "/copy/" in file for name in tables for file in spark.table(name).inputFiles()
    )


def test_second_lakehouse_does_not_replace_existing_catalog_entry(
    spark, lake, tmp_path
):
    table = lake.gold("t")
    backup = Lakehouse(spark, str(tmp_path / "backup"), lake.prefix)
    table.overwrite(spark.range(3))
    backup.gold("t").overwrite(spark.range(1))
    assert ids(backup.gold("t").read()) == [0]
    with pytest.raises(UnsuitableTableError, match=table.name):
        backup.register_tables()
    assert ids(spark.table(table.name)) == [0, 1, 2]


def test_unowned_directory_is_not_overwritten_or_deleted(spark, lake):
    table = lake.gold("t")
    spark.range(2).write.parquet(table.folder.uri)
    with pytest.raises(UnsuitableTableError, match="no write"):
        table.overwrite(spark.range(1))
    for folder in (table.folder, lake.root, scratch.scratch_folder(spark).parent):
        with pytest.raises(PermissionError):
            folder.remove_temporary()
    assert ids(spark.read.parquet(table.folder.uri)) == [0, 1]


def test_managed_table_with_same_name_is_not_overwritten(spark, lake):
    table = lake.silver("t")
    spark.sql(f"CREATE SCHEMA {table.namespace}")
    spark.range(3).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="owns its data"):
        table.overwrite(spark.range(1))
    assert ids(spark.table(table.name)) == [0, 1, 2]


def test_bucketing_is_preserved_on_append_and_avoids_shuffle(spark, lake):
    table = lake.gold("t")
    table.overwrite(spark.range(50), BucketSpec("id", 3))
    table.append(spark.range(50))
    counts_df = table.read().groupBy("id").count()
    assert collect_sorted_rows(counts_df) == [(row_id, 2) for row_id in range(50)]
    assert "Exchange" not in get_physical_plan(counts_df)
    assert [entry.name for entry in spark.catalog.listTables(table.namespace)] == ["t"]


def test_old_versions_and_aborted_writes_are_listed_but_not_deleted(
    spark, lake, stopped_at
):
    table = lake.silver("t")
    table.overwrite(spark.range(1))
    table.overwrite(spark.range(2))
    with stopped_at(1):
        table.overwrite(spark.range(3))
    aborted_write_path, old_version_path = lake.unused_folders()
    assert "/incoming-" in aborted_write_path
    assert ids(spark.read.parquet(old_version_path, recursiveFileLookup=True)) == [0]


def test_namespace_prefix_rejects_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Lakehouse(spark, str(tmp_path), prefix="a; b")


def test_root_path_rejects_glob_characters(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Lakehouse(spark, str(tmp_path / "lake [1]"))


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = scratch.materialize(spark.range(3))
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
