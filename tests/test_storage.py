"""Tests for table storage, file I/O and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from faunaflow.schemas import LONG, STRING, struct_of
from faunaflow.session import run_concurrently
from faunaflow.storage.deliveries import Deliveries
from faunaflow.storage.files import list_files, read_files, write_files
from faunaflow.storage.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_checkpoint_folder,
)
from faunaflow.storage.table import KeyedTable, Table
from tests.support import Stopped, assert_rows_equal, make_df, measured

SCHEMA = struct_of(id=LONG, name=STRING)


def test_append_matches_columns_by_name_and_writes_preserve_base(spark, folder):
    make_df(spark, [(1, "base")], SCHEMA).write.parquet((folder / "base").path)
    table = Table(folder / "table", SCHEMA, base=(folder / "base").path)
    appended_df = table.append(
        make_df(spark, [("extra", "new", 2)], "other string, name string, id int")
    )
    assert_rows_equal(appended_df, [(2, "new")])
    assert_rows_equal(table.read_numbered(), [(1, "base", 0), (2, "new", 1)])

    table.replace(table.read().filter("id = 2"))
    assert_rows_equal(table.read(), [(2, "new")])
    assert_rows_equal(spark.read.parquet(table.base), [(1, "base")])


@pytest.mark.parametrize(
    "write, target", [(Table.append, "batch=2"), (Table.replace, "/v1")]
)
def test_interrupted_write_leaves_table_unchanged(
    spark, folder, stop_at, write, target
):
    table = Table(folder, SCHEMA)
    table.append(make_df(spark, [(1, "old")], SCHEMA))
    stop_at(target)
    with pytest.raises(Stopped):
        write(table, make_df(spark, [(2, "new")], SCHEMA))
    assert_rows_equal(table.read(), [(1, "old")])


def test_append_with_batch_id_is_idempotent(spark, folder):
    table = Table(folder, SCHEMA)
    for _ in range(2):
        assert_rows_equal(
            table.append(make_df(spark, [(1, "a")], SCHEMA), batch=4), [(1, "a")]
        )
    assert table.read().count() == 1


def test_empty_append_creates_no_batch(spark, folder):
    table = Table(folder, SCHEMA)
    assert table.append(
        spark.range(9).selectExpr("id", "'a' AS name").filter("id > 9")
    ).isEmpty()
    assert table.batches() == (folder / "_drafts").names() == []


def test_key_lookup_skips_unrelated_parquet_pages(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"])
    table.upsert(
        spark.range(200_000).selectExpr("id * 7919 % 200000 AS id", "'a' AS name"), 1
    )
    with measured(spark) as metrics:
        matched_rows = table.read(
            matching=make_df(spark, [(5,), (150_000,), (None,)], "id long")
        ).collect()
    assert_rows_equal(matched_rows, [(5, "a"), (150_000, "a")])
    assert metrics["rows"] < 5000


def test_publish_does_not_overwrite_existing_folder(folder):
    with pytest.raises(FileExistsError):
        folder.new_draft().create().publish_as((folder / "taken").create())


def test_keyed_table_keeps_latest_rows_after_log_compaction(spark, folder):
    table = KeyedTable(folder, SCHEMA, ["id"], max_batches=2)
    for batch_id, key in enumerate([None, 1, 2, 1], start=1):
        table.upsert(make_df(spark, [(key, f"batch {batch_id}")], SCHEMA), batch_id)
    assert table.log.batches() == [3, 4]
    assert_rows_equal(table.read(), [(None, "batch 1"), (1, "batch 4"), (2, "batch 3")])
    assert_rows_equal(
        table.read(matching=spark.range(1, 2), before=4), [(1, "batch 2")]
    )


def test_file_round_trip_preserves_names_and_bytes(spark, folder):
    files = {"a b/é%41.json": "[\r\n😀]", "plain.gz": "x", "empty": None}
    files_df = make_df(spark, files.items(), "file_path string, content string")
    assert write_files(files_df, folder / "odd %20 name") == {"files": 3}
    for path, content in files.items():
        assert (
            Path(folder.path, "odd %20 name", path).read_bytes()
            == (content or "").encode()
        )
    Path(folder.path, "odd %20 name", ".partial").write_text("hidden")
    actual_df = read_files(list_files(folder / "odd %20 name"), folder / "odd %20 name")
    assert_rows_equal(actual_df.drop("size"), (files | {"empty": ""}).items())
    assert list_files(folder / "absent").isEmpty()


def test_delivery_is_visible_only_after_commit_and_is_immutable(spark, folder, stop_at):
    def make_files_df(*rows: tuple):
        return make_df(spark, rows, "delivery string, file_path string, content string")

    deliveries = Deliveries(folder / "odd [name]")
    stop_at("delivery.complete")
    with pytest.raises(Stopped):
        deliveries.land(
            make_files_df(("monday", "a", "1"), ("monday", "leftover", "2"))
        )
    assert deliveries.folder.names() and deliveries.read().isEmpty()

    committed_files = [
        ("monday", "a", "3"),
        ("monday", "b/c", ""),
        ("tuesday", "a", "3"),
    ]
    assert deliveries.land(make_files_df(*committed_files)) == ["monday", "tuesday"]
    attempts = deliveries.folder.names()
    assert deliveries.land(make_files_df(("monday", "a", "4"))) == []
    assert deliveries.folder.names() == attempts
    assert_rows_equal(Deliveries(deliveries.folder).read(), committed_files)
    with pytest.raises(SparkRuntimeException, match="cannot land"):
        deliveries.land(make_files_df(("a/b", "a", "4")))


def test_write_files_rejects_path_traversal(spark, folder):
    files_df = make_df(spark, [("../escaped", "x")], "file_path string, content string")
    with pytest.raises(PythonException, match="leads out"):
        write_files(files_df, folder / "inner")


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_df,) = run_concurrently(spark, [lambda: materialize(outer_df)])
        scratch_file = Path(inner_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.is_relative_to(
            get_checkpoint_folder(spark).qualified.removeprefix("file:")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


def test_materialized_job_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    @materialized
    def double_ids(df):
        intermediate_files.extend((intermediate_df := materialize(df)).inputFiles())
        return intermediate_df.selectExpr("2 * id AS id")

    assert_rows_equal(double_ids(spark.range(2)), [(0,), (2,)])
    assert not Path(intermediate_files[0].removeprefix("file://")).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_compaction_preserves_rows_base_and_last_batch_id(spark, folder, stop_at):
    make_df(spark, [(9, "base")], SCHEMA).write.parquet((folder / "base").path)
    table = Table(folder / "table", SCHEMA, base=(folder / "base").path)
    for row in [(2, "twice"), (None, None), (2, "twice")]:
        table.append(make_df(spark, [row], SCHEMA))
    assert not table.compact(["id"], max_batches=3)
    stop_at("/table/v1")
    with pytest.raises(Stopped):
        table.compact(["id"], max_batches=2)
    assert table.batches() == [1, 2, 3]

    assert table.compact(["id"], max_batches=2) and not table.compact(
        ["id"], max_batches=1
    )
    compacted_rows = [(9, "base", 0), (2, "twice", 3), (2, "twice", 3), (None, None, 3)]
    assert_rows_equal(table.read_numbered(), compacted_rows)
    table.append(make_df(spark, [(5, "later")], SCHEMA))
    assert table.compact(["id"], max_batches=1)
    assert table.batches() == [0, 4] and table.read().count() == 5


def test_compacting_empty_batches_preserves_last_batch_id(spark, folder):
    table = Table(folder, SCHEMA)
    for batch_id in (1, 4):
        table.append(make_df(spark, [], SCHEMA), batch_id)
    assert table.compact(["id"], max_batches=1)
    assert table.last_batch() == 4 and table.read().isEmpty()
