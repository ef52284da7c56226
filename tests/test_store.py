"""Tests for the table store, scratch storage and document reader."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from starloom.sources import store as store_module
from starloom.sources.documents import read_documents
from starloom.sources.scratch import materialize, release_materialized, scratch_dir
from starloom.sources.store import (
    DELETED,
    TableStore,
    load_table,
    publish_tables,
    save_table,
)
from tests.support.compare import tuples_of


@pytest.fixture
def store(spark, tmp_path):
    return publish_tables(
        spark, str(tmp_path), items=spark.range(3).withColumn("label", lit("old"))
    )


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(RuntimeError), store.transaction() as transaction:
        transaction.replace_all(
            items=store.read("items").filter("id > 1"), others=spark.range(1)
        )
        assert transaction.read("items").count() == 1
        raise RuntimeError("stopped")
    reopened = TableStore(spark, store.root)
    assert reopened.read("items").count() == 3
    assert not reopened.has("others")


def test_concurrent_commit_of_same_version_is_rejected(store):
    first = store.transaction()
    second = store.transaction()
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_append_rejects_schema_mismatch(spark, store):
    with pytest.raises(ValueError, match="has columns"):
        store.transaction().append("items", spark.range(1).withColumn("label", lit(1)))


def test_schema_evolution_preserves_rows_and_rejects_type_conflict(store):
    with store.transaction() as transaction:
        for _ in range(2):
            transaction.widen("items", {"weight": "int"})
        with pytest.raises(ValueError, match="exists as int"):
            transaction.widen("items", {"weight": "string"})
    assert store.read("items").dtypes[-1] == ("weight", "int")
    assert tuples_of(store.read("items")) == [(n, "old", None) for n in range(3)]


def test_latest_upsert_wins_before_and_after_merging_pending_upserts(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    expected = dict.fromkeys(range(3), "old")
    for changes in (
        {0: "a", 1: None, 5: "a"},
        {0: "b", 1: "b", 5: None},
        {2: None},
        {2: "d", 0: None},
    ):
        changes_df = spark.createDataFrame(
            list(changes.items()), "id bigint, label string"
        )
        with store.transaction() as transaction:
            transaction.upsert(
                "items", changes_df.withColumn(DELETED, col("label").isNull()), ["id"]
            )
        expected = {key: label for key, label in (expected | changes).items() if label}
        assert tuples_of(store.read("items")) == sorted(expected.items())


def test_save_modes(spark, tmp_path):
    df = spark.range(4).withColumn("side", col("id") % 2)
    path = str(tmp_path)
    assert save_table(df, path, partition_by=["side"]).dtypes == df.dtypes
    with pytest.raises(FileExistsError):
        save_table(df, path)
    assert save_table(df, path, "append").count() == 8
    assert tuples_of(
        save_table(load_table(spark, path).filter("id = 3"), path, "replace")
    ) == [(3, 1), (3, 1)]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(cluster, "table")


def test_read_documents_parses_multiline_json_array(spark, tmp_path):
    (tmp_path / "docs.json").write_text(
        '[\n {"n": 1, "tags": []},\n {"n": 2,\n  "tags": ["b", null, "a"]},\n {"n": 3}\n]'
    )
    docs_df = read_documents(
        spark, str(tmp_path), "n bigint, tags array<string>", multi_line=True
    )
    assert tuples_of(docs_df) == [(1, []), (2, ["b", None, "a"]), (3, None)]


def test_route_writes_to_unpartitioned_and_partitioned_tables(spark, store):
    df = spark.range(3, 9).withColumns({"label": lit("new"), "side": col("id") % 2})
    with store.transaction() as transaction:
        transaction.replace("sided", df.select("id", "side").filter("id = 3"), ["side"])
        transaction.declare("unused", df.schema)
        row_counts = transaction.route(
            df, {"items": df.id < 5, "sided": df.id > 6, "unused": df.id < 0}
        )
    assert row_counts == {"rows": 4, "items": 2, "sided": 2, "unused": 0}
    assert tuples_of(store.read("items"))[2:] == [(2, "old"), (3, "new"), (4, "new")]
    assert tuples_of(store.read("sided")) == [(3, 1), (7, 1), (8, 0)]
    assert store.read("unused").isEmpty()


def test_release_materialized_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    scratch_path = Path(scratch_df.inputFiles()[0].removeprefix("file:")).parent
    release_materialized(source_df, scratch_df.filter("id > 0"))
    assert source_df.count() == scratch_df.count() == 3
    release_materialized(scratch_df)
    assert not scratch_path.exists()


def test_large_partitioned_write_creates_one_file_per_small_partition(
    spark, store, as_if_huge
):
    with store.transaction() as transaction:
        transaction.replace(
            "sided",
            spark.range(0, 900, numPartitions=9).withColumn("side", col("id") % 3),
            ["side"],
        )
    assert len(store.read("sided").inputFiles()) == 3
