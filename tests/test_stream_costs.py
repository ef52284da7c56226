"""Tests that a micro-batch reads and rewrites only the affected partitions and files of the stored tables."""

import json

import pytest
from pyspark.sql.functions import col, lit

from starloom.plans.social import accounts
from starloom.plans.social.live import (
    COUNTER_SPECS,
    NAMED_NODES,
    NODE_COUNTERS,
    apply_requests,
    prepare_graph,
)
from starloom.plans.social.network import open_graph
from starloom.sources import store as store_module
from starloom.sources.keyed import KEY_PARTITION_COLUMN, KeyedTable
from starloom.sources.store import DELETED, TableStore, publish_tables
from starloom.sources.tables import SCHEMAS
from starloom.streaming.hotels import VERSIONS_TABLE, keep_collection_current
from starloom.streaming.runner import read_inbox_stream
from starloom.streaming.social import keep_graph_current, social_request_stream
from tests.support.awkward import write_tables
from tests.support.compare import tuples_of
from tests.support.files import get_input_files, unreadable


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def ring(tmp_path):
    """Write a ring graph of 40 users who each follow the next user and comment on the same photo."""
    nodes = [
        *[(n, "User", f"user{n}", None) for n in range(40)],
        (40, "Photo", None, "ring.jpg"),
    ]
    follows = [(n, n, (n + 1) % 40, "FOLLOWS", None) for n in range(40)]
    comments = [(100 + n, n, 40, "COMMENTED", "old") for n in range(40)]
    return write_tables(
        tmp_path / "ring", social_nodes=nodes, social_edges=follows + comments
    )


def stage_and_read_arrivals(spark, inbox, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode(
        "append"
    ).parquet(inbox)
    return read_inbox_stream(spark, inbox, table)


def make_request(request_id, kind, user, edge_type=None, target=None, text=None):
    return request_id, 1, None, kind, user, edge_type, target, text


def get_unmatched_partition_files(store, table, partition_col, condition):
    """Return the files of all partitions in which no row matches the condition."""
    matched_dirs = {
        f"{partition_col}={value}"
        for (value,) in tuples_of(store.read(table).filter(condition), partition_col)
    }
    return {
        file
        for file in get_input_files(store.read(table))
        if file.parent.name not in matched_dirs
    }


@pytest.mark.parametrize("size", ["small", "huge"])
def test_merging_upserts_rewrites_only_files_with_matching_keys(
    spark, folder, request, size
):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    store = publish_tables(
        spark,
        folder,
        items=spark.range(0, 60, numPartitions=6).withColumn("label", lit("old")),
    )
    files_before, expected = get_input_files(store.read("items")), dict.fromkeys(
        range(60), "old"
    )
    with store.transaction() as transaction:
        for changes in ({3: "a", 70: "a", 71: "a"}, {3: "b", 25: None, 71: None}):
            changes_df = spark.createDataFrame(
                list(changes.items()), "id bigint, label string"
            )
            transaction.upsert(
                "items", changes_df.withColumn(DELETED, col("label").isNull()), ["id"]
            )
            expected = {
                key: label for key, label in (expected | changes).items() if label
            }
        transaction.settle("items")
        assert get_input_files(TableStore(spark, folder).read("items")) == files_before
    assert len(files_before - get_input_files(store.read("items"))) == 2
    assert tuples_of(store.read("items")) == sorted(expected.items())


def test_keyed_table_lookup_and_merge_prune_partitions(spark, folder):
    table = KeyedTable("items", "id")
    store = TableStore(spark, folder)
    with store.transaction() as transaction:
        table.replace(transaction, spark.range(100).withColumn("label", lit("old")))
    with unreadable(
        get_unmatched_partition_files(store, "items", KEY_PARTITION_COLUMN, "id = 7")
    ), store.transaction() as transaction:
        for label in ("newer", "newest"):
            table.upsert(transaction, spark.range(7, 8).withColumn("label", lit(label)))
        keys_df = spark.sql("SELECT explode(array(7, 7, NULL)) AS id")
        assert tuples_of(table.lookup(transaction, keys_df)) == [(7, "newest")]
        assert table.lookup(transaction, keys_df.filter("id IS NULL")).isEmpty()
        transaction.settle("items")
    assert tuples_of(table.read(store)) == [
        (n, "newest" if n == 7 else "old") for n in range(100)
    ]


def test_late_export_check_reads_only_matching_version_partitions(spark, folder, inbox):
    def make_export(feed_id, hotel_id, name):
        return (
            feed_id,
            1,
            None,
            json.dumps(
                {
                    "_id": {"$oid": f"{hotel_id:024x}"},
                    "hotel_id": hotel_id,
                    "hotel_name": name,
                }
            ),
        )

    def merge_exports(*exports):
        keep_collection_current(
            stage_and_read_arrivals(spark, inbox, "hotel_feed", exports),
            folder,
            f"{folder}/_progress",
        )
        return TableStore(spark, folder)

    store = merge_exports(
        *[make_export(100 + hotel_id, hotel_id, "first") for hotel_id in range(40)]
    )
    unrelated_files = get_unmatched_partition_files(
        store, VERSIONS_TABLE.name, KEY_PARTITION_COLUMN, "feed_id IN (103, 104)"
    )
    with unreadable(unrelated_files | get_input_files(store.read("hotels"))):
        store = merge_exports(make_export(1, 3, "older"), make_export(200, 4, "newer"))
    expected = [
        (hotel_id, "newer" if hotel_id == 4 else "first") for hotel_id in range(40)
    ]
    assert (
        unrelated_files
        and tuples_of(store.read("hotels"), "hotel_id", "hotel_name") == expected
    )


def test_requests_read_only_partitions_of_referenced_nodes(spark, ring, folder, inbox):
    store, graph = open_graph(spark, ring, folder)
    prepare_graph(store, graph)
    unrelated_file_sets = [
        get_input_files(store.read("nodes")),
        get_input_files(store.read("in_edges")),
        get_unmatched_partition_files(store, "edges", "node_part", "src = 3"),
        get_unmatched_partition_files(
            store,
            NAMED_NODES.name,
            KEY_PARTITION_COLUMN,
            "name IN ('user3', 'user9', 'ring.jpg')",
        ),
        get_unmatched_partition_files(
            store, NODE_COUNTERS.name, KEY_PARTITION_COLUMN, "node_id IN (3, 4, 9, 40)"
        ),
    ]
    requests = [
        make_request(1, "unfollow_all", "user3"),
        make_request(2, "add_edge", "user3", "FOLLOWS", "user9"),
        make_request(3, "edit_comment", "user3", None, "ring.jpg", "new"),
    ]
    with unreadable(set().union(*unrelated_file_sets)):
        keep_graph_current(
            stage_and_read_arrivals(spark, inbox, "social_requests", requests),
            folder,
            f"{folder}/_progress",
        )

    store = TableStore(spark, folder)
    assert all(unrelated_file_sets)
    assert tuples_of(store.read("edges").filter("src = 3"), "dst", "comment_text") == [
        (9, None),
        (40, "new"),
    ]
    assert tuples_of(store.read("in_edges").filter("dst IN (4, 9)"), "src", "dst") == [
        (3, 9),
        (8, 9),
    ]
    counters_df = NODE_COUNTERS.read(store).filter("node_id IN (3, 4, 9)")
    assert tuples_of(counters_df, "node_id", "follows_out", "follows_in") == [
        (3, 1, 1),
        (4, 1, 0),
        (9, 1, 2),
    ]


def test_stream_picks_up_external_changes_between_runs(
    spark, ring, folder, inbox, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 1)
    first_batch = [
        make_request(1, "add_user", "late"),
        make_request(2, "add_edge", "late", "FOLLOWS", "user5"),
    ]
    stage_and_read_arrivals(spark, inbox, "social_requests", first_batch)
    social_request_stream(spark, ring, folder, inbox)

    accounts.delete_accounts(spark, ring, folder, ["user5"])
    with pytest.raises(RuntimeError, match="has changed"):
        apply_requests(
            TableStore(spark, folder).transaction(), spark.read.parquet(inbox)
        )

    second_batch = [
        make_request(n, "add_edge", "late", "FOLLOWS", f"user{n}") for n in (5, 7)
    ]
    stage_and_read_arrivals(spark, inbox, "social_requests", first_batch + second_batch)
    users_df = social_request_stream(spark, ring, folder, inbox)
    expected = {
        f"user{n}": (int(n != 4), {6: 0, 7: 2}.get(n, 1), 0, 0, 1)
        for n in range(40)
        if n != 5
    }
    expected["late"] = (1, 0, 0, 0, 0)
    assert tuples_of(users_df, "user_name", *COUNTER_SPECS) == sorted(
        (name, *counts) for name, counts in expected.items()
    )
