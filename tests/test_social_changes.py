"""Compare bulk graph updates with the same requests applied sequentially."""

from collections import Counter

import pytest

from starloom.plans.social import changes, repair
from starloom.sources.store import TableStore
from starloom.streaming.social import COUNTER_SPECS, social_request_stream
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    tuples_of,
)
from tests.support.one_by_one import apply_graph_requests, sort_requests


def replay_requests(tables):
    return apply_graph_requests(
        tables, sort_requests(read_table_rows(tables, "social_requests"))
    )


def assert_ids_are_unique(store):
    for table, id_col in (("nodes", "node_id"), ("edges", "edge_id")):
        ids = tuples_of(store.read(table), id_col)
        assert len(ids) == len(set(ids))


def test_replay_matches_sequential_reference_and_is_idempotent(spark, tables, tmp_path):
    nodes, edges = replay_requests(tables)
    names = {node_id: node["name"] for node_id, node in nodes.items()}
    expected = [
        {
            **edge,
            "stored_edge_id": edge["edge_id"],
            "src_name": names.get(edge["src"]),
            "dst_name": names.get(edge["dst"]),
        }
        for edge in edges
    ]
    for _ in range(2):
        assert_same_rows(
            changes.social_request_replay(spark, tables, str(tmp_path)), expected
        )
    assert_ids_are_unique(TableStore(spark, str(tmp_path)))


def test_streaming_counters_match_final_graph_counts(spark, tables):
    nodes, edges = replay_requests(tables)
    counts = Counter(
        (edge[endpoint], edge["edge_type"], endpoint)
        for edge in edges
        for endpoint in ("src", "dst")
    )
    expected = [
        {
            "stored_node_id": node_id if node["request_id"] is None else None,
            "request_id": node["request_id"],
            "user_name": node["name"],
            **{name: counts[(node_id, *spec)] for name, spec in COUNTER_SPECS.items()},
        }
        for node_id, node in nodes.items()
        if node["label"] == "User"
    ]
    assert_same_rows(social_request_stream(spark, tables), expected)


@pytest.mark.also_on("awkward+huge")
def test_build_adds_all_nodes_before_any_edge(spark, tables, tmp_path):
    requests = read_table_rows(tables, "social_requests")
    ordered_requests = [
        request
        for kind in ("add_user", "add_photo", "add_edge")
        for request in requests
        if request["request_kind"] == kind
    ]
    nodes, edges = apply_graph_requests(tables, ordered_requests)
    expected = [
        (node["request_id"], node["label"], node["name"], None, None)
        for node in nodes.values()
    ]
    expected += [
        (
            edge["request_id"],
            edge["edge_type"],
            edge["comment_text"],
            edge["src"],
            edge["dst"],
        )
        for edge in edges
    ]

    added = collect_rows(changes.social_graph_build(spark, tables, str(tmp_path)))
    id_map = {
        row["new_id"]: ("new", row["request_id"]) for row in added if row["src"] is None
    }
    actual = [
        (
            row["request_id"],
            row["kind"],
            row["content"],
            *(id_map.get(row[col], row[col]) for col in ("src", "dst")),
        )
        for row in added
    ]
    assert Counter(actual) == Counter(row for row in expected if row[0] is not None)
    assert_ids_are_unique(TableStore(spark, str(tmp_path)))

    noop_ids = {request["request_id"] for request in ordered_requests} - {
        row["request_id"] for row in added
    }
    assert tuples_of(
        TableStore(spark, str(tmp_path)).read("fruitless_requests"), "request_id"
    ) == sorted(zip(noop_ids))


def test_unfollow_all_is_idempotent(spark, tables_named, tmp_path):
    tables = tables_named("awkward")
    folder = str(tmp_path)
    remaining_count = changes.social_unfollow_all(spark, tables, folder).count()
    deleted_count = len(read_table_rows(tables, "social_edges")) - remaining_count
    assert deleted_count > 0
    assert TableStore(spark, folder).get("last_unfollow") == {
        "edges_deleted": deleted_count
    }
    changes.social_unfollow_all(spark, tables, folder)
    assert TableStore(spark, folder).get("last_unfollow") == {"edges_deleted": 0}


def test_editing_comments_updates_only_comment_text(spark, tables_named, tmp_path):
    tables = tables_named("awkward")
    folder = str(tmp_path)
    new_texts = dict(
        tuples_of(
            changes.social_edit_comments(spark, tables, folder), "edge_id", "new_text"
        )
    )
    assert new_texts
    expected = [
        {**edge, "comment_text": new_texts.get(edge["edge_id"], edge["comment_text"])}
        for edge in read_table_rows(tables, "social_edges")
    ]
    assert_same_rows(
        TableStore(spark, folder).read("edges").drop("request_id"), expected
    )


def test_second_build_returns_only_new_rows_and_replay_treats_built_edges_as_existing(
    spark, tables_named, tmp_path
):
    tables = tables_named("awkward")
    folder = str(tmp_path)
    first_df, second_df = (
        changes.social_graph_build(spark, tables, folder) for _ in range(2)
    )
    assert (
        first_df.filter("src IS NULL").count()
        == second_df.filter("src IS NULL").count()
    )
    assert (
        first_df.select("kind", "new_id")
        .intersect(second_df.select("kind", "new_id"))
        .isEmpty()
    )

    built_likes_df = (
        TableStore(spark, folder).read("edges").filter("edge_type = 'LIKED'")
    )
    likes_df = changes.social_request_replay(spark, tables, folder).filter(
        "edge_type = 'LIKED'"
    )
    assert tuples_of(
        likes_df.filter("request_id IS NULL"), "stored_edge_id"
    ) == tuples_of(built_likes_df, "edge_id")
    assert likes_df.filter("(request_id IS NULL) = (stored_edge_id IS NULL)").isEmpty()


def test_graph_deduplication_is_idempotent(spark, tables_named, tmp_path):
    tables = tables_named("awkward")
    folder = str(tmp_path)
    states = []
    for _ in range(2):
        repair.social_graph_dedupe(spark, tables, folder)
        states.append(
            [
                tuples_of(TableStore(spark, folder).read(name))
                for name in ("nodes", "merged_nodes", "edges")
            ]
        )
    nodes, merged_nodes, _ = states[0]
    assert states[0] == states[1]
    assert merged_nodes and len(nodes) + len(merged_nodes) == len(
        read_table_rows(tables, "social_nodes")
    )
