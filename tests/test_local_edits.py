"""Operations on a few nodes or documents read and rewrite only the affected partitions."""

import pytest

from starloom.operators import adjacency
from starloom.operators.affinity import recommend_follows
from starloom.operators.graph import count_paths
from starloom.plans.social import accounts, changes, commands, expected_sql, repair
from starloom.plans.social.network import (
    EXAMPLE_USER,
    FOLLOWS,
    is_user,
    open_graph,
    read_graph,
)
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from tests.support.awkward import write_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
    tuples_of,
)
from tests.support.files import get_input_files, unreadable
from tests.support.plans import sum_plan_metric

TABLES = ("nodes", "edges", "in_edges")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stored")


@pytest.fixture
def pairs(spark, tmp_path):
    """Write a graph of two-node components in which user 2n posts and likes photo 2n + 1."""
    nodes = [
        (n, "Photo", None, f"{n}.jpg") if n % 2 else (n, "User", f"user{n}", None)
        for n in range(60)
    ]
    edges = [
        (n + i, n, n + 1, kind, None)
        for n in range(0, 60, 2)
        for i, kind in enumerate(["POSTED", "LIKED"])
    ]
    return write_tables(
        tmp_path / "pairs",
        social_nodes=nodes,
        social_edges=[*edges, (99, 4, 4, "", "loop")],
    )


def get_files_by_table(spark, folder):
    store = TableStore(spark, folder)
    return {table: get_input_files(store.read(table)) for table in TABLES}


def assert_edge_tables_consistent(store):
    by_source, by_target = (
        tuples_of(store.read(table), "edge_id", "src", "dst", "edge_type")
        for table in TABLES[1:]
    )
    assert adjacency.is_partitioned(store) and by_source == by_target


def test_pattern_queries_and_exports_prune_partitions(spark, pairs, folder, tmp_path):
    store = accounts.open_partitioned_graph(spark, pairs, folder)
    graph = adjacency.read_partitioned(store)
    likes_df = graph.touching(spark.range(5, 6).toDF("dst"), "LIKED")
    assert [edge.src for edge in likes_df.collect()] == [4]
    # Only one edge partition and the node should be scanned.
    assert (
        sum_plan_metric(likes_df, "Scan parquet", "numFiles")
        <= 3
        < len(store.read("in_edges").inputFiles()) / 4
    )

    partitions = {
        f"node_part={node.node_part}"
        for node in store.read("nodes").filter("node_id IN (4, 5)").collect()
    }
    edge_files = get_input_files(store.read("edges")) | get_input_files(
        store.read("in_edges")
    )
    with unreadable(file for file in edge_files if file.parent.name not in partitions):
        assert tuples_of(
            count_paths(graph, is_user("user4"), commands.likes_on_own_photos_path())
        ) == [(1,)]
        accounts.social_neighbourhood_export(
            spark, pairs, folder, str(tmp_path / "cut"), "user4", steps=5
        )
    nodes_df, edges_df = read_graph(spark, str(tmp_path / "cut"))
    assert tuples_of(nodes_df, "node_id") == [(4,), (5,)]
    assert tuples_of(edges_df) == [
        (4, 4, 5, "POSTED", None),
        (5, 4, 5, "LIKED", None),
        (99, 4, 4, "", "loop"),
    ]


def test_deleting_one_account_rewrites_only_affected_files(spark, pairs, folder):
    accounts.open_partitioned_graph(spark, pairs, folder)
    before = get_files_by_table(spark, folder)
    deleted_df = accounts.delete_accounts(spark, pairs, folder, ["user8"])
    assert tuples_of(deleted_df) == [("edge", 8), ("edge", 9), ("node", 8), ("node", 9)]
    after = get_files_by_table(spark, folder)
    assert all(
        1 <= len(before[table] - after[table]) <= 2 < len(before[table])
        for table in TABLES
    )
    assert accounts.delete_accounts(spark, pairs, folder, ["user8"]).isEmpty()
    assert get_files_by_table(spark, folder) == after


@pytest.mark.also_on("awkward+huge")
def test_bulk_account_deletion_matches_sequential_deletion(spark, tables, folder):
    nodes = read_table_rows(tables, "social_nodes")
    edges = read_table_rows(tables, "social_edges")
    names = [None, EXAMPLE_USER, EXAMPLE_USER, *[f"user{n}" for n in range(12)]]
    users = {
        node["node_id"]: node["user_name"]
        for node in nodes
        if node["node_label"] == "User"
    }
    deleted_users = {
        user for user, name in users.items() if name is not None and name in names
    }
    posts = [
        edge for edge in edges if edge["edge_type"] == "POSTED" and edge["src"] in users
    ]
    photos = {post["dst"] for post in posts if post["src"] in deleted_users}
    photos -= {post["dst"] for post in posts if post["src"] not in deleted_users}
    deleted = deleted_users | photos.intersection(
        node["node_id"] for node in nodes if node["node_label"] == "Photo"
    )

    accounts.delete_accounts(spark, tables, folder, names)
    store, graph = open_graph(spark, tables, folder)
    assert_same_rows(
        graph.nodes.drop("request_id"),
        [node for node in nodes if node["node_id"] not in deleted],
    )
    assert_same_rows(
        graph.edges.drop("request_id"),
        [edge for edge in edges if not {edge["src"], edge["dst"]} & deleted],
    )
    assert_edge_tables_consistent(store)


def test_commands_return_same_results_on_partitioned_graph(spark, tables, folder):
    graphs = adjacency.read_partitioned(
        accounts.open_partitioned_graph(spark, tables, folder)
    ), read_graph(spark, tables)
    actual, expected = (
        tuples_of(recommend_follows(graph, is_user(EXAMPLE_USER), FOLLOWS, is_user()))
        for graph in graphs
    )
    assert actual == expected
    assert_matches_sql(
        commands.social_script_run(spark, tables, folder),
        tables,
        expected_sql.SCRIPT_ANSWERS,
    )
    assert_edge_tables_consistent(TableStore(spark, folder))


def test_bulk_jobs_preserve_partitioning(spark, tables, folder):
    accounts.open_partitioned_graph(spark, tables, folder)
    added_df, expected_df = (
        changes.social_graph_build(spark, tables, target) for target in (folder, None)
    )
    assert_same_rows(added_df, collect_rows(expected_df))
    repair.social_graph_dedupe(spark, tables, folder)
    assert_edge_tables_consistent(TableStore(spark, folder))
