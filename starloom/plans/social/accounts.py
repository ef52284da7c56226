"""Account-level jobs on a stored graph. Cost scales with the selected accounts, not with the graph size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators import adjacency
from starloom.operators.constraints import require_none
from starloom.operators.graph import (
    EDGE_IDS,
    Graph,
    find_edges_by_endpoint,
    find_incident_edges,
    neighbourhood,
)
from starloom.operators.joins import skew_join
from starloom.operators.rows import select_as
from starloom.plans.social.network import (
    EXAMPLE_USER,
    POSTED,
    is_photo,
    is_user,
    open_graph,
    read_graph,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize, materialize_with_metrics, scratch_dir
from starloom.sources.store import DELETED, TableStore


def open_partitioned_graph(
    spark: SparkSession, input_dir: str, graph_dir: str | None
) -> TableStore:
    """Open the graph store, writing the partitioned adjacency layout on first use. Other jobs preserve that layout."""
    store, graph = open_graph(spark, input_dir, graph_dir)
    if not adjacency.is_partitioned(store):
        with store.transaction() as transaction:
            adjacency.write_partitioned(transaction, graph)
    return store


def elements(graph: Graph) -> DataFrame:
    """Union nodes and edges, keyed by ``element_kind`` and ``element_id``; columns of the other kind are null."""
    nodes, edges = (
        df.select(lit(kind).alias("element_kind"), "*").withColumnRenamed(
            f"{kind}_id", "element_id"
        )
        for kind, df in zip(("node", "edge"), graph)
    )
    return nodes.unionByName(edges, allowMissingColumns=True)


def delete_users(store: TableStore, names: DataFrame) -> DataFrame:
    """Delete the users with the given ``user_name`` values in one commit, and return the deleted :func:`elements`.

    The delete cascades to their photos, unless a remaining user also posted them, and to all edges incident
    to a deleted node. All users sharing a listed name are deleted. Unmatched names are ignored.
    """
    graph = adjacency.read_partitioned(store)
    users = skew_join(
        graph.nodes.filter(is_user()),
        names.select("user_name").distinct(),
        "user_name",
        "left_semi",
    )
    users, user_metrics = materialize_with_metrics(select_as(users, src="node_id"))
    if not user_metrics["rows"]:
        return elements(Graph(users.toDF("node_id"), users.toDF("edge_id")))

    photos = materialize(
        find_edges_by_endpoint(graph, POSTED, users, is_photo())
        .select("dst")
        .distinct()
    )
    retained_photos = skew_join(
        find_edges_by_endpoint(graph, POSTED, photos, is_user()),
        users,
        "src",
        "left_anti",
    ).select("dst")
    nodes = materialize(
        users.union(photos.join(retained_photos.distinct(), "dst", "left_anti")).toDF(
            "node_id"
        )
    )
    edges = materialize(find_incident_edges(graph, nodes).distinct())
    with store.transaction() as transaction:
        run_in_parallel(
            store.spark,
            partial(adjacency.remove_nodes, transaction, nodes),
            partial(
                adjacency.change_edges,
                transaction,
                graph,
                edges.withColumn(DELETED, lit(True)),
            ),
        )
        require_none(
            find_incident_edges(adjacency.read_partitioned(transaction), nodes),
            "Edges at a deleted node",
        )
        transaction.report(
            "last_deletion",
            users=user_metrics["rows"],
            nodes=nodes.count(),
            edges=edges.count(),
        )
    return elements(Graph(nodes, edges.select("edge_id")))


def delete_accounts(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    names: Sequence[str] = (),
) -> DataFrame:
    """Delete accounts, their photos and their relationships from the stored graph; return the deleted elements.

    Only files that contain a deleted row are rewritten. The superseded files still contain the deleted
    data until they are removed; use ``list_unused_files`` to find them.
    """
    names_df = spark.createDataFrame(
        pa.table({"user_name": pa.array(names, pa.string())})
    )
    return delete_users(open_partitioned_graph(spark, input_dir, graph_dir), names_df)


def social_neighbourhood_export(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    output_dir: str | None = None,
    user: str = EXAMPLE_USER,
    steps: int = 2,
) -> DataFrame:
    """Export the subgraph induced by all nodes within ``steps`` hops of a user.

    The subgraph is written to ``output_dir`` as two new tables, so that directory can be the input of any
    other graph job. Returns its nodes, with their shortest distance in ``hops``, and its edges.
    """
    graph = adjacency.read_partitioned(
        open_partitioned_graph(spark, input_dir, graph_dir)
    )
    nodes, edges = (
        df.drop("request_id") for df in neighbourhood(graph, is_user(user), steps)
    )
    output_dir = output_dir or scratch_dir(spark, "neighbourhood")
    run_in_parallel(
        spark,
        partial(nodes.drop("hops").write.parquet, f"{output_dir}/social_nodes.parquet"),
        partial(edges.write.parquet, f"{output_dir}/social_edges.parquet"),
    )
    edges = read_graph(spark, output_dir).edges.select(
        *EDGE_IDS, "edge_type", "comment_text"
    )
    return elements(
        Graph(
            nodes.select("node_id", "hops", "node_label", "user_name", "filename"),
            edges,
        )
    )
