"""Deduplicate the nodes and edges of the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, min_by, when

from starloom.operators.adjacency import replace_tables
from starloom.operators.constraints import require_none
from starloom.operators.graph import Graph
from starloom.operators.joins import skew_join
from starloom.plans.social.network import node_name, open_graph
from starloom.sources.scratch import materialize

NODE_DEDUP_KEY = ["node_label", "name"]
EDGE_DEDUP_KEY = ["src", "dst", "edge_type", "comment_text"]


def merged_nodes(nodes: DataFrame) -> DataFrame:
    """Map each duplicate user or photo to its ``survivor``, the lowest node id with the same label and name."""
    named_nodes = nodes.select(
        "node_id", "node_label", node_name().alias("name")
    ).dropna()
    survivor = when(count("*") > 1, F.min("node_id")).alias("survivor")
    duplicate_groups = named_nodes.groupBy(NODE_DEDUP_KEY).agg(survivor).dropna()
    return (
        skew_join(named_nodes, duplicate_groups, NODE_DEDUP_KEY)
        .filter("node_id != survivor")
        .select("node_id", "survivor")
    )


def deduplicate_edges(graph: Graph, survivor_map: DataFrame) -> DataFrame:
    """Remap endpoints to surviving nodes, then keep the lowest-id edge per key, with the group size as ``copies``."""
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            survivor_map.withColumnRenamed("node_id", endpoint),
            endpoint,
            "left",
            graph.hot_nodes,
        )
        edges = edges.withColumn(endpoint, coalesce("survivor", endpoint)).drop(
            "survivor"
        )
    first_values = [
        min_by(name, "edge_id").alias(name)
        for name in edges.columns
        if name not in EDGE_DEDUP_KEY
    ]
    return edges.groupBy(EDGE_DEDUP_KEY).agg(*first_values, count("*").alias("copies"))


def social_graph_dedupe(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Deduplicate users and photos by name, then deduplicate edges and return those that remain.

    The lowest id is kept. Unnamed nodes and comments with different text are not merged. The
    ``merged_nodes`` table maps each removed node to its survivor.
    """
    store, graph = open_graph(spark, input_dir, graph_dir)
    survivor_map = materialize(merged_nodes(graph.nodes))
    edges = materialize(deduplicate_edges(graph, survivor_map))
    with store.transaction() as transaction:
        nodes = graph.nodes.join(survivor_map, "node_id", "left_anti")
        replace_tables(
            transaction, nodes=nodes, edges=edges.select(graph.edges.columns)
        )
        transaction.append("merged_nodes", survivor_map)
        endpoints = transaction.read("edges").select(
            "edge_id", explode(array("src", "dst")).alias("node_id")
        )
        require_none(
            skew_join(endpoints, survivor_map, "node_id", "left_semi"),
            "Edges that end at a removed node",
        )
    return edges.select("edge_id", *EDGE_DEDUP_KEY, "copies")
