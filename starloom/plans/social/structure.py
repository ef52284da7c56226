"""Integrity checks and network analytics for the social graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
)

from starloom.functions.logic import all_matching_labels, is_true
from starloom.operators import connectivity
from starloom.operators.constraints import unique
from starloom.operators.graph import Graph, aggregate_edges
from starloom.operators.joins import skew_join
from starloom.operators.routes import shortest_hops
from starloom.operators.rows import select_as, union_all
from starloom.plans.findings import publish_findings
from starloom.plans.social.network import (
    EXAMPLE_USER,
    POSTED,
    USER,
    get_follow_pairs,
    is_photo,
    is_user,
    node_name,
    read_graph,
    target_label,
)


def _node_findings(graph: Graph) -> DataFrame:
    has_known_label = is_true(is_user() | is_photo())
    named_nodes = graph.nodes.withColumn("name", node_name())
    poster_counts = (
        aggregate_edges(graph, POSTED, is_user(), is_photo())
        .groupBy(col("dst").alias("node_id"))
        .count()
    )
    violations = {
        "unknown_label": named_nodes.filter(~has_known_label),
        "no_name": named_nodes.filter(has_known_label & col("name").isNull()),
        "shared_name": unique("node_label", "name")(named_nodes.dropna(subset="name")),
        "poster_count": named_nodes.filter(is_photo()).join(
            poster_counts.filter(col("count") == 1), "node_id", "left_anti"
        ),
    }
    return union_all(
        select_as(nodes, rule_name=lit(rule), element_id="node_id")
        for rule, nodes in violations.items()
    )


def _edge_findings(graph: Graph) -> DataFrame:
    edge_key = ["src", "dst", "edge_type"]
    edge_counts = graph.edges.groupBy(edge_key).agg(
        F.min("edge_id").alias("first"), count("*").alias("copies")
    )
    edges = skew_join(
        graph.edges, edge_counts.filter(col("copies") > 1), edge_key, "left"
    )
    for endpoint in ("src", "dst"):
        labels = select_as(
            graph.nodes,
            **{
                endpoint: "node_id",
                f"{endpoint}_label": coalesce("node_label", lit("")),
            },
        )
        edges = skew_join(edges, labels, endpoint, "left", like=graph.edges)
    is_dangling = col("src_label").isNull() | col("dst_label").isNull()
    violations = {
        "dangling": is_dangling,
        "wrong_ends": ~is_dangling
        & ~is_true((col("src_label") == USER) & (col("dst_label") == target_label())),
        "self_loop": col("src") == col("dst"),
        "parallel": col("edge_id") > col("first"),
    }
    return select_as(
        edges, rule_name=explode(all_matching_labels(violations)), element_id="edge_id"
    )


def social_graph_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report ambiguous names, photos without exactly one poster, parallel edges and invalid edge endpoints."""
    graph = read_graph(spark, input_dir)
    findings = _node_findings(graph).unionByName(_edge_findings(graph))
    return publish_findings(findings, ["rule_name"], output_dir)


def social_user_network_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each user's follower, followee, mutual follow and triangle counts and local clustering coefficient."""
    graph = read_graph(spark, input_dir)
    follows = get_follow_pairs(graph)
    degrees = (
        follows.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (user_id, neighbour, outgoing)"
        )
        .groupBy("user_id", "neighbour")
        .agg(
            bool_or(~col("outgoing")).alias("follower"),
            bool_or("outgoing").alias("followee"),
        )
        .groupBy("user_id")
        .agg(
            count_if("follower").alias("followers"),
            count_if("followee").alias("followees"),
            count_if(col("follower") & col("followee")).alias("mutuals"),
            (count("*") / 2 * (count("*") - 1)).alias("neighbour_pairs"),
        )
    )
    triangle_nodes = connectivity.triangles(follows).select(
        explode(array("a", "b", "c")).alias("user_id")
    )
    triangle_counts = triangle_nodes.groupBy("user_id").agg(
        count("*").alias("triangles")
    )
    users = graph.node_ids(is_user(), "user_id")
    stats = (
        users.join(degrees, "user_id", "left")
        .join(triangle_counts, "user_id", "left")
        .fillna(0)
    )
    return stats.withColumn(
        "clustering", try_divide("triangles", "neighbour_pairs")
    ).drop("neighbour_pairs")


def social_influence_rank(
    spark: SparkSession, input_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score every user's influence in the follow graph with PageRank."""
    graph = read_graph(spark, input_dir)
    ranks = connectivity.page_rank(
        graph.node_ids(is_user(), "id"), get_follow_pairs(graph), damping, iterations
    )
    return ranks.withColumnRenamed("id", "user_id")


def social_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each user to a weakly connected component of the follow graph."""
    graph = read_graph(spark, input_dir)
    components = connectivity.connected_components(
        graph.node_ids(is_user(), "id"), get_follow_pairs(graph)
    )
    return select_as(
        components, user_id="id", component_id="group_id", component_size="group_size"
    )


def social_follow_distance(
    spark: SparkSession, input_dir: str, user: str = EXAMPLE_USER
) -> DataFrame:
    """Compute the hop count and a shortest path from ``user`` to every user reachable through follows."""
    graph = read_graph(spark, input_dir)
    distances = shortest_hops(
        get_follow_pairs(graph), graph.node_ids(is_user(user), "id")
    )
    return select_as(distances, user_id="id", hops="hops", via_user_id="via")


def social_communities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect communities of users who mostly follow each other."""
    graph = read_graph(spark, input_dir)
    communities = connectivity.detect_communities(
        graph.node_ids(is_user(), "id"), get_follow_pairs(graph)
    )
    return select_as(
        communities, user_id="id", community_id="group_id", community_size="group_size"
    )
