"""Connected components, PageRank, triangles and community detection.

Inputs are ``edges`` (src, dst) between nodes with a bigint ``id``. Each iteration is materialized
to truncate the lineage, so plans stay short and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from starloom.operators.joins import (
    HotKeySource,
    find_hot_keys,
    join_lookups,
    repeated_join,
    force_shuffle_join,
    skew_join,
)
from starloom.operators.layout import materialize_if_large
from starloom.operators.rows import select_as
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Percentage of nodes allowed to change label per iteration. Updating all at once could make labels oscillate forever.
MOVING_PERCENT = 70
# Early stopping: converged once modularity improves by less than LEAST_RISE over PATIENCE iterations.
LEAST_RISE, PATIENCE = 0.001, 3
# Modularity is summed in fixed point (millionths of a unit of edge weight), so it does not depend on row order.
PRECISION = 1_000_000


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges as ``high`` and ``low`` ids, without self-loops."""
    pairs = select_as(edges, high=greatest("src", "dst"), low=least("src", "dst"))
    return pairs.filter(col("high") != col("low")).distinct()


def _add_group_columns(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``group_id`` (the group's minimum id) and ``group_size``. A missing label defaults to the node's id."""
    labelled = nodes.join(labels, "id", "left").withColumn(
        "label", coalesce("label", "id")
    )
    groups = labelled.groupBy("label").agg(
        F.min("id").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(labelled, groups, "label", "left", like=labels).drop("label")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's component as ``group_id`` and ``group_size``, ignoring edge direction."""
    return _add_group_columns(nodes, compute_component_labels(edges))


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each connected ``id`` with its component's minimum id as ``label``, omitting the minimum node itself.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centered on its minimum node. The
    edge count never grows, and each iteration halves the length of a chain.
    """
    pairs = materialize(to_undirected_edges(edges))
    changed = True
    while changed:
        previous_pairs = pairs
        large_star_pairs = materialize_if_large(_large_star(pairs))
        pairs, metrics = materialize_with_metrics(
            _small_star(large_star_pairs), moved=bool_or("moved")
        )
        changed = metrics["moved"]
        release_materialized(previous_pairs, large_star_pairs)
    return select_as(pairs, id="high", label="low")


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbors to the minimum of the node and its neighbors."""
    min_neighbors = pairs.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_join(pairs, min_neighbors, "low", "left")
    return select_as(
        joined, "high", low=coalesce("lowest", "low"), moved=col("lowest").isNotNull()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbors to its minimum neighbor."""
    min_neighbors = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
    is_rewired = col("low") != col("lowest")
    return (
        skew_join(pairs, min_neighbors, "high", "left")
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(col("moved") | is_rewired).alias("moved"))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Add each node's PageRank ``score``. ``edges`` must be distinct; dangling nodes' scores are redistributed evenly.

    A score is a uniform base score plus the damped inflow from incoming edges. Scores sum to 1, so
    the base score is derived from the total inflow, which is collected while materializing the inflows.
    """
    num_nodes = max(nodes.count(), 1)
    out_weights = edges.groupBy("src").agg((damping / count("*")).alias("share"))
    weighted_edges = materialize(
        skew_join(edges.select("src", "dst"), out_weights, "src")
    )
    base_score = 1 / num_nodes
    inflows = select_as(nodes, "id", inflow=lit(0.0)).limit(0)
    inflow = coalesce("inflow", lit(0.0))
    with repeated_join(weighted_edges, "src") as join_edges:
        for _ in range(iterations):
            next_inflows = (
                join_edges(inflows.withColumnRenamed("id", "src"), "left")
                .groupBy(col("dst").alias("id"))
                .agg(F.sum(col("share") * (base_score + inflow)).alias("inflow"))
            )
            previous_inflows, (inflows, metrics) = inflows, materialize_with_metrics(
                next_inflows, total=F.sum("inflow")
            )
            release_materialized(previous_inflows)
            base_score = (1 - (metrics["total"] or 0.0)) / num_nodes
    release_materialized(weighted_edges)
    return select_as(
        nodes.join(inflows, "id", "left"), *nodes.columns, score=base_score + inflow
    )


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Return each undirected edge once, directed from its lower-degree to its higher-degree endpoint."""
    pairs = materialize_if_large(to_undirected_edges(edges))
    degrees = (
        pairs.select(explode(array("high", "low")).alias("id")).groupBy("id").count()
    )
    rank_lookups = [
        (
            select_as(
                degrees, **{endpoint: "id", f"{endpoint}_rank": struct("count", "id")}
            ),
            endpoint,
        )
        for endpoint in pairs.columns
    ]
    min_rank = least("high_rank", "low_rank")
    max_rank = greatest("high_rank", "low_rank")
    return materialize(
        select_as(
            join_lookups(pairs, rank_lookups), src=min_rank["id"], dst=max_rank["id"]
        )
    )


def _find_triangles(oriented_edges: DataFrame) -> DataFrame:
    src_neighbors = oriented_edges.groupBy("src").agg(
        collect_list("dst").alias("above")
    )
    dst_neighbors = select_as(src_neighbors, dst="src", beyond="above")
    joined = skew_join(
        src_neighbors.withColumn("dst", explode("above")),
        dst_neighbors,
        "dst",
        like=oriented_edges,
    )
    return select_as(
        joined, a="src", b="dst", c=explode(array_intersect("above", "beyond"))
    )


def triangles(edges: DataFrame) -> DataFrame:
    """Return each triangle of the undirected graph once, as ``a``, ``b``, ``c``.

    Edges are directed towards the higher-degree endpoint, so hubs have few outgoing edges and no
    adjacency list is longer than ``sqrt(2 * num_edges)``.
    """
    return _find_triangles(_orient_edges_by_degree(edges))


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's community as ``group_id`` and ``group_size``.

    Nodes repeatedly move to the neighboring community with the highest modularity gain, until no move
    helps or modularity plateaus. Integer weights and hash-based update scheduling make this deterministic.
    """
    weighted_edges, metrics = materialize_with_metrics(
        _build_weighted_edges(edges), total=F.sum("weight")
    )
    total_weight = metrics["total"] or 1
    modularities = []
    get_hot_keys = cache(lambda: find_hot_keys(weighted_edges, ["dst"]).pieces)
    strengths = weighted_edges.groupBy("src").agg(F.sum("weight").alias("strength"))
    best_labels = labels = materialize(strengths.withColumn("label", col("src")))
    with repeated_join(weighted_edges, "src") as join_edges:
        while True:
            updates = _compute_label_updates(
                join_edges, get_hot_keys, labels, total_weight, turn=len(modularities)
            )
            next_labels, metrics = materialize_with_metrics(
                updates, restless=bool_or("restless"), fit=F.sum("fit")
            )
            modularities.append(float(metrics["fit"] or 0) / PRECISION / total_weight)
            best_labels, stale_labels = (
                (labels, best_labels)
                if modularities[-1] == max(modularities)
                else (best_labels, labels)
            )
            if stale_labels is not best_labels:
                release_materialized(stale_labels)
            if (
                not metrics["restless"]
                or max(modularities)
                < max(modularities[:-PATIENCE], default=-1.0) + LEAST_RISE
            ):
                break
            labels = next_labels
    release_materialized(next_labels, weighted_edges)
    return _add_group_columns(nodes, select_as(best_labels, "label", id="src"))


def _compute_label_updates(
    join_edges: Callable[..., DataFrame],
    hot_keys: HotKeySource,
    labels: DataFrame,
    total_weight: int,
    turn: int,
) -> DataFrame:
    """Return each node's next ``label``, whether a move would help (``restless``) and its modularity term (``fit``).

    Broadcast joins are disabled because they would send all nodes through the driver several times per iteration.
    """
    volumes = labels.groupBy("label").agg(F.sum("strength").alias("volume"))
    is_self_loop = col("src") == col("dst")
    candidates = (
        join_edges(
            force_shuffle_join(
                skew_join(
                    labels.select("src", "label"), volumes, "label", may_broadcast=False
                )
            )
        )
        .groupBy(col("dst").alias("node"), "label", "volume")
        .agg(F.sum("weight").alias("weight"), bool_or(is_self_loop).alias("own"))
    )
    candidates = skew_join(
        candidates,
        select_as(labels, "strength", node="src"),
        "node",
        like=hot_keys,
        may_broadcast=False,
    )
    is_current = col("own")
    strength = col("strength")
    gain = col("weight") - strength / total_weight * (
        col("volume") - when(is_current, strength).otherwise(0)
    )
    skip_update = is_current & (
        pmod(xxhash64("node", lit(turn)), lit(100)) >= MOVING_PERCENT
    )
    modularity_term = floor(
        PRECISION * (col("weight") - strength / total_weight * col("volume"))
    ).cast("decimal(28)")
    return candidates.groupBy(col("node").alias("src"), "strength").agg(
        min_by("label", struct(~skip_update, -gain, ~is_current, "label")).alias(
            "label"
        ),
        (F.max(gain) > F.max(when(is_current, gain))).alias("restless"),
        F.max(when(is_current, modularity_term)).alias("fit"),
    )


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions with a ``weight``, plus zero-weight self-loops.

    An edge's weight is one plus the number of triangles containing it. The self-loops keep each
    node's current label among its candidates.
    """
    oriented_edges = _orient_edges_by_degree(edges)
    triangle_edges = _find_triangles(oriented_edges).selectExpr(
        "stack(3, a, b, a, c, b, c) AS (src, dst)"
    )
    weighted_edges = (
        oriented_edges.unionByName(triangle_edges)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    stack_expr = "stack(4, src, dst, weight, dst, src, weight, src, src, 0L, dst, dst, 0L) AS (src, dst, weight)"
    return weighted_edges.selectExpr(stack_expr).distinct()
