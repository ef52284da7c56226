"""User similarity and recommendations over ``follows``: distinct (src, dst) pairs without self-loops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
)

from starloom.operators.graph import Graph, find_links_by_endpoint
from starloom.operators.joins import fanout_join, mark_matches, skew_join
from starloom.operators.layout import materialize_if_large, spread
from starloom.operators.ordering import rank_in_groups
from starloom.operators.rows import select_as
from starloom.sources.scratch import materialize

PAIR_KEYS = ["user_id", "candidate_id"]
# 2**12 registers give a standard error of 1.6%.
SKETCH_PRECISION = 12


def join_on_shared_followee(
    user_follows: DataFrame, peer_follows: DataFrame
) -> DataFrame:
    """Return one (user_id, peer) row for each followee that the user and the peer have in common."""
    return fanout_join(
        select_as(user_follows, "dst", user_id="src"),
        select_as(peer_follows, "dst", peer="src"),
        "dst",
    ).drop("dst")


def exclude_already_followed(candidates: DataFrame, follows: DataFrame) -> DataFrame:
    """Drop (user_id, candidate_id) rows where the candidate is the user or is already followed by them."""
    followed = select_as(follows, user_id="src", candidate_id="dst")
    return candidates.filter(col("user_id") != col("candidate_id")).join(
        followed, PAIR_KEYS, "left_anti"
    )


def find_co_followers(
    graph: Graph, start: Column, edge_type: str, node_filter: Column
) -> DataFrame:
    """Return each start node's *peers* (nodes sharing a followee with it), excluding those it already follows.

    Only edges between nodes matching ``node_filter`` are used. The traversal expands from the start nodes.
    """
    user_follows = materialize(
        find_links_by_endpoint(
            graph, edge_type, graph.node_ids(start & node_filter, "src"), node_filter
        )
    )
    peers = _find_peers(graph, user_follows, edge_type, node_filter)
    return exclude_already_followed(
        peers.withColumnRenamed("peer", "candidate_id"), user_follows
    )


def recommend_follows(
    graph: Graph, start: Column, edge_type: str, node_filter: Column
) -> DataFrame:
    """Recommend accounts followed by each start node's peers but not by it, counting those peers as ``supporters``."""
    graph = graph.where_edges(col("src") != col("dst"))
    user_follows = materialize(
        find_links_by_endpoint(
            graph, edge_type, graph.node_ids(start & node_filter, "src"), node_filter
        )
    )
    peers = materialize(_find_peers(graph, user_follows, edge_type, node_filter))
    peer_follows = find_links_by_endpoint(
        graph, edge_type, select_as(peers, src="peer").distinct(), node_filter
    )
    candidates = fanout_join(
        peers, select_as(peer_follows, peer="src", candidate_id="dst"), "peer"
    )
    return exclude_already_followed(
        candidates.groupBy(PAIR_KEYS).agg(count("*").alias("supporters")), user_follows
    )


def _find_peers(
    graph: Graph, user_follows: DataFrame, edge_type: str, node_filter: Column
) -> DataFrame:
    return join_on_shared_followee(
        user_follows,
        find_links_by_endpoint(
            graph, edge_type, user_follows.select("dst").distinct(), node_filter
        ),
    ).distinct()


def find_friends_of_friends(follows: DataFrame) -> DataFrame:
    """Return the accounts two hops away that a user doesn't follow, with ``connections`` and ``follows_back``."""
    first_hops = spread(select_as(follows, user_id="src", via="dst"), "user_id")
    paths = fanout_join(
        first_hops, select_as(follows, via="src", candidate_id="dst"), "via"
    )
    candidates = exclude_already_followed(
        paths.groupBy(PAIR_KEYS).agg(count("*").alias("connections")), follows
    )
    followed_by = select_as(follows, candidate_id="src", user_id="dst")
    return mark_matches(candidates, followed_by, "follows_back", like=followed_by)


def find_similar_pairs(
    follows: DataFrame, threshold: float, min_followees: int
) -> DataFrame:
    """Return all user pairs whose followee sets have a Jaccard ``similarity`` of at least ``threshold``."""
    candidates = materialize_if_large(
        _find_candidate_pairs(follows, threshold, min_followees)
    )
    small_followees = fanout_join(
        candidates, select_as(follows, "dst", small="src"), "small"
    )
    shared_followees = small_followees.join(
        select_as(follows, "dst", large="src"), ["large", "dst"], "left_semi"
    )
    pairs = select_as(
        shared_followees.groupBy(candidates.columns).count(),
        user_a=least("small", "large"),
        user_b=greatest("small", "large"),
        shared_followees="count",
        similarity=col("count") / (col("both_sizes") - col("count")),
    )
    return pairs.filter(col("similarity") >= threshold)


def _find_candidate_pairs(
    follows: DataFrame, threshold: float, min_followees: int
) -> DataFrame:
    """Return a superset of the similar user pairs, labelled ``small`` and ``large`` by followee count.

    With each user's followees sorted rarest first, two similar users must have overlapping prefixes
    (the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). Popular accounts sort last, so they generate no candidates.
    """
    follower_counts = follows.groupBy("dst").count()
    ranked = rank_in_groups(
        skew_join(follows, follower_counts, "dst"), ["src"], ["count", "dst"], "place"
    )

    def ceil_with_tolerance(value: Column) -> Column:
        return ceil(value - 1e-9)

    def select_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        size = col("group_size")
        remaining = col("group_size") - col("place") + 1
        prefix_df = ranked.filter(
            (size >= min_followees)
            & (remaining >= ceil_with_tolerance(size * min_overlap_ratio))
        )
        return select_as(
            prefix_df,
            "dst",
            **{side: "src", f"{side}_size": size, f"{side}_remaining": remaining},
        )

    combined_size = col("small_size") + col("large_size")
    prefix_matches = (
        fanout_join(
            select_prefix("small", 2 * threshold / (1 + threshold)),
            select_prefix("large", threshold),
            "dst",
        )
        .filter(array("small_size", "small") < array("large_size", "large"))
        .filter(
            least("small_remaining", "large_remaining")
            >= ceil_with_tolerance(combined_size * threshold / (1 + threshold))
        )
    )
    return select_as(
        prefix_matches, "small", "large", both_sizes=combined_size
    ).distinct()


def estimate_audience(follows: DataFrame) -> DataFrame:
    """Return each user's ``followees`` count and the approximate number of distinct users following any of them.

    Builds one bounded-size HyperLogLog sketch of each account's followers, then merges the sketches
    of each user's followees.
    """
    sketches = follows.groupBy("dst").agg(
        hll_sketch_agg("src", SKETCH_PRECISION).alias("followers")
    )
    estimate = hll_sketch_estimate(hll_union_agg("followers"))
    return (
        skew_join(follows, sketches, "dst")
        .groupBy(col("src").alias("user_id"))
        .agg(count("*").alias("followees"), estimate.alias("audience_estimate"))
    )
