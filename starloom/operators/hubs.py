"""Exact rankings and counts over shared targets, some of which are *hubs* (high-degree nodes).

Pairing all followers of a popular account is quadratic, so followers are self-joined only on
non-hub accounts. The contribution of hubs is computed by threshold algorithms, which evaluate the
best possible candidates first and terminate for each user once no remaining candidate can beat the
current top k. The degree thresholds only shift work between strategies; they never change a result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)

from starloom.functions.nested import list_size
from starloom.operators.affinity import (
    PAIR_KEYS,
    join_on_shared_followee,
    exclude_already_followed,
)
from starloom.operators.joins import fanout_join, join_lookups, mark_matches, skew_join
from starloom.operators.layout import materialize_if_large, spread, estimate_task_count
from starloom.operators.ordering import join_top_n, top_per_group
from starloom.operators.reach import LOOKUP_KEYS, SharedSupport
from starloom.operators.rows import delete_where, select_as
from starloom.session import run_in_parallel
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

# Above these thresholds, an account is a hub (by follower count) and a user is a broad follower (by followee count).
HUB_FOLLOWER_THRESHOLD = 256
BROAD_FOLLOWEE_THRESHOLD = 2000


def _flag_high_degree(
    links: DataFrame, end: str, limit: int, flag_col: str
) -> DataFrame:
    high_degree_nodes = links.groupBy(end).count().filter(col("count") > limit)
    return mark_matches(links, high_degree_nodes.select(end), flag_col)


def _collect_sorted_set(column: str) -> Column:
    return sort_array(collect_set(column))


def _with_candidate_limit(users: DataFrame, follows: DataFrame, k: int) -> DataFrame:
    """Add ``need``: how many candidates to fetch so that ``k`` remain after excluding the user and their followees."""
    limits = follows.groupBy(col("src").alias("user_id")).agg(
        (count("*") + k + 1).alias("need")
    )
    return users.join(limits, "user_id")


def _top_k_per_user(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["user_id"], [desc("score"), "candidate_id"], k)


def _top_unfollowed_candidates(
    scores: DataFrame, follows: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` candidates by ``score``, excluding accounts they already follow."""
    return _top_k_per_user(exclude_already_followed(scores, follows), k)


def _merge_top_candidates(
    top_candidates: DataFrame, new_scores: DataFrame, follows: DataFrame, k: int
) -> DataFrame:
    """Merge ``new_scores`` into ``top_candidates`` and re-rank. If a pair has several scores, the highest is exact."""
    merged = top_candidates.drop("rank_no").unionByName(
        exclude_already_followed(new_scores, follows)
    )
    max_scores = merged.groupBy(PAIR_KEYS).agg(F.max("score").alias("score"))
    return _top_k_per_user(max_scores, k)


def top_co_followers(
    follows: DataFrame, k: int, hub_followers: int = HUB_FOLLOWER_THRESHOLD
) -> DataFrame:
    """Return each user's top ``k`` not-yet-followed users by ``shared_followees``, breaking ties by lowest id.

    Users who share only hubs are matched on subsets of their hubs, largest subsets first. After each
    subset size, a user's k-th best score becomes their threshold (``bar``), and their search stops once it
    exceeds the next size. The cost per user is thus bounded by their hub subsets, regardless of the user count.
    """
    flagged = _flag_high_degree(follows, "dst", hub_followers, "to_hub")
    hub_sets, metrics = materialize_with_metrics(
        _with_candidate_limit(_build_hub_sets(flagged.filter("to_hub")), follows, k),
        largest=F.max(F.size("common")),
        rare=count_if(F.size("hubs") > F.size("common")),
    )
    non_hub_follows = select_as(flagged.filter(~col("to_hub")), "dst", user_id="src")
    enriched = materialize(
        skew_join(
            non_hub_follows, hub_sets.select("user_id", "hubs"), "user_id", "left"
        )
    )
    pairs = fanout_join(
        spread(enriched, "user_id"),
        select_as(enriched, "dst", candidate_id="user_id", theirs="hubs"),
        "dst",
    )
    pair_scores = (
        pairs.withColumn("shared_hubs", list_size(array_intersect("hubs", "theirs")))
        .groupBy(PAIR_KEYS)
        .agg((count("*") + F.max("shared_hubs")).alias("score"))
    )
    initial_top_k = materialize(_top_unfollowed_candidates(pair_scores, follows, k))

    top_k = initial_top_k.join(hub_sets, "user_id", "left_semi")
    for size in range(metrics["largest"] or 0, 0, -1):
        active_users = delete_where(
            _with_score_thresholds(hub_sets, top_k, k), col("bar") > size
        )
        previous_top_k = top_k
        top_k = materialize(
            _merge_top_candidates(
                top_k, subset_matches(active_users, hub_sets, size), follows, k
            )
        )
        release_materialized(previous_top_k)
    if metrics["rare"]:
        top_k = _merge_top_candidates(
            top_k,
            _match_by_rare_hubs(_with_score_thresholds(hub_sets, top_k, k)),
            follows,
            k,
        )
    ranked = initial_top_k.join(hub_sets, "user_id", "left_anti").unionByName(top_k)
    return ranked.withColumnRenamed("score", "shared_followees")


def _build_hub_sets(hub_follows: DataFrame) -> DataFrame:
    """Return each user's ``hubs`` by ascending follower count, and the ``common`` ones that form its suffix.

    A hub is common if its follower count is at least the number of the user's hub subsets that start with it.
    """
    by_user = skew_join(hub_follows, hub_follows.groupBy("dst").count(), "dst").groupBy(
        col("src").alias("user_id")
    )
    sorted_hubs = by_user.agg(
        sort_array(collect_list(struct("count", "dst"))).alias("hubs")
    )
    common_hubs = F.filter(
        "hubs", lambda hub, i: F.size("hubs") - i - 1 <= log2(hub["count"])
    )
    return select_as(sorted_hubs, "user_id", hubs="hubs.dst", common=common_hubs["dst"])


def _with_score_thresholds(
    users: DataFrame, top_candidates: DataFrame, k: int
) -> DataFrame:
    return users.join(
        select_as(top_candidates.filter(col("rank_no") == k), "user_id", bar="score"),
        "user_id",
        "left",
    )


def subset_matches(asking: DataFrame, hub_sets: DataFrame, size: int) -> DataFrame:
    """For each subset of ``size`` of a user's common hubs, return the first ``need`` users by id who follow them all."""

    def explode_subsets(users: DataFrame) -> DataFrame:
        users = users.filter(F.size("common") >= size).withColumn("at_0", lit(-1))
        for depth in range(1, size + 1):
            indices = sequence(
                col(f"at_{depth - 1}") + 1, F.size("common") - size + depth - 1
            )
            users = users.withColumn(f"at_{depth}", explode(indices))
        return users.withColumn(
            "subset", array(*[get("common", f"at_{i + 1}") for i in range(size)])
        )

    query_subsets = explode_subsets(asking).select("user_id", "need", "subset")
    candidate_subsets = select_as(
        explode_subsets(hub_sets), "subset", candidate_id="user_id"
    )
    matches = join_top_n(
        query_subsets, candidate_subsets, "subset", ["candidate_id"], col("need")
    )
    return select_as(matches, *PAIR_KEYS, score=lit(size))


def _match_by_rare_hubs(hub_sets: DataFrame) -> DataFrame:
    """Match each user with their top ``need`` candidates whose rarest shared hub is not common for both.

    All hubs shared by two users lie in the suffixes (``tail``) of their hub lists that start at the rarest
    shared hub, so only distinct suffixes with the same first hub are compared. Suffixes too short to reach
    the user's score threshold (``bar``) are not looked up.
    """
    suffixes = hub_sets.withColumn("at", explode(sequence(lit(1), F.size("hubs"))))
    suffixes = suffixes.withColumn("tail", F.slice("hubs", col("at"), F.size("hubs")))
    suffixes = select_as(
        suffixes,
        "user_id",
        "need",
        "bar",
        "tail",
        rare=F.size("tail") > F.size("common"),
    )
    queries = delete_where(suffixes, F.size("tail") < col("bar"))
    candidates = select_as(suffixes, "rare", candidate_id="user_id", theirs="tail")
    min_threshold = F.min(coalesce("bar", lit(0))).alias("bar")
    overlaps = tail_overlaps(
        queries.groupBy("tail", "rare").agg(F.max("need").alias("need"), min_threshold),
        candidates,
    )
    overlaps = materialize_if_large(overlaps.filter("score >= bar").drop("bar"))
    rankings = join_top_n(
        overlaps, candidates.drop("rare"), "theirs", ["candidate_id"], col("need")
    ).drop("need")
    return join_top_n(
        queries, rankings, "tail", [desc("score"), "candidate_id"], col("need")
    ).select(*PAIR_KEYS, "score")


def tail_overlaps(asking: DataFrame, members: DataFrame) -> DataFrame:
    """Count the hubs shared by each ``tail`` and each distinct ``theirs`` with the same first hub, if either is rare."""
    candidate_suffixes = (
        members.select("theirs", "rare").distinct().withColumn("hub", col("theirs")[0])
    )
    candidate_rare_flags = explode(
        when(col("rare"), lit([True, False])).otherwise(lit([True]))
    )
    pairs = fanout_join(
        asking.withColumn("hub", col("tail")[0]).withColumn(
            "rare", candidate_rare_flags
        ),
        candidate_suffixes,
        ["hub", "rare"],
    )
    return pairs.withColumn("score", F.size(array_intersect("tail", "theirs"))).drop(
        "hub", "rare"
    )


def top_recommendations(
    follows: DataFrame,
    k: int,
    hub_followers: int = HUB_FOLLOWER_THRESHOLD,
    broad_followees: int = BROAD_FOLLOWEE_THRESHOLD,
) -> DataFrame:
    """Return each user's top ``k`` not-yet-followed accounts by ``supporters``: distinct peers who follow them.

    Two kinds of peer would be expanded repeatedly for many users: followers of a hub, and broad
    followers. They are represented by *traits*, such as "follows 7" and "is 9", and a user's *reach* is
    the set of traits that make someone their peer. Their support is counted once per reach, by
    :mod:`~starloom.operators.reach`. Only support from the remaining peers (``own``) is counted per user.
    """
    follows = _flag_high_degree(follows, "dst", hub_followers, "to_hub")
    follows = materialize(
        _flag_high_degree(follows, "src", broad_followees, "by_broad")
    )
    non_hub_follows = follows.filter(~col("to_hub"))
    peer_follows = select_as(follows, peer="src", candidate_id="dst")
    peer_traits, reaches = _build_traits_and_reaches(follows)
    # Broad followers are covered by traits and need no followee list, which caps list length at broad_followees.
    followee_lists = follows.filter(~col("by_broad")).groupBy(col("src").alias("peer"))
    followee_lists = followee_lists.agg(collect_list("dst").alias("accounts"))
    tables = peer_traits, _with_candidate_limit(reaches, follows, k), followee_lists
    peer_traits, reaches, followee_lists = run_in_parallel(
        follows.sparkSession, *[partial(materialize, table) for table in tables]
    )
    peer_tasks, support_tasks = (
        estimate_task_count(follows.sparkSession, row_count or 0)
        for row_count in _count_peer_paths(non_hub_follows, followee_lists)
    )
    peers = join_on_shared_followee(
        spread(non_hub_follows, "src"), non_hub_follows
    ).filter(col("user_id") != col("peer"))
    peers = peers.repartition(peer_tasks, "user_id").distinct()
    peers = join_lookups(
        materialize_if_large(peers),
        [(reaches, "user_id"), (peer_traits, "peer")],
        "left",
    )
    peers = delete_where(peers, arrays_overlap("reach", "traits"))
    peers = materialize(
        select_as(peers, "user_id", "peer", has_reach=col("reach").isNotNull())
    )

    def compute_own_support(user_filter: Column) -> DataFrame:
        return _compute_peer_support(
            peers.filter(user_filter), followee_lists, follows, support_tasks
        )

    # The threshold algorithm is a sequence of small jobs, so run the two large aggregations concurrently with it.
    without_reach, own, (shared_support, top_by_shared) = run_in_parallel(
        follows.sparkSession,
        lambda: materialize(_top_k_per_user(compute_own_support(~col("has_reach")), k)),
        lambda: materialize(
            compute_own_support(col("has_reach")).withColumnRenamed("score", "own")
        ),
        lambda: _top_by_shared_support(
            reaches, SharedSupport(peer_traits, peer_follows, hub_followers), follows, k
        ),
    )
    with_reach = _top_by_combined_support(
        reaches, shared_support, top_by_shared, own, follows, k
    )
    return without_reach.unionByName(with_reach).withColumnRenamed(
        "score", "supporters"
    )


def _count_peer_paths(non_hub_follows: DataFrame, followee_lists: DataFrame) -> Row:
    """Count the follower pairs of non-hub accounts, and the rows produced by expanding each peer's followees."""
    with_degrees = skew_join(
        non_hub_follows,
        select_as(followee_lists, src="peer", followees=F.size("accounts")),
        "src",
        "left",
    )
    account_stats = with_degrees.groupBy("dst").agg(
        count("*").alias("followers"), F.sum("followees").alias("onward")
    )
    return account_stats.selectExpr(
        "sum(followers * followers)", "sum(followers * onward)"
    ).first()


def _compute_peer_support(
    peers: DataFrame, followee_lists: DataFrame, follows: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the ``score`` per user and not-yet-followed candidate: how many of the user's ``peers`` follow it.

    Followee lists are partitioned by user before being exploded, along with the user's own follows, which
    exclude candidates. The far more numerous (user, candidate) pairs are thus aggregated without a shuffle.
    """
    peer_followees = select_as(
        skew_join(peers, followee_lists, "peer"),
        "user_id",
        "accounts",
        followed=lit(False),
    )
    already_followed = select_as(
        follows, user_id="src", accounts=array("dst"), followed=lit(True)
    )
    partitioned = peer_followees.unionByName(already_followed).repartition(
        num_partitions, "user_id"
    )
    pairs = partitioned.withColumn("candidate_id", explode("accounts")).filter(
        col("user_id") != col("candidate_id")
    )
    scores = pairs.groupBy(PAIR_KEYS).agg(
        count("*").alias("score"), bool_or("followed").alias("followed")
    )
    return scores.filter(~col("followed")).drop("followed")


def _top_by_shared_support(
    reaches: DataFrame, shared_support: SharedSupport, follows: DataFrame, k: int
) -> tuple[SharedSupport, DataFrame]:
    """Return ``shared_support`` and each user's top ``k`` candidates ranked by shared support alone."""
    rankings = shared_support.leaders(
        reaches.groupBy("reach").agg(F.max("need").alias("need"))
    )
    candidates = join_top_n(
        reaches, rankings, "reach", [desc("score"), "candidate_id"], col("need")
    )
    return shared_support, materialize(
        _top_unfollowed_candidates(candidates.select(*PAIR_KEYS, "score"), follows, k)
    )


def _top_by_combined_support(
    reaches: DataFrame,
    shared_support: SharedSupport,
    top_by_shared: DataFrame,
    own: DataFrame,
    follows: DataFrame,
    k: int,
) -> DataFrame:
    """Rank by ``own`` plus shared support, pruning candidates that cannot reach the k-th score in ``top_by_shared``."""
    own = join_lookups(
        own,
        [
            (_with_score_thresholds(reaches, top_by_shared, k), "user_id"),
            (shared_support.ceilings(), "candidate_id"),
        ],
        "left",
    )
    own = materialize(
        delete_where(own, col("own") + coalesce("most", lit(0)) < col("bar"))
    )
    combined = skew_join(
        own,
        shared_support.count(own.select(LOOKUP_KEYS).distinct()),
        LOOKUP_KEYS,
        "left",
    )
    combined = select_as(
        combined, *PAIR_KEYS, score=col("own") + coalesce("score", lit(0))
    )
    return _merge_top_candidates(top_by_shared, combined, follows, k)


def _build_traits_and_reaches(follows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (peer, traits) for peers with at least one trait, and (user_id, reach) for users with a non-empty reach."""

    def select_trait(
        df: DataFrame, holder_col: str, prefix: str, node_col: str
    ) -> DataFrame:
        return select_as(
            df, holder=holder_col, trait=concat_ws(" ", lit(prefix), node_col)
        )

    hub_traits = select_trait(follows.filter("to_hub"), "src", "follows", "dst")
    broad_traits = select_trait(follows.filter("by_broad"), "src", "is", "src")
    non_hub_follows = follows.filter(~col("to_hub"))
    broad_peer_traits = select_trait(
        join_on_shared_followee(non_hub_follows, non_hub_follows.filter("by_broad")),
        "user_id",
        "is",
        "peer",
    )
    by_peer = hub_traits.unionByName(broad_traits).groupBy(col("holder").alias("peer"))
    by_user = hub_traits.unionByName(broad_peer_traits).groupBy(
        col("holder").alias("user_id")
    )
    return by_peer.agg(_collect_sorted_set("trait").alias("traits")), by_user.agg(
        _collect_sorted_set("trait").alias("reach")
    )


def count_audience(
    ownership: DataFrame, visits: DataFrame, max_owners: int = HUB_FOLLOWER_THRESHOLD
) -> DataFrame:
    """Return the exact ``audience`` per ``owner``: the number of distinct visitors to any of their items.

    Both inputs are edges from ``src`` to the item ``dst``. Visitors of items with more than ``max_owners``
    owners are deduplicated once per distinct set of such items (a ``pool``). Each owner then adds only the
    visitors missing from their pool.
    """
    visits = select_as(visits, "dst", visitor="src")
    ownership = materialize_if_large(
        _flag_high_degree(
            select_as(ownership, "dst", owner="src"), "dst", max_owners, "crowded"
        )
    )
    owner_pools = (
        ownership.filter("crowded")
        .groupBy("owner")
        .agg(_collect_sorted_set("dst").alias("pool"))
    )
    pool_items = (
        owner_pools.select("pool").distinct().withColumn("dst", explode("pool"))
    )
    pool_visitors = (
        fanout_join(pool_items, visits, "dst").select("pool", "visitor").distinct()
    )
    non_hub_visitors = materialize_if_large(
        fanout_join(ownership.filter(~col("crowded")), visits, "dst")
        .select("owner", "visitor")
        .distinct()
    )
    extra_visitors = skew_join(non_hub_visitors, owner_pools, "owner", "left").join(
        pool_visitors, ["pool", "visitor"], "left_anti"
    )
    pool_counts = skew_join(
        owner_pools, pool_visitors.groupBy("pool").count(), "pool"
    ).drop("pool")
    partial_counts = pool_counts.unionByName(
        select_as(extra_visitors, "owner", count=lit(1))
    )
    return partial_counts.groupBy("owner").agg(F.sum("count").alias("audience"))
