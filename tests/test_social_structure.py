"""Compare iterative and approximate graph jobs with pure Python reference implementations."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

from starloom.operators.connectivity import connected_components
from starloom.operators.routes import shortest_hops
from starloom.plans.social import structure
from starloom.plans.social.network import EXAMPLE_USER
from starloom.sources.scratch import materialize
from tests.support.compare import assert_same_rows, read_table_rows, tuples_of
from tests.support.one_by_one import find_connected_components, get_followees_by_user
from tests.support.plans import physical_plan, record_writes


def find_follow_components(followees):
    return find_connected_components(
        [{user, *followed} for user, followed in followees.items()]
    )


def test_influence_rank_matches_pagerank(spark, tables):
    followees = get_followees_by_user(tables)
    scores = {user: 1 / len(followees) for user in followees}
    for _ in range(20):
        dangling_mass = sum(
            scores[user] for user, followed in followees.items() if not followed
        )
        prev_scores, scores = scores, {
            user: (0.15 + 0.85 * dangling_mass) / len(followees) for user in followees
        }
        for user, followed in followees.items():
            for followee in followed:
                scores[followee] += 0.85 * prev_scores[user] / len(followed)
    expected = [{"user_id": user, "score": score} for user, score in scores.items()]
    assert_same_rows(structure.social_influence_rank(spark, tables), expected)


def test_components_ignore_edge_direction(spark, tables):
    expected = sorted(
        (user, min(members), len(members))
        for user, members in find_follow_components(
            get_followees_by_user(tables)
        ).items()
    )
    assert tuples_of(structure.social_components(spark, tables)) == expected


def find_shortest_paths(followees, frontier):
    visited = dict.fromkeys(frontier, (0, None))
    while frontier:
        frontier_desc = sorted(frontier, reverse=True)
        neighbours = {
            followee: (visited[user][0] + 1, user)
            for user in frontier_desc
            for followee in followees[user]
        }
        frontier = neighbours.keys() - visited.keys()
        visited = neighbours | visited
    return sorted((user, *path_info) for user, path_info in visited.items())


def test_follow_distance_breaks_ties_by_lowest_predecessor_id(spark, tables):
    followees = get_followees_by_user(tables)
    sources = {
        node["node_id"]
        for node in read_table_rows(tables, "social_nodes")
        if node["user_name"] == EXAMPLE_USER
    }
    expected = find_shortest_paths(followees, sources & followees.keys())
    assert tuples_of(structure.social_follow_distance(spark, tables)) == expected


def test_communities_partition_connected_components(spark, tables):
    components = find_follow_components(get_followees_by_user(tables))
    members = defaultdict(set)
    rows = tuples_of(structure.social_communities(spark, tables))
    assert [user for user, *_ in rows] == sorted(components)
    for user, community, _ in rows:
        members[community].add(user)
    for user, community, size in rows:
        assert (community, size) == (min(members[community]), len(members[community]))
        assert community in components[user]


def test_communities_have_high_modularity_and_are_deterministic(
    spark, tables_named, request
):
    tables = tables_named("sf0.01")
    community = dict(
        tuples_of(
            structure.social_communities(spark, tables), "user_id", "community_id"
        )
    )
    edges = {
        frozenset((user, followee))
        for user, followed in get_followees_by_user(tables).items()
        for followee in followed
    }
    internal_edges = sum(community[u] == community[v] for u, v in edges)
    degree_sums = Counter(community[user] for edge in edges for user in edge)
    assert (
        internal_edges / len(edges)
        - sum((count / 2 / len(edges)) ** 2 for count in degree_sums.values())
        >= 0.65
    )

    request.getfixturevalue("many_partitions")
    assert (
        dict(
            tuples_of(
                structure.social_communities(spark, tables), "user_id", "community_id"
            )
        )
        == community
    )


def test_long_chains_converge_in_few_iterations(spark):
    ids = Random(4).sample(range(1, 5000), 1500)
    one_way = ids[:700]
    two_way = ids[700:1200]
    cycle = ids[1200:]
    edges = {
        *pairwise([0, *one_way, *two_way]),
        *pairwise(reversed(two_way)),
        *pairwise([0, *cycle, cycle[0]]),
    }
    edges |= {
        (cycle[40], two_way[300]),
        (one_way[90], one_way[600]),
        *((node, 0) for node in one_way),
    }
    followees = {node: {dst for src, dst in edges if src == node} for node in (0, *ids)}
    edges_df = materialize(spark.createDataFrame(list(edges), "src bigint, dst bigint"))

    assert tuples_of(
        shortest_hops(edges_df, spark.range(1), plain_levels=2)
    ) == find_shortest_paths(followees, [0])
    components_df = connected_components(spark.range(5000), edges_df).filter(
        "group_size > 1"
    )
    assert tuples_of(components_df) == [
        (node, 0, len(followees)) for node in sorted(followees)
    ]


def test_community_reassignment_does_not_broadcast(spark, tables_named, monkeypatch):
    tables = tables_named("awkward")
    written_dfs = record_writes(spark, monkeypatch)
    structure.social_communities(spark, tables)
    reassignment_plans = [
        physical_plan(df) for df in written_dfs if "restless" in df.columns
    ]
    assert reassignment_plans and not any(
        "Broadcast" in plan for plan in reassignment_plans
    )
