"""Tests for the graph operators on a small synthetic social graph.

Three users follow "guide", who follows only "warden". Edge cases include a duplicate follow, a self-loop, a
photo with two posters, a photo with none, a like whose source is a photo, and an isolated user ("hermit").
"""

import pytest
from pyspark.sql.functions import col, lit

from starloom.operators.affinity import find_co_followers, recommend_follows
from starloom.operators.graph import (
    Graph,
    Step,
    count_paths,
    create_edges,
    create_nodes,
    delete_edges,
    set_edge_property,
    traverse,
)
from starloom.plans.social.commands import (
    followed_photos_path,
    likes_on_own_photos_path,
)
from starloom.plans.social.network import is_photo, is_user
from starloom.sources.scratch import materialize
from starloom.sources.tables import SCHEMAS
from tests.support.compare import tuples_of

NAMES = dict(
    enumerate(
        ["guide", "warden", "early", "late", "keen", "rival", "hermit"], start=100
    )
)
GUIDE, WARDEN, EARLY, LATE, KEEN, RIVAL, HERMIT = NAMES
FILES = {7: "heron.png", 8: "owl.png", 9: "stray.png"}
HERON, OWL, STRAY = FILES
EDGES_BY_TYPE = {
    "FOLLOWS": [
        *[(follower, GUIDE) for follower in (EARLY, LATE, LATE, KEEN)],
        *[
            (GUIDE, WARDEN),
            (KEEN, WARDEN),
            (KEEN, RIVAL),
            (LATE, RIVAL),
            (EARLY, KEEN),
            (RIVAL, RIVAL),
        ],
    ],
    "POSTED": [(GUIDE, HERON), (GUIDE, OWL), (RIVAL, OWL)],
    "LIKED": [(KEEN, HERON), (KEEN, HERON), (STRAY, OWL), (WARDEN, STRAY)],
    "COMMENTED": [(LATE, OWL), (LATE, OWL), (LATE, HERON), (RIVAL, OWL)],
}


@pytest.fixture(scope="module")
def graph(spark):
    nodes = [(node_id, "User", name, None) for node_id, name in NAMES.items()]
    nodes += [(node_id, "Photo", None, name) for node_id, name in FILES.items()]
    typed_edges = [
        (*endpoints, edge_type)
        for edge_type, pairs in EDGES_BY_TYPE.items()
        for endpoints in pairs
    ]
    edges = [(10 * index, *edge, None) for index, edge in enumerate(typed_edges)]
    dfs = map(
        spark.createDataFrame,
        (nodes, edges),
        (SCHEMAS["social_nodes"], SCHEMAS["social_edges"]),
    )
    return Graph(*map(materialize, dfs))


def test_set_edge_property_updates_all_comments_by_user_on_photo(graph):
    updated_graph = set_edge_property(
        graph,
        "COMMENTED",
        is_user("late"),
        is_photo("owl.png"),
        {"comment_text": lit("new")},
    )
    assert (
        tuples_of(updated_graph.edges.dropna(), "src", "dst", "edge_type")
        == [(LATE, OWL, "COMMENTED")] * 2
    )


def test_unfollowing_keeps_incoming_follows_and_other_edges(graph):
    removed_df = graph.edges.subtract(
        delete_edges(graph, "FOLLOWS", is_user("keen")).edges
    )
    assert tuples_of(removed_df, "src", "dst") == [
        (KEEN, GUIDE),
        (KEEN, WARDEN),
        (KEEN, RIVAL),
    ]


def test_duplicate_follow_yields_duplicate_paths_to_photos(graph):
    paths_via_guide = [(LATE, GUIDE, photo) for photo in (HERON, HERON, OWL, OWL)]
    assert tuples_of(traverse(graph, is_user("late"), followed_photos_path())) == [
        *paths_via_guide,
        (LATE, RIVAL, OWL),
    ]


def test_like_counts_cover_every_poster_and_default_to_zero(graph):
    likes_per_user_df = count_paths(
        graph, is_user(), likes_on_own_photos_path(), ["user_name"]
    )
    assert dict(tuples_of(likes_per_user_df)) == {
        **dict.fromkeys(NAMES.values(), 0),
        "guide": 3,
        "rival": 1,
    }
    assert tuples_of(
        count_paths(graph, is_user("nobody"), likes_on_own_photos_path())
    ) == [(0,)]


def test_path_allows_parallel_edges_but_never_reuses_an_edge(graph):
    forward_reverse_path = [Step("FOLLOWS"), Step("FOLLOWS", reverse=True)]
    assert tuples_of(traverse(graph, is_user("guide"), forward_reverse_path)) == [
        (GUIDE, WARDEN, KEEN)
    ]
    assert tuples_of(count_paths(graph, is_user("late"), forward_reverse_path)) == [
        (2 * 3 + 2,)
    ]


def test_followed_co_follower_is_excluded_but_counts_toward_support(graph):
    assert tuples_of(
        find_co_followers(graph, is_user("early"), "FOLLOWS", is_user())
    ) == [(EARLY, LATE)]
    recommendations_df = recommend_follows(
        graph, is_user("early"), "FOLLOWS", is_user()
    )
    assert tuples_of(recommendations_df) == [(EARLY, WARDEN, 1), (EARLY, RIVAL, 2)]


def test_create_edges_links_all_matching_nodes_and_skips_unmatched_names(spark, graph):
    extended_graph = create_nodes(
        graph,
        "User",
        spark.createDataFrame([("warden",)], "user_name string"),
        ["user_name"],
    )
    requests = [("hermit", "warden"), ("hermit", "nobody"), (None, "warden")]
    requests_df = spark.createDataFrame(requests, "who string, whom string")
    updated_graph = create_edges(
        extended_graph,
        "FOLLOWS",
        requests_df,
        {"user_name": col("who")},
        {"user_name": col("whom")},
        requests_df.columns,
    )
    added_edges = tuples_of(
        updated_graph.edges.subtract(graph.edges), "edge_id", "src", "dst"
    )
    assert added_edges == [(201, HERMIT, WARDEN), (202, HERMIT, HERMIT + 1)]
