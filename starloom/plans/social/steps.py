"""Dry runs of individual graph commands, which return their result without persisting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.operators.affinity import find_co_followers
from starloom.operators.graph import count_paths, delete_edges, set_edge_property
from starloom.plans.social.changes import add_requested_edges, add_requested_nodes
from starloom.plans.social.commands import (
    COMMENT_TEXT,
    PHOTO_NAME,
    UNFOLLOWER,
    likes_on_own_photos_path,
)
from starloom.plans.social.network import (
    COMMENTED,
    EXAMPLE_USER,
    FOLLOWS,
    is_photo,
    is_user,
    read_graph,
)
from starloom.sources.tables import read_table


def nodes_after_additions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all nodes after adding the requested users and photos."""
    return add_requested_nodes(
        read_graph(spark, input_dir), read_table(spark, input_dir, "social_requests")
    ).nodes


def edges_after_additions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all edges after adding the requested edges between existing nodes."""
    return add_requested_edges(
        read_graph(spark, input_dir), read_table(spark, input_dir, "social_requests")
    ).edges


def edges_after_comment_edit(
    spark: SparkSession,
    input_dir: str,
    user: str = EXAMPLE_USER,
    photo: str = PHOTO_NAME,
    text: str = COMMENT_TEXT,
) -> DataFrame:
    """Return all edges after updating the text of a user's comments on a photo."""
    updates = {"comment_text": lit(text)}
    return set_edge_property(
        read_graph(spark, input_dir), COMMENTED, is_user(user), is_photo(photo), updates
    ).edges


def edges_after_unfollowing(
    spark: SparkSession, input_dir: str, user: str = UNFOLLOWER
) -> DataFrame:
    """Return all edges after deleting a user's outgoing follows."""
    return delete_edges(read_graph(spark, input_dir), FOLLOWS, is_user(user)).edges


def likes_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the likes on each user's photos."""
    path_counts = count_paths(
        read_graph(spark, input_dir), is_user(), likes_on_own_photos_path(), ["node_id"]
    )
    return path_counts.withColumnsRenamed({"node_id": "user_id", "paths": "likes"})


def co_followers_of_user(
    spark: SparkSession, input_dir: str, user: str = EXAMPLE_USER
) -> DataFrame:
    """Find users who share a followee with ``user``, excluding those that ``user`` already follows."""
    return find_co_followers(
        read_graph(spark, input_dir), is_user(user), FOLLOWS, is_user()
    )
