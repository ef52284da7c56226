"""Pattern queries and edits on the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.operators.adjacency import change_edges
from starloom.operators.affinity import find_co_followers
from starloom.operators.graph import (
    Step,
    count_paths,
    find_matching_edges,
    aggregate_edges,
    traverse,
)
from starloom.operators.hubs import count_audience
from starloom.operators.joins import skew_join
from starloom.operators.rows import select_as, union_all
from starloom.plans.social.network import (
    COMMENTED,
    EXAMPLE_USER,
    FOLLOWS,
    LIKED,
    POSTED,
    is_photo,
    is_user,
    open_graph,
    read_graph,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.store import DELETED

# Default arguments for the commands.
PHOTO_NAME = "amber_tide.jpg"
COMMENT_TEXT = "Very Good"
UNFOLLOWER = "dorveth.quilasa"
POSTER = "zuveth.orlamir"


def followed_photos_path() -> list[Step]:
    """Return the path pattern from a user to the photos posted by users they follow."""
    return [Step(FOLLOWS, is_user()), Step(POSTED, is_photo())]


def likes_on_own_photos_path() -> list[Step]:
    """Return the path pattern from a user to any node that liked a photo they posted."""
    return [Step(POSTED, is_photo()), Step(LIKED, reverse=True)]


def social_followed_photos(spark: SparkSession, input_dir: str) -> DataFrame:
    """List, for every user, the photos posted by the users they follow, with one row per path."""
    graph = read_graph(spark, input_dir)
    paths = traverse(graph, is_user(), followed_photos_path())
    paths = select_as(paths, user_id="node_0", poster_id="node_1", photo_id="node_2")
    filenames = graph.nodes.filter(is_photo()).select(
        col("node_id").alias("photo_id"), "filename"
    )
    return skew_join(paths, filenames, "photo_id").select(*paths.columns, "filename")


def social_likes_received(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's photos, the likes on them, and the distinct nodes that gave those likes."""
    graph = read_graph(spark, input_dir)
    posted, liked = run_in_parallel(
        spark,
        lambda: materialize(aggregate_edges(graph, POSTED, is_user(), is_photo())),
        lambda: materialize(aggregate_edges(graph, LIKED, None, is_photo())),
    )
    likes_per_photo = liked.groupBy("dst").agg(F.sum("edges").alias("likes"))
    totals = (
        skew_join(posted, likes_per_photo, "dst", "left")
        .groupBy(col("src").alias("user_id"))
        .agg(
            count("*").alias("photos"),
            F.sum(col("edges") * col("likes")).alias("likes"),
        )
    )
    likers = select_as(
        count_audience(posted, liked), user_id="owner", likers="audience"
    )
    users = graph.nodes.filter(is_user()).select(
        col("node_id").alias("user_id"), "user_name"
    )
    user_counts = users.join(totals, "user_id", "left").join(likers, "user_id", "left")
    return user_counts.fillna(0, ["photos", "likes", "likers"])


def social_script_run(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    user: str = EXAMPLE_USER,
    photo: str = PHOTO_NAME,
    text: str = COMMENT_TEXT,
    unfollower: str = UNFOLLOWER,
    poster: str = POSTER,
) -> DataFrame:
    """Run five commands in order, commit the edge changes and return (command, item, n) rows.

    The commands (1) edit the user's comments on the photo, (2) delete the unfollower's follows,
    (3) list the photos posted by the user's followees, (4) count the likes on the poster's photos,
    and (5) list the users who share a followee with the user.
    """
    store, graph = open_graph(spark, input_dir, graph_dir)
    edited = find_matching_edges(
        graph, COMMENTED, is_user(user), is_photo(photo)
    ).withColumn("comment_text", lit(text))
    deleted = find_matching_edges(graph, FOLLOWS, is_user(unfollower))
    changes = edited.withColumn(DELETED, lit(False)).union(
        deleted.withColumn(DELETED, lit(True))
    )
    with store.transaction() as transaction:
        change_counts = change_edges(transaction, graph, changes)
    _, updated_graph = open_graph(spark, input_dir, store.root)

    null_item = lit(None).cast("string")
    photos = (
        traverse(updated_graph, is_user(user), followed_photos_path())
        .groupBy(col("node_2").alias("node_id"))
        .count()
    )
    co_followers = find_co_followers(
        updated_graph, is_user(user), FOLLOWS, is_user()
    ).select(col("candidate_id").alias("node_id"))
    results = [
        spark.range(1).select(null_item, lit(change_counts["edited"])),
        spark.range(1).select(null_item, lit(change_counts["deleted"])),
        photos.join(updated_graph.nodes, "node_id")
        .groupBy("filename")
        .agg(F.sum("count")),
        count_paths(updated_graph, is_user(poster), likes_on_own_photos_path()).select(
            null_item, "paths"
        ),
        updated_graph.nodes.join(co_followers, "node_id", "left_semi")
        .select("user_name", lit(1))
        .distinct(),
    ]
    return union_all(
        result.toDF("item", "n").select(
            lit(command_number).alias("command"), "item", "n"
        )
        for command_number, result in enumerate(results, start=1)
    )
