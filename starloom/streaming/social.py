"""Streaming jobs for requests to the photo-sharing graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, desc, explode, sequence, when

from starloom.functions.logic import all_not_null
from starloom.operators.ordering import top_per_group
from starloom.plans.social.live import (
    COUNTER_SPECS,
    NODE_COUNTERS,
    apply_requests,
    prepare_graph,
)
from starloom.plans.social.network import LIKED, is_user, open_graph
from starloom.sources.store import TableStore
from starloom.streaming.counting import maintain_distinct_counts
from starloom.streaming.runner import (
    process_available_into_store,
    stream_table_to_store,
)

WINDOW_DAYS = 7
WINDOW_PHOTO_KEY = ("window_start", "filename")


def keep_graph_current(source: DataFrame, graph_dir: str, checkpoint_dir: str) -> None:
    """Apply requests to the ``nodes``, ``edges`` and ``counters`` tables. Requests must arrive in order.

    A micro-batch reads only the parts of the graph that its requests reference, and writes only the changes.
    """
    prepare_graph(TableStore(source.sparkSession, graph_dir))
    process_available_into_store(source, graph_dir, checkpoint_dir, apply_requests)


def social_request_stream(
    spark: SparkSession,
    input_dir: str,
    graph_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Apply graph changes as they arrive and return each user's final follow, post, like and comment counts.

    The graph is stored in an adjacency layout. Other jobs may modify it between runs of the stream.
    """
    store, graph = open_graph(spark, input_dir, graph_dir)
    prepare_graph(store, graph)
    store = stream_table_to_store(
        spark,
        "social_requests",
        keep_graph_current,
        input_dir,
        inbox_dir,
        store.root,
        max_bytes=None,
    )
    users = (
        store.read("nodes")
        .filter(is_user())
        .join(NODE_COUNTERS.read(store), "node_id", "left")
    )
    stored_node_id = when(col("request_id").isNull(), col("node_id")).alias(
        "stored_node_id"
    )
    return users.select(
        stored_node_id, "request_id", "user_name", *COUNTER_SPECS
    ).fillna(0, list(COUNTER_SPECS))


def keep_likers_counted(source: DataFrame, store_dir: str, checkpoint_dir: str) -> None:
    """Incrementally update the ``weekly_likers`` table: distinct likers per photo over 7-day windows sliding daily."""
    is_like = (col("request_kind") == "add_edge") & (col("edge_type") == LIKED)
    request_date = col("requested_at").cast("date")
    likes = (
        source.filter(
            is_like & all_not_null(["requested_at", "user_name", "target_name"])
        )
        .withColumn(
            "window_start",
            explode(sequence(date_sub(request_date, WINDOW_DAYS - 1), request_date)),
        )
        .select("window_start", col("target_name").alias("filename"), "user_name")
    )
    maintain_distinct_counts(
        likes,
        WINDOW_PHOTO_KEY,
        "window_start",
        "likers",
        "weekly_likers",
        store_dir,
        checkpoint_dir,
    )


def social_trending_photos_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    inbox_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Count distinct likers over a 7-day sliding window and return the top ``k`` photos per window."""
    store = stream_table_to_store(
        spark, "social_requests", keep_likers_counted, input_dir, inbox_dir, output_dir
    )
    ranked = top_per_group(
        store.read("weekly_likers"), ["window_start"], [desc("likers"), "filename"], k
    )
    return ranked.select("window_start", "rank_no", "filename", "likers")
