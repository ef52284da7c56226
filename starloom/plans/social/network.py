"""Node labels, edge types and shared helpers for the photo-sharing graph jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from starloom.operators.adjacency import is_partitioned, read_partitioned
from starloom.operators.graph import Graph, aggregate_edges
from starloom.operators.joins import join_lookups
from starloom.operators.layout import materialize_if_large
from starloom.operators.rows import add_columns
from starloom.sources.scratch import materialize
from starloom.sources.store import TableStore
from starloom.sources.tables import read_tables

USER, PHOTO = "User", "Photo"
FOLLOWS, POSTED, LIKED, COMMENTED = EDGE_TYPES = (
    "FOLLOWS",
    "POSTED",
    "LIKED",
    "COMMENTED",
)

# Default user for single-user jobs.
EXAMPLE_USER = "ilvash.trenomi"


def read_graph(spark: SparkSession, input_dir: str) -> Graph:
    """Read the graph from the input node and edge tables."""
    return Graph(*read_tables(spark, input_dir, "social_nodes", "social_edges"))


def open_graph(
    spark: SparkSession, input_dir: str, graph_dir: str | None
) -> tuple[TableStore, Graph]:
    """Return the store and its graph, falling back to the input for tables that have not been stored yet.

    Stored nodes and edges also have the ``request_id`` that created them, which is null for input rows.
    """
    store = TableStore(spark, graph_dir)
    if is_partitioned(store):
        return store, read_partitioned(store)
    initial_tables = [
        add_columns(table, {"request_id": "bigint"})
        for table in read_graph(spark, input_dir)
    ]
    return store, Graph(*map(store.read_or, Graph._fields, initial_tables))


def is_user(name: str | None = None) -> Column:
    """Return a predicate that matches user nodes, optionally filtered by name."""
    has_user_label = col("node_label") == USER
    return (
        has_user_label if name is None else has_user_label & (col("user_name") == name)
    )


def is_photo(filename: str | None = None) -> Column:
    """Return a predicate that matches photo nodes, optionally filtered by filename."""
    has_photo_label = col("node_label") == PHOTO
    return (
        has_photo_label
        if filename is None
        else has_photo_label & (col("filename") == filename)
    )


def node_name() -> Column:
    """Return a user's name or a photo's filename, or null for other nodes."""
    return when(is_user(), col("user_name")).when(is_photo(), col("filename"))


def target_label() -> Column:
    """Return the expected destination node label for a row's ``edge_type``, or null for an unknown type."""
    return when(col("edge_type") == FOLLOWS, USER).when(
        col("edge_type").isin(*EDGE_TYPES), PHOTO
    )


def get_follow_pairs(graph: Graph, *extra_columns: str) -> DataFrame:
    """Return distinct (src, dst) follow pairs between users, excluding self-follows, materialized for reuse."""
    pairs = aggregate_edges(graph, FOLLOWS, is_user(), is_user()).filter(
        col("src") != col("dst")
    )
    return materialize(pairs.select("src", "dst", *extra_columns))


def get_photo_interactions(graph: Graph) -> DataFrame:
    """Return one row per connected user and photo, with ``posted``, ``commented`` and ``first_like`` (an edge id)."""
    edge_type = col("edge_type")
    interactions = (
        graph.edges.filter(edge_type.isin(POSTED, LIKED, COMMENTED))
        .groupBy(col("src").alias("user_id"), col("dst").alias("photo_id"))
        .agg(
            bool_or(edge_type == POSTED).alias("posted"),
            bool_or(edge_type == COMMENTED).alias("commented"),
            F.min(when(edge_type == LIKED, col("edge_id"))).alias("first_like"),
        )
    )
    lookups = [
        (graph.node_ids(predicate, key), key)
        for key, predicate in (("user_id", is_user()), ("photo_id", is_photo()))
    ]
    return materialize(
        join_lookups(materialize_if_large(interactions), lookups, "left_semi")
    )
