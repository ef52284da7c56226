"""Apply change requests to the graph in bulk. Requests reference nodes by name."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from starloom.functions.logic import first_matching_label, is_true
from starloom.operators.adjacency import change_edges, replace_tables
from starloom.operators.constraints import foreign_key, require_none
from starloom.operators.graph import (
    Graph,
    create_edges,
    create_nodes,
    resolve_endpoints,
)
from starloom.operators.joins import join_lookups, mark_matches, skew_join
from starloom.operators.ordering import MAX_KEY, add_row_numbers
from starloom.operators.rows import delete_where, select_as, union_all
from starloom.plans.request_log import (
    REQUEST_ORDER,
    record_requests,
    get_unapplied_requests,
)
from starloom.plans.social.network import (
    COMMENTED,
    FOLLOWS,
    PHOTO,
    USER,
    is_photo,
    is_user,
    node_name,
    open_graph,
    target_label,
)
from starloom.session import run_in_parallel
from starloom.sources.scratch import materialize
from starloom.sources.store import DELETED
from starloom.sources.tables import read_table

REQUEST_KINDS = ("add_user", "add_photo", "add_edge", "edit_comment", "unfollow_all")
COMMENT_KEY = ["user_name", "target_name"]
# Store property holding an edge id threshold: all edges at or above it were added by replays.
FIRST_REPLAYED_EDGE_PROPERTY = "first_replayed_edge_id"


class GraphChanges(NamedTuple):
    """New nodes, and the final state of every ``added``, edited or ``DELETED`` edge."""

    nodes: DataFrame
    edges: DataFrame


def request_rejection_reason() -> Column:
    """Return the rejection reason for an invalid request, or null for a valid one."""
    return first_matching_label(
        {
            "unknown_kind": ~is_true(col("request_kind").isin(*REQUEST_KINDS)),
            "unknown_edge_type": _is_kind("add_edge") & target_label().isNull(),
        }
    )


def _is_kind(kind: str) -> Column:
    return col("request_kind") == kind


def _node_requests(requests: DataFrame) -> DataFrame:
    is_add_user = _is_kind("add_user")
    is_add_photo = _is_kind("add_photo")
    return requests.filter(is_add_user | is_add_photo).withColumns(
        {
            "node_label": first_matching_label(
                {USER: is_add_user, PHOTO: is_add_photo}
            ),
            "user_name": when(is_add_user, col("user_name")),
            "filename": when(is_add_photo, col("target_name")),
        }
    )


def _edge_requests(requests: DataFrame) -> DataFrame:
    text = when(col("edge_type") == COMMENTED, col("comment_text"))
    return requests.filter(_is_kind("add_edge")).withColumn("comment_text", text)


def _endpoint_join_keys() -> dict[str, dict[str, Column]]:
    """Return the join keys that match an edge request to its endpoints. Nodes must have a ``name`` column."""
    return {
        "src_key": {"node_label": lit(USER), "name": col("user_name")},
        "dst_key": {"node_label": target_label(), "name": col("target_name")},
    }


def _source_users(graph: Graph) -> DataFrame:
    return graph.nodes.filter(is_user()).select(
        col("node_id").alias("src"), "user_name"
    )


def _with_latest_edit(
    graph: Graph, requests: DataFrame, order_by: list[str]
) -> DataFrame:
    """Return the comments that match an edit request, with the latest such request in the ``edit`` struct."""
    latest_edit = F.max(struct(*order_by, "comment_text")).alias("edit")
    edits = (
        requests.filter(_is_kind("edit_comment")).groupBy(COMMENT_KEY).agg(latest_edit)
    )
    photos = select_as(
        graph.nodes.filter(is_photo()), dst="node_id", target_name="filename"
    )
    comments = join_lookups(
        graph.edges_of(COMMENTED), [(_source_users(graph), "src"), (photos, "dst")]
    )
    return skew_join(comments, edits, COMMENT_KEY)


def replay_requests(
    graph: Graph, requests: DataFrame, last_node_id: int, last_edge_id: int
) -> GraphChanges:
    """Use joins to compute the net effect of applying the requests sequentially.

    Requests are numbered in order. A new node's id is the last id in use plus its request's
    position, so comparing ids shows whether it existed when an edge was requested. Only the latest
    matching edit or unfollow changes an edge, and only if it came after the edge was created.
    """
    requests = add_row_numbers(requests, REQUEST_ORDER, "position")
    next_node_id = last_node_id + col("position")
    new_nodes = (
        _node_requests(requests)
        .withColumn("node_id", next_node_id)
        .select(graph.nodes.columns)
    )
    nodes = graph.nodes.unionByName(new_nodes)
    requested_edges = resolve_endpoints(
        nodes.withColumn("name", node_name()),
        _edge_requests(requests),
        **_endpoint_join_keys(),
    )
    requested_edges = requested_edges.filter(greatest("src", "dst") < next_node_id)
    requested_edges = requested_edges.select(
        *graph.edges.drop("edge_id").columns, col("position").alias("since")
    )
    new_edges = add_row_numbers(
        requested_edges, ["since", "src", "dst"], "edge_id", last_edge_id
    )
    extended_graph = Graph(
        nodes, graph.edges.withColumn("since", lit(0)).unionByName(new_edges)
    )

    edited = _with_latest_edit(extended_graph, requests, ["position"]).filter(
        col("edit.position") > col("since")
    )
    unfollows = (
        requests.filter(_is_kind("unfollow_all"))
        .groupBy("user_name")
        .agg(F.max("position").alias("until"))
    )
    deleted = skew_join(
        extended_graph.edges_of(FOLLOWS),
        skew_join(_source_users(extended_graph), unfollows, "user_name"),
        "src",
    )

    def add_change_flags(edges: DataFrame, is_deleted: bool) -> DataFrame:
        return edges.select(
            *graph.edges.columns,
            (col("since") > 0).alias("added"),
            lit(is_deleted).alias(DELETED),
        )

    modified = materialize(
        add_change_flags(
            edited.withColumn("comment_text", col("edit.comment_text")),
            is_deleted=False,
        ).unionByName(
            add_change_flags(
                deleted.filter(col("until") > col("since")), is_deleted=True
            )
        )
    )
    insert_only = add_change_flags(
        new_edges.join(modified, "edge_id", "left_anti"), is_deleted=False
    )
    return GraphChanges(
        new_nodes,
        insert_only.unionByName(delete_where(modified, col("added") & col(DELETED))),
    )


def social_request_replay(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Replay a log of additions, comment edits and unfollows in order; return the final edges with endpoint names.

    Requests applied by an earlier run are skipped, and invalid ones are logged as rejected.
    Edges added by a replay are identified by ``request_id``, and all others by ``stored_edge_id``.
    """
    store, graph = open_graph(spark, input_dir, graph_dir)
    requests = get_unapplied_requests(
        store, read_table(spark, input_dir, "social_requests")
    )
    last_node_id, last_edge_id = graph.last_ids()
    changes = replay_requests(graph, requests, last_node_id, last_edge_id)
    upserts = delete_where(changes.edges, col(DELETED)).select(graph.edges.columns)
    edges = graph.edges.join(changes.edges, "edge_id", "left_anti").unionByName(upserts)
    with store.transaction() as transaction:
        run_in_parallel(
            spark,
            partial(
                replace_tables,
                transaction,
                nodes=graph.nodes.unionByName(changes.nodes),
                edges=edges,
            ),
            partial(record_requests, transaction, requests, request_rejection_reason()),
        )
        transaction.set(
            FIRST_REPLAYED_EDGE_PROPERTY,
            min(last_edge_id + 1, store.get(FIRST_REPLAYED_EDGE_PROPERTY, MAX_KEY)),
        )
    nodes = store.read("nodes")
    name_lookups = [
        (
            select_as(nodes, **{endpoint: "node_id", f"{endpoint}_name": node_name()}),
            endpoint,
        )
        for endpoint in ("src", "dst")
    ]
    named_edges = join_lookups(store.read("edges"), name_lookups, "left")
    is_replayed = col("edge_id") >= store.get(FIRST_REPLAYED_EDGE_PROPERTY)
    id_columns = {
        "stored_edge_id": when(~is_replayed, col("edge_id")),
        "request_id": when(is_replayed, col("request_id")),
    }
    return named_edges.withColumns(id_columns).select(
        *id_columns, "edge_type", "src_name", "dst_name", "comment_text"
    )


def add_requested_nodes(
    graph: Graph, requests: DataFrame, last_id: int | None = None
) -> Graph:
    """Add a node for every user or photo request, even if its name is null or already in use."""
    return create_nodes(
        graph, col("node_label"), _node_requests(requests), REQUEST_ORDER, last_id
    )


def add_requested_edges(
    graph: Graph, requests: DataFrame, last_id: int | None = None
) -> Graph:
    """For each edge request, add one edge per pair of nodes matching its source and target names."""
    named_graph = graph._replace(nodes=graph.nodes.withColumn("name", node_name()))
    edge_requests = _edge_requests(requests)
    updated_graph = create_edges(
        named_graph,
        col("edge_type"),
        edge_requests,
        **_endpoint_join_keys(),
        order_by=REQUEST_ORDER,
        last_id=last_id,
    )
    return graph._replace(edges=updated_graph.edges)


def _rejected_edge_requests(named_nodes: DataFrame, requests: DataFrame) -> DataFrame:
    edge_requests = requests.filter(_is_kind("add_edge")).withColumn(
        "target_label", target_label()
    )
    edge_requests = mark_matches(
        edge_requests,
        named_nodes.filter(is_user()).select("user_name").distinct(),
        "has_source",
    )
    targets = select_as(
        named_nodes, target_label="node_label", target_name="name"
    ).distinct()
    edge_requests = mark_matches(edge_requests, targets, "has_target")
    endpoint_error = first_matching_label(
        {"unknown_source": ~col("has_source"), "unknown_target": ~col("has_target")}
    )
    reason = coalesce(request_rejection_reason(), endpoint_error).alias("reason")
    return edge_requests.select(*requests.columns, reason).dropna(subset="reason")


def social_graph_build(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Add all requested users and photos, then all requested relationships; return the new nodes and edges.

    Edge requests that produce no edge are written to ``fruitless_requests`` with the rejection reason.
    """
    store, graph = open_graph(spark, input_dir, graph_dir)
    requests = read_table(spark, input_dir, "social_requests")
    last_node_id, last_edge_id = graph.last_ids()
    with store.transaction() as transaction:
        transaction.set(FIRST_REPLAYED_EDGE_PROPERTY, MAX_KEY)
        replace_tables(
            transaction, nodes=add_requested_nodes(graph, requests, last_node_id).nodes
        )
        named_nodes = transaction.read("nodes").withColumn("name", node_name())
        updated_graph = add_requested_edges(
            graph._replace(nodes=named_nodes), requests, last_edge_id
        )
        run_in_parallel(
            spark,
            partial(replace_tables, transaction, edges=updated_graph.edges),
            partial(
                transaction.replace,
                "fruitless_requests",
                _rejected_edge_requests(named_nodes, requests),
            ),
        )
        new_edges = (
            transaction.read("edges")
            .filter(col("edge_id") > last_edge_id)
            .select(graph.edges.columns)
        )
        dangling_edges = union_all(
            foreign_key(endpoint, named_nodes, "node_id")(new_edges)
            for endpoint in ("src", "dst")
        )
        require_none(dangling_edges, "New edges with a missing end")

    nodes = named_nodes.filter(col("node_id") > last_node_id).selectExpr(
        "request_id", "node_label AS kind", "name AS content", "node_id AS new_id"
    )
    edges = new_edges.withColumnsRenamed(
        {"edge_type": "kind", "comment_text": "content", "edge_id": "new_id"}
    )
    return nodes.unionByName(edges, allowMissingColumns=True)


def social_edit_comments(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Apply the latest edit to each comment matched by author name and photo filename; return the matched comments."""
    store, graph = open_graph(spark, input_dir, graph_dir)
    requests = read_table(spark, input_dir, "social_requests").filter(
        _is_kind("edit_comment")
    )
    matched = materialize(_with_latest_edit(graph, requests, list(REQUEST_ORDER)))
    edited = matched.withColumn("comment_text", col("edit.comment_text")).select(
        graph.edges.columns
    )
    unmatched = skew_join(
        requests, matched.select(COMMENT_KEY).distinct(), COMMENT_KEY, "left_anti"
    )
    with store.transaction() as transaction:
        run_in_parallel(
            spark,
            partial(
                change_edges, transaction, graph, edited.withColumn(DELETED, lit(False))
            ),
            partial(transaction.replace, "unmatched_edits", unmatched),
        )
    text_columns = [
        col("comment_text").alias("old_text"),
        col("edit.comment_text").alias("new_text"),
    ]
    return matched.select("edge_id", "src", "dst", *text_columns, "edit.request_id")


def social_unfollow_all(
    spark: SparkSession, input_dir: str, graph_dir: str | None = None
) -> DataFrame:
    """Delete all outgoing follows of users with an ``unfollow_all`` request; return the remaining edges."""
    store, graph = open_graph(spark, input_dir, graph_dir)
    names = (
        read_table(spark, input_dir, "social_requests")
        .filter(_is_kind("unfollow_all"))
        .select("user_name")
    )
    unfollowers = skew_join(
        _source_users(graph), names.distinct(), "user_name", "left_semi"
    )
    edges_to_delete = graph.touching(unfollowers.select("src"), FOLLOWS).withColumn(
        DELETED, lit(True)
    )
    with store.transaction() as transaction:
        transaction.report(
            "last_unfollow",
            edges_deleted=change_edges(transaction, graph, edges_to_delete)["deleted"],
        )
    return store.read("edges").select(graph.edges.drop("request_id").columns)
