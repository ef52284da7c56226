"""Incrementally apply small request batches to a large stored graph. Cost scales with the batch size.

A node name index and per-node counters are stored alongside the adjacency layout. Each batch looks
up its names in the index, reads the edges it can change from those users' partitions, and is
replayed on that subgraph. The result is the same as replaying it on the full graph.
"""

from __future__ import annotations

import json
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, create_map, explode, lit, when

from starloom.operators.adjacency import (
    append_nodes,
    is_partitioned,
    read_partitioned,
    upsert_edges,
    write_partitioned,
)
from starloom.operators.graph import Graph
from starloom.operators.joins import skew_join
from starloom.operators.rows import select_as, union_all
from starloom.plans.request_log import record_requests, get_unapplied_requests
from starloom.plans.social.changes import replay_requests, request_rejection_reason
from starloom.plans.social.network import (
    COMMENTED,
    FOLLOWS,
    LIKED,
    POSTED,
    is_user,
    node_name,
)
from starloom.session import run_in_parallel
from starloom.sources.keyed import KeyedTable
from starloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)
from starloom.sources.store import DELETED, Snapshot, TableStore, Transaction

# Maps each node counter to the edge type it counts and the endpoint the count is attributed to.
COUNTER_SPECS = {
    "follows_out": (FOLLOWS, "src"),
    "follows_in": (FOLLOWS, "dst"),
    "posts": (POSTED, "src"),
    "likes_given": (LIKED, "src"),
    "comments_made": (COMMENTED, "src"),
}
# Request kinds that modify stored edges, mapped to the edge type they affect.
EDGE_TYPE_BY_REQUEST_KIND = {"edit_comment": COMMENTED, "unfollow_all": FOLLOWS}
NAMED_NODES = KeyedTable("named_nodes", "name")
NODE_COUNTERS = KeyedTable("counters", "node_id")
# Store properties: the max node and edge ids, and the fingerprint of the graph that they and both tables reflect.
LAST_IDS = "last_ids"
REFLECTED_STATE = "reflected_graph"


def count_edges(edges: DataFrame, weight: Column) -> DataFrame:
    """Compute the counters for every endpoint of the given edges, with each edge contributing ``weight``."""
    endpoints = create_map(lit("src"), "src", lit("dst"), "dst")
    endpoint_rows = edges.select(
        "edge_type", weight.alias("weight"), explode(endpoints).alias("end", "node_id")
    )
    weights = {
        name: when(
            (col("edge_type") == edge_type) & (col("end") == endpoint), col("weight")
        ).otherwise(0)
        for name, (edge_type, endpoint) in COUNTER_SPECS.items()
    }
    return endpoint_rows.groupBy("node_id").agg(
        *[F.sum(expr).alias(name) for name, expr in weights.items()]
    )


def prepare_graph(store: TableStore, initial_graph: Graph | None = None) -> None:
    """Prepare a store for :func:`apply_requests`; no data is read if it is already up to date.

    A missing adjacency layout is built from ``initial_graph``, or from the store's unpartitioned tables. The
    name index, counters and max ids are recomputed if another job has changed the graph.
    """
    if is_partitioned(store) and store.get(REFLECTED_STATE) == _state_of(store):
        return
    with store.transaction() as transaction:
        if not is_partitioned(store):
            write_partitioned(
                transaction,
                initial_graph or Graph(store.read("nodes"), store.read("edges")),
            )
        graph = read_partitioned(transaction)
        last_ids, *_ = run_in_parallel(
            store.spark,
            graph.last_ids,
            partial(NAMED_NODES.replace, transaction, _filter_named_nodes(graph.nodes)),
            partial(
                NODE_COUNTERS.replace, transaction, count_edges(graph.edges, lit(1))
            ),
        )
        transaction.set(LAST_IDS, last_ids)
        transaction.set(REFLECTED_STATE, _state_of(transaction))


def extract_affected_subgraph(store: Snapshot, requests: DataFrame) -> Graph:
    """Materialize the nodes that the requests reference and the stored edges that they can change."""
    names = requests.select(explode(array("user_name", "target_name")).alias("name"))
    nodes = NAMED_NODES.lookup(store, names)
    graph = read_partitioned(store)

    def find_affected_edges(kind: str) -> DataFrame:
        requester_names = (
            requests.filter(col("request_kind") == kind).select("user_name").distinct()
        )
        users = skew_join(
            nodes.filter(is_user()), requester_names, "user_name", "left_semi"
        )
        return graph.touching(
            select_as(users, src="node_id").distinct(), EDGE_TYPE_BY_REQUEST_KIND[kind]
        )

    edges = union_all(
        run_in_parallel(
            store.spark,
            *[partial(find_affected_edges, kind) for kind in EDGE_TYPE_BY_REQUEST_KIND],
        )
    )
    return Graph(nodes, materialize(edges.select(graph.edges.columns)))


def apply_requests(transaction: Transaction, batch: DataFrame) -> None:
    """Replay the batch's unapplied requests in order, and update the name index and counters."""
    if transaction.get(REFLECTED_STATE) != _state_of(transaction):
        raise RuntimeError(
            f"The graph in {transaction.root} has changed since it was prepared"
        )
    requests, (last_node_id, last_edge_id) = materialize(
        get_unapplied_requests(transaction, batch)
    ), transaction.get(LAST_IDS)
    subgraph = extract_affected_subgraph(transaction, requests)
    changes = replay_requests(
        Graph(subgraph.nodes.drop("name"), subgraph.edges),
        requests,
        last_node_id,
        last_edge_id,
    )
    edges, edge_metrics = materialize_with_metrics(changes.edges, last=F.max("edge_id"))
    node_metrics, *_ = run_in_parallel(
        transaction.spark,
        partial(append_nodes, transaction, changes.nodes, last=F.max("node_id")),
        partial(NAMED_NODES.append, transaction, _filter_named_nodes(changes.nodes)),
        partial(upsert_edges, transaction, edges),
        partial(_update_counters, transaction, edges),
        partial(record_requests, transaction, requests, request_rejection_reason()),
    )
    transaction.set(
        LAST_IDS,
        [
            max(last_node_id, node_metrics["last"] or 0),
            max(last_edge_id, edge_metrics["last"] or 0),
        ],
    )
    transaction.set(REFLECTED_STATE, _state_of(transaction))
    release_materialized(requests, edges, *subgraph)


def _update_counters(transaction: Transaction, edges: DataFrame) -> None:
    deltas = count_edges(edges, col("added").cast("int") - col(DELETED).cast("int"))
    current_counters = NODE_COUNTERS.lookup(transaction, deltas)
    sums = [F.sum(name).alias(name) for name in COUNTER_SPECS]
    NODE_COUNTERS.upsert(
        transaction, current_counters.unionByName(deltas).groupBy("node_id").agg(*sums)
    )
    release_materialized(current_counters)


def _filter_named_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("name", node_name()).dropna(subset="name")


def _state_of(store: Snapshot) -> str:
    """Return a fingerprint of the graph's file paths. Files are immutable, so it changes whenever the graph does."""
    return sha256(
        json.dumps([store.paths(table) for table in Graph._fields]).encode()
    ).hexdigest()
