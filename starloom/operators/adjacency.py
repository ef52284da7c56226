"""Adjacency-partitioned graph storage, so operations on a few nodes read and rewrite only their partitions.

Nodes are partitioned by a hash of their id, and edges by their type and a hash of their source.
``in_edges`` is a reverse index holding the ids of all edges, partitioned by a hash of their target.
Each hop materializes its frontier, collects the frontier's partition values during that write, and
uses them for partition pruning.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, pmod

from starloom.operators.graph import EDGE_IDS, Graph
from starloom.operators.joins import skew_join
from starloom.operators.layout import estimate_bucket_count, spread
from starloom.operators.rows import select_as
from starloom.session import run_in_parallel
from starloom.sources.rewrite import merge_rows, delete_by_key
from starloom.sources.scratch import materialize_with_metrics
from starloom.sources.store import DELETED, Snapshot, Transaction

TYPE_PART, NODE_PART = EDGE_PARTS = ("type_part", "node_part")
NUM_TYPE_PARTITIONS = 32
MIN_NODE_PARTITIONS = 8
NODE_PARTITIONS_PROPERTY = "node_parts"


class PartitionedGraph(Graph):
    """A graph that prunes partitions on node and edge lookups. Supports all graph operators."""

    def __new__(
        cls, nodes: DataFrame, out_edges: DataFrame, in_edges: DataFrame, parts: int
    ) -> PartitionedGraph:
        graph = super().__new__(cls, nodes.drop(NODE_PART), out_edges.drop(*EDGE_PARTS))
        graph._placed_nodes, graph._edges_by, graph._parts = (
            nodes,
            {"src": out_edges, "dst": in_edges},
            parts,
        )
        return graph

    def _replace(self, **tables: DataFrame) -> Graph:
        """Return a plain ``Graph``, since the replaced tables no longer match the stored layout."""
        return Graph(*self)._replace(**tables)

    def where_edges(self, condition: Column) -> Graph:
        edges = [table.filter(condition) for table in self._edges_by.values()]
        return PartitionedGraph(self._placed_nodes, *edges, self._parts)

    def touching(self, endpoints: DataFrame, edge_type: str | None = None) -> DataFrame:
        (endpoint_col,) = endpoints.columns
        endpoints, partition_filter = self._locate(endpoints, endpoint_col)
        edges = self._edges_by[endpoint_col].filter(partition_filter)
        if edge_type is not None:
            edges = edges.filter(
                (col(TYPE_PART) == _type_partition(lit(edge_type)))
                & (col("edge_type") == edge_type)
            )
        return skew_join(edges.drop(*EDGE_PARTS), endpoints, endpoint_col, "left_semi")

    def ending_at(
        self, df: DataFrame, endpoint_col: str, where: Column | None
    ) -> DataFrame:
        df, partition_filter = self._locate(df, endpoint_col)
        nodes = self._placed_nodes.filter(
            partition_filter if where is None else partition_filter & where
        )
        return skew_join(
            df, select_as(nodes, **{endpoint_col: "node_id"}), endpoint_col
        )

    def nodes_among(self, df: DataFrame) -> DataFrame:
        df, partition_filter = self._locate(df, "node_id")
        return (
            self._placed_nodes.filter(partition_filter)
            .drop(NODE_PART)
            .join(df, "node_id")
        )

    def _locate(self, df: DataFrame, id_col: str) -> tuple[DataFrame, Column]:
        """Materialize ``df`` and return it with a partition filter covering the nodes in ``id_col``."""
        df, metrics = materialize_with_metrics(
            df, parts=collect_set(_node_partition(id_col, self._parts))
        )
        return df, col(NODE_PART).isin(metrics["parts"])


def is_partitioned(store: Snapshot) -> bool:
    """Return whether the store holds a graph in the partitioned layout."""
    return all(
        store.has(table) and store.partitioning(table)
        for table in ("nodes", "edges", "in_edges")
    )


def read_partitioned(store: Snapshot) -> PartitionedGraph:
    """Read a graph written by :func:`write_partitioned`."""
    return PartitionedGraph(
        *map(store.read, ("nodes", "edges", "in_edges")),
        store.get(NODE_PARTITIONS_PROPERTY),
    )


def write_partitioned(
    transaction: Transaction, graph: Graph, parts: int | None = None
) -> None:
    """Write a full graph with ``parts`` node partitions. By default the count is estimated from its size."""
    transaction.set(
        NODE_PARTITIONS_PROPERTY,
        parts or max(estimate_bucket_count(graph.edges), MIN_NODE_PARTITIONS),
    )
    _write_tables(transaction, graph._asdict())


def replace_tables(transaction: Transaction, **tables: DataFrame) -> None:
    """Overwrite ``nodes``, ``edges`` or both, preserving the partitioned layout if the store uses it."""
    if is_partitioned(transaction):
        _write_tables(transaction, tables)
    else:
        transaction.replace_all(**tables)


def change_edges(
    transaction: Transaction, graph: Graph, changes: DataFrame
) -> dict[str, int]:
    """Update the properties of the given edges, or delete them where ``DELETED`` is true.

    Only the files containing these edges are rewritten, unless the edge table has not been stored yet.
    Returns the ``edited`` and ``deleted`` counts.
    """
    changes, metrics = materialize_with_metrics(changes, deleted=count_if(DELETED))
    if not transaction.has("edges"):
        updates = changes.filter(~col(DELETED)).drop(DELETED)
        edges = graph.edges.join(changes, "edge_id", "left_anti").unionByName(
            updates, allowMissingColumns=True
        )
        transaction.replace("edges", edges)
    elif not is_partitioned(transaction):
        merge_rows(transaction, "edges", changes, "edge_id")
    else:
        by_src, by_dst = (
            _placed(changes, id_col, transaction.get(NODE_PARTITIONS_PROPERTY))
            for id_col in ("src", "dst")
        )
        run_in_parallel(
            transaction.spark,
            partial(merge_rows, transaction, "edges", by_src, "edge_id"),
            partial(
                merge_rows, transaction, "in_edges", by_dst.filter(DELETED), "edge_id"
            ),
        )
    return {
        "edited": metrics["rows"] - metrics["deleted"],
        "deleted": metrics["deleted"],
    }


def append_nodes(
    transaction: Transaction, nodes: DataFrame, **measures: Column
) -> dict:
    """Append nodes to a partitioned graph without reading it, and return the write metrics."""
    partitioned_df = _placed(
        nodes, "node_id", transaction.get(NODE_PARTITIONS_PROPERTY)
    )
    return transaction.append("nodes", spread(partitioned_df, NODE_PART), **measures)


def upsert_edges(transaction: Transaction, changes: DataFrame) -> None:
    """Upsert edges into a partitioned graph, or delete them where ``DELETED`` is true.

    An edge's endpoints and type must not change. Unlike :func:`change_edges`, this writes only the
    given rows, which suits frequent small updates. ``changes`` is read twice, so pass a materialized table.
    """

    def upsert(table: str, id_col: str) -> None:
        partitioned_df = _placed(
            changes, id_col, transaction.get(NODE_PARTITIONS_PROPERTY)
        )
        df = partitioned_df.select(*transaction.schema(table).names, DELETED)
        transaction.upsert(table, spread(df, *EDGE_PARTS), ["edge_id", *EDGE_PARTS])

    run_in_parallel(
        transaction.spark,
        partial(upsert, "edges", "src"),
        partial(upsert, "in_edges", "dst"),
    )


def remove_nodes(transaction: Transaction, doomed: DataFrame) -> None:
    """Delete nodes from a partitioned graph by ``node_id``. The delete does not cascade to their edges."""
    delete_by_key(
        transaction,
        "nodes",
        _placed(doomed, "node_id", transaction.get(NODE_PARTITIONS_PROPERTY)),
        "node_id",
    )


def _write_tables(transaction: Transaction, tables: dict[str, DataFrame]) -> None:
    def write(table: str, df: DataFrame, id_col: str) -> None:
        partition_cols = [NODE_PART] if table == "nodes" else EDGE_PARTS
        transaction.replace(
            table,
            spread(
                _placed(df, id_col, transaction.get(NODE_PARTITIONS_PROPERTY)),
                *partition_cols,
            ),
            partition_cols,
        )
        if table == "edges":
            write(
                "in_edges",
                transaction.read("edges").select(*EDGE_IDS, "edge_type"),
                "dst",
            )

    id_cols = {"nodes": "node_id", "edges": "src"}
    run_in_parallel(
        transaction.spark,
        *[partial(write, table, df, id_cols[table]) for table, df in tables.items()],
    )


def _placed(df: DataFrame, id_col: str, parts: int) -> DataFrame:
    type_partition_cols = (
        {} if id_col == "node_id" else {TYPE_PART: _type_partition(col("edge_type"))}
    )
    return df.withColumns(
        {**type_partition_cols, NODE_PART: _node_partition(id_col, parts)}
    )


def _node_partition(id_col: str, parts: int) -> Column:
    return pmod(F.hash(col(id_col).cast("bigint")), lit(parts))


def _type_partition(edge_type: Column) -> Column:
    """Hash the edge type, since partition directory names cannot distinguish an empty string from null."""
    return pmod(F.hash(edge_type), lit(NUM_TYPE_PARTITIONS))
