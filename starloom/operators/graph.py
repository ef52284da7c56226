"""Building, editing and matching patterns in a property graph.

Nodes have ``node_id``, ``node_label`` and properties; edges have ``edge_id``, ``src``, ``dst``,
``edge_type`` and properties. Nodes are chosen by conditions on their columns, so one call serves
one node or all of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, greatest, lit

from starloom.operators.joins import fanout_join, find_hot_keys, mark_matches, skew_join
from starloom.operators.layout import materialize_if_large
from starloom.operators.ordering import Order, append_with_keys
from starloom.operators.rows import delete_where, select_as, union_all, update_where
from starloom.sources.scratch import materialize, materialize_with_metrics

EDGE_IDS = ("edge_id", "src", "dst")

_hot_node_cache: WeakKeyDictionary[DataFrame, Mapping[int, int]] = WeakKeyDictionary()


class Graph(NamedTuple):
    """A directed graph in which parallel edges and equally named nodes are allowed."""

    nodes: DataFrame
    edges: DataFrame

    def node_ids(self, where: Column | None, name: str) -> DataFrame:
        """The ids of the nodes that meet a condition, or of all nodes, as the column ``name``."""
        nodes = self.nodes if where is None else self.nodes.filter(where)
        return nodes.select(col("node_id").alias(name))

    def edges_of(self, edge_type: str) -> DataFrame:
        """The edges of one type."""
        return self.edges.filter(col("edge_type") == edge_type)

    def where_edges(self, condition: Column) -> Graph:
        """The graph with only the edges that meet a condition on their ids or type."""
        return self._replace(edges=self.edges.filter(condition))

    def touching(self, ends: DataFrame, edge_type: str | None = None) -> DataFrame:
        """The edges, of one type or all, at some nodes; ``ends`` holds distinct ids as src or as dst.

        Once written, their true size is known, so a few nodes are broadcast and the edges stay in place.
        Edges that are found by their dst need not bring their properties.
        """
        edges = self.edges if edge_type is None else self.edges_of(edge_type)
        return skew_join(
            edges, materialize_if_large(ends), ends.columns, "left_semi", self.hot_nodes
        )

    def ending_at(self, rows: DataFrame, end: str, where: Column | None) -> DataFrame:
        """The rows whose column ``end`` names a node, or a node that meets a condition."""
        return skew_join(rows, self.node_ids(where, end), end, like=self.hot_nodes)

    def nodes_among(self, rows: DataFrame) -> DataFrame:
        """The nodes whose ``node_id`` one of the rows has, with that row's columns."""
        return self.nodes.join(rows, "node_id")

    def hot_nodes(self) -> Mapping[int, int]:
        """The pieces of the nodes that are hot at either end of the edges, looked for once for all joins."""
        if self.edges not in _hot_node_cache:
            ends = self.edges.select(explode(array("src", "dst")).alias("node_id"))
            _hot_node_cache[self.edges] = find_hot_keys(ends, ["node_id"]).pieces
        return _hot_node_cache[self.edges]

    def last_ids(self) -> tuple[int, int]:
        """The highest node id and edge id in use. A node id that only a dangling edge names counts."""
        used = self.edges.select(greatest("src", "dst").alias("node_id"), "edge_id")
        used = used.unionByName(self.nodes.select("node_id"), allowMissingColumns=True)
        last_node, last_edge = used.agg(F.max("node_id"), F.max("edge_id")).first()
        return last_node or 0, last_edge or 0


class Step(NamedTuple):
    """One hop of a pattern: along or against an edge of a type, to any node or one that meets ``to``."""

    edge_type: str
    to: Column | None = None
    reverse: bool = False


def create_nodes(
    graph: Graph,
    label: Column | str,
    rows: DataFrame,
    order_by: Order,
    last_id: int | None = None,
) -> Graph:
    """Add one node per row, with the row's columns as its properties, under ids above ``last_id`` or all in use."""
    labelled = rows.withColumn("node_label", lit(label))
    last_id = graph.last_ids()[0] if last_id is None else last_id
    nodes = append_with_keys(graph.nodes, labelled, "node_id", order_by, last_id)
    return graph._replace(nodes=nodes.select(graph.nodes.columns))


def resolve_endpoints(
    nodes: DataFrame,
    rows: DataFrame,
    src_key: Mapping[str, Column],
    dst_key: Mapping[str, Column],
) -> DataFrame:
    """Add ``src`` and ``dst`` for every pair of nodes whose properties equal the keys' expressions over a row."""
    columns = rows.columns
    for end, key in (("src", src_key), ("dst", dst_key)):
        wanted = {f"_{end}_{name}": value for name, value in key.items()}
        candidates = select_as(nodes, **dict(zip(wanted, key)), **{end: "node_id"})
        rows = fanout_join(rows.withColumns(wanted), candidates, list(wanted))
    return rows.select(*columns, "src", "dst")


def create_edges(
    graph: Graph,
    edge_type: Column | str,
    rows: DataFrame,
    src_key: Mapping[str, Column],
    dst_key: Mapping[str, Column],
    order_by: Order,
    last_id: int | None = None,
) -> Graph:
    """Look up both ends of each row by property and add an edge per pair found, under ids above ``last_id`` or all."""
    found = resolve_endpoints(
        graph.nodes, rows.withColumn("edge_type", lit(edge_type)), src_key, dst_key
    )
    edges = append_with_keys(
        graph.edges, found, "edge_id", [*order_by, "src", "dst"], last_id
    )
    return graph._replace(edges=edges.select(graph.edges.columns))


def mark_edges(
    graph: Graph,
    edge_type: str,
    src: Column,
    dst: Column | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """All edges, with ``matched`` true for those of the type whose ends meet the conditions.

    Pass as ``edges`` the graph's edges with further columns, to mark those.
    """
    edges = edges or graph.edges
    marked = edges
    matched = col("edge_type") == edge_type
    for end, condition in (("src", src), ("dst", dst)):
        if condition is not None:
            marked = mark_matches(
                marked,
                materialize_if_large(graph.node_ids(condition, end)),
                f"_{end}_fits",
                graph.hot_nodes,
            )
            matched &= col(f"_{end}_fits")
    return marked.select(*edges.columns, matched.alias("matched"))


def set_edge_property(
    graph: Graph, edge_type: str, src: Column, dst: Column, values: Mapping[str, Column]
) -> Graph:
    """Overwrite properties of every matching edge."""
    edited = update_where(
        mark_edges(graph, edge_type, src, dst), col("matched"), values
    )
    return graph._replace(edges=edited.drop("matched"))


def delete_edges(
    graph: Graph, edge_type: str, src: Column, dst: Column | None = None
) -> Graph:
    """Remove every matching edge. Nodes stay."""
    return graph._replace(
        edges=delete_where(mark_edges(graph, edge_type, src, dst), col("matched")).drop(
            "matched"
        )
    )


def aggregate_edges(
    graph: Graph, edge_type: str, src: Column | None, dst: Column | None
) -> DataFrame:
    """The distinct (src, dst) joined by the type, with the number of parallel ``edges`` and the ``first_edge_id``."""
    pairs = graph.edges_of(edge_type).groupBy("src", "dst")
    pairs = pairs.agg(
        count("*").alias("edges"), F.min("edge_id").alias("first_edge_id")
    )
    for end, condition in (("dst", dst), ("src", src)):
        pairs = skew_join(
            pairs, graph.node_ids(condition, end), end, "left_semi", graph.hot_nodes
        )
    return pairs


def find_edges_by_endpoint(
    graph: Graph, edge_type: str, ends: DataFrame, other_end: Column | None
) -> DataFrame:
    """The edges at some nodes whose other end meets a condition; ``ends`` holds distinct ids as src or as dst."""
    far = "dst" if ends.columns == ["src"] else "src"
    return graph.ending_at(
        graph.touching(ends, edge_type).select(*EDGE_IDS), far, other_end
    )


def find_matching_edges(
    graph: Graph, edge_type: str, src: Column, dst: Column | None = None
) -> DataFrame:
    """Just the edges that :func:`mark_edges` would mark."""
    edges = graph.touching(graph.node_ids(src, "src"), edge_type)
    return (edges if dst is None else graph.ending_at(edges, "dst", dst)).select(
        graph.edges.columns
    )


def find_incident_edges(graph: Graph, nodes: DataFrame) -> DataFrame:
    """The ids and types of all edges, once for each of their ends that is among some distinct node ids."""
    return union_all(
        graph.touching(nodes.toDF(end)).select(*EDGE_IDS, "edge_type")
        for end in ("src", "dst")
    )


def neighbourhood(graph: Graph, start: Column, steps: int) -> Graph:
    """The nodes at most ``steps`` edges from a start node, in either direction, and all edges among them.

    Nodes get their least number of ``hops``. An edge with an end that is no node leads nowhere.
    """
    rings = [materialize(graph.nodes.filter(start).withColumn("hops", lit(0)))]
    for hops in range(1, steps + 1):
        ends = find_incident_edges(graph, rings[-1].select("node_id")).select(
            explode(array("src", "dst"))
        )
        unseen = (
            ends.toDF("node_id")
            .distinct()
            .join(union_all(rings), "node_id", "left_anti")
        )
        ring, figures = materialize_with_metrics(
            graph.nodes_among(unseen).withColumn("hops", lit(hops))
        )
        if not figures["rows"]:
            break
        rings.append(ring)
    nodes = union_all(rings)
    inside = skew_join(
        graph.touching(select_as(nodes, src="node_id")),
        select_as(nodes, dst="node_id"),
        "dst",
    )
    return Graph(nodes, inside.select(graph.edges.columns))


def find_links_by_endpoint(
    graph: Graph, edge_type: str, ends: DataFrame, other_end: Column | None
) -> DataFrame:
    """The distinct (src, dst) of :func:`edges_at`."""
    return (
        find_edges_by_endpoint(graph, edge_type, ends, other_end)
        .select("src", "dst")
        .distinct()
    )


def _iter_step_edges(
    graph: Graph, start: Column, steps: Sequence[Step]
) -> Iterator[DataFrame]:
    """For step n, its edges that can be reached from the start, as (node_n, node_n+1, edge_n)."""
    reached = graph.node_ids(start, "node_id")
    for at, step in enumerate(steps):
        near, far = ("dst", "src") if step.reverse else ("src", "dst")
        edges = find_edges_by_endpoint(
            graph, step.edge_type, reached.toDF(near), step.to
        )
        yield select_as(
            edges,
            **{f"node_{at}": near, f"node_{at + 1}": far, f"edge_{at}": "edge_id"},
        )
        reached = edges.select(far).distinct()


def traverse(graph: Graph, start: Column, steps: Sequence[Step]) -> DataFrame:
    """One row per path that fits the steps, with its nodes as ``node_0``, ``node_1`` and so on.

    Parallel edges give separate paths, and no path uses an edge twice.
    """
    paths, *later = _iter_step_edges(graph, start, steps)
    for at, hops in enumerate(later, start=1):
        paths = fanout_join(paths, hops, f"node_{at}")
        for before in range(at):
            if steps[before].edge_type == steps[at].edge_type:
                paths = paths.filter(col(f"edge_{before}") != col(f"edge_{at}"))
    return paths.select([f"node_{at}" for at in range(len(steps) + 1)])


def count_paths(
    graph: Graph, start: Column, steps: Sequence[Step], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``paths`` of :func:`traverse`, in all or ``by`` columns of the start nodes; none gives 0.

    If the steps differ in edge type no edge can repeat, and counts are carried back hop by hop
    without listing any path.
    """
    if len({step.edge_type for step in steps}) < len(steps):
        onward = (
            traverse(graph, start, steps)
            .groupBy("node_0")
            .agg(count("*").alias("paths"))
        )
    else:
        onward = None
        for at, hops in reversed(
            list(enumerate(_iter_step_edges(graph, start, steps)))
        ):
            if onward is None:
                hops = hops.withColumn("paths", lit(1))
            else:
                hops = skew_join(hops, onward, f"node_{at + 1}", like=graph.hot_nodes)
            onward = hops.groupBy(f"node_{at}").agg(F.sum("paths").alias("paths"))
    counted = graph.nodes.filter(start).join(
        onward, col("node_id") == col("node_0"), "left" if by else "inner"
    )
    return counted.groupBy(*by).agg(coalesce(F.sum("paths"), lit(0)).alias("paths"))
