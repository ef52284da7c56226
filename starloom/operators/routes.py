"""Shortest paths of any length over directed edges (src, dst).

A *route* is a reached node ``id`` with its distance in ``hops`` and its predecessor ``via``. A *step*
is an edge or shortcut from src to dst that spans ``length`` edges, the last of which starts at ``via``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    col,
    expr,
    lit,
    struct,
)

from starloom.operators.joins import repeated_join, skew_join
from starloom.operators.rows import select_as, union_all
from starloom.sources.scratch import materialize, materialize_with_metrics

PLAIN_BFS_LEVELS = 24
MAX_SEPARATE_LEVELS = 8


def shortest_hops(
    edges: DataFrame, source_nodes: DataFrame, plain_levels: int = PLAIN_BFS_LEVELS
) -> DataFrame:
    """Return the shortest route to every node reachable from ``source_nodes``, breaking ties by lowest ``via``.

    Uses breadth-first search. If it has not converged after ``plain_levels`` levels, shortcut edges are
    added along the unvisited chains, so the number of iterations per chain is logarithmic in its length.
    """
    steps = select_as(edges, "src", "dst", length=lit(1), via="src")
    frontier = materialize(
        select_as(source_nodes, "id", hops=lit(0), via=lit(None).cast("bigint"))
    )
    routes, frontier = _expand_frontier(steps, frontier, frontier, range(plain_levels))
    if frontier is None:
        return routes
    remaining_steps = materialize(
        skew_join(steps, select_as(routes, dst="id"), "dst", "left_anti")
    )
    routes, _ = _expand_frontier(
        materialize(
            union_all([remaining_steps, *_iter_chain_shortcuts(remaining_steps)])
        ),
        routes,
        frontier,
        count(),
    )
    return _keep_shortest_routes(routes)


def _keep_shortest_routes(routes: DataFrame) -> DataFrame:
    return (
        routes.groupBy("id")
        .agg(F.min(struct("hops", "via")).alias("best"))
        .select("id", "best.*")
    )


def _expand_frontier(
    steps: DataFrame, routes: DataFrame, frontier: DataFrame, iterations: Iterable[int]
) -> tuple[DataFrame, DataFrame | None]:
    """Expand the frontier while it yields new or better routes. The returned frontier is None on convergence."""
    levels = [routes]
    is_no_better = expr(
        "new.id = known.id AND (new.hops, new.via) >= (known.hops, known.via)"
    )
    with repeated_join(steps, "src") as join_steps:
        for _ in iterations:
            if len(levels) == MAX_SEPARATE_LEVELS:
                levels = [materialize(union_all(levels))]
            extended = join_steps(frontier.selectExpr("id AS src", "hops"))
            candidate_routes = _keep_shortest_routes(
                extended.selectExpr("dst AS id", "hops + length AS hops", "via")
            )
            improved_routes = candidate_routes.alias("new").join(
                union_all(levels).alias("known"), is_no_better, "left_anti"
            )
            frontier, metrics = materialize_with_metrics(improved_routes)
            if not metrics["rows"]:
                return union_all(levels), None
            levels.append(frontier)
    return union_all(levels), frontier


def _iter_chain_shortcuts(steps: DataFrame) -> Iterator[DataFrame]:
    """Yield shortcuts of length 2, 4, 8 and so on by pointer jumping through nodes with only one onward edge.

    An edge has at most one such successor, so doubling never adds rows.
    """
    out_neighbors = steps.groupBy(col("src").alias("dst")).agg(
        F.count("*").alias("exits"), array(F.min("dst"), F.max("dst")).alias("ends")
    )
    successors = array_except("ends", array("src"))
    chain_steps = skew_join(
        steps, out_neighbors.filter(col("exits") <= 2), "dst"
    ).filter(array_size(successors) == 1)
    # A shortcut starts with the edge (src, first) and ends at dst, whose only onward node is next.
    shortcuts, metrics = materialize_with_metrics(
        chain_steps.withColumns({"first": col("dst"), "next": successors[0]})
    )
    for _ in range(metrics["rows"].bit_length() - 1):
        chained = skew_join(
            shortcuts,
            select_as(shortcuts, dst="src", next="first", second=struct("*")),
            ["dst", "next"],
        )
        shortcuts, metrics = materialize_with_metrics(
            select_as(
                chained,
                "src",
                "first",
                "second.via",
                "second.dst",
                "second.next",
                length=col("length") * 2,
            )
        )
        if not metrics["rows"]:
            return
        yield shortcuts.select(steps.columns)
