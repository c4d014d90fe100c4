"""Multi-source shortest paths over directed arcs from ``src`` to ``dst``.

Each *origin* is a set of seed nodes. A *route* records an origin, a reached ``node``, its ``depth``
and the starting ``seed``. Routes are ranked by lowest depth, then by lowest seed.

The search starts breadth-first, which visits only nodes reachable from the seeds and is enough for
most graphs. Any remaining frontier is expanded using shortcuts (Ullman and Yannakakis, 1991). One
in four nodes is sampled by hash as a *landmark*. The search runs from both the frontier and the
landmarks until it reaches the next landmarks, which are only a few hops away. Routes that start at
a landmark are called *legs*. The legs between landmarks form a graph a quarter the size, which is
solved recursively, and its results are propagated along the legs to all other nodes. Sampling
affects only the iteration count (under 100 for a 1,000-node chain); depths are always exact.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, xxhash64

from tallyhouse.operators.joins import spread_join, union_by_name
from tallyhouse.operators.traversal import pair_budget, simplify_arcs
from tallyhouse.sources.scratch import (
    MaterializedTable,
    AppendOnlyTable,
    materialize,
    materialize_with_count,
)

DIRECT_HOPS = 16
NODES_PER_LANDMARK = 4
# Legs are routes that start at a landmark and use that landmark as their origin.
_ROUTE_KEY = ["is_leg", "origin", "node"]


class _SearchResult(NamedTuple):
    """All discovered routes, including superseded ones, and the frontier left to expand."""

    routes: DataFrame
    frontier: MaterializedTable


def _select_best_routes(routes: DataFrame) -> DataFrame:
    best = routes.groupBy(*_ROUTE_KEY).agg(F.min(struct("depth", "seed")).alias("best"))
    return best.select(*_ROUTE_KEY, "best.*")


def _extended(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend each route along its node's outgoing arcs, adding the arc's ``hops`` to its depth."""
    joined = spread_join(routes, arcs.withColumnRenamed("src", "node"), ["node"])
    updated_cols = {"node": col("dst"), "depth": col("depth") + col("hops")}
    return joined.withColumns(updated_cols).select(*routes.columns)


def _search(
    arcs: MaterializedTable,
    initial_routes: DataFrame,
    should_expand: Column,
    max_iterations: float = float("inf"),
) -> _SearchResult:
    """Expand routes until convergence, ``max_iterations``, or the legs exceed the pair budget."""
    visited = AppendOnlyTable(_select_best_routes(initial_routes), "routes")
    iteration = 0
    leg_count = 0
    candidates = initial_routes
    key_conditions = [col(name) == col(f"known_{name}") for name in _ROUTE_KEY]
    is_dominated = expr("array(known_depth, known_seed) <= array(depth, seed)")
    while True:
        known_routes = visited.rows.toDF(
            *(f"known_{name}" for name in visited.rows.columns)
        )
        improved = _select_best_routes(candidates).join(
            known_routes, [*key_conditions, is_dominated], "left_anti"
        )
        added, metrics = visited.add(
            improved, frontier=count_if(should_expand), legs=count_if("is_leg")
        )
        frontier = MaterializedTable(added.filter(should_expand), metrics["frontier"])
        leg_count = leg_count + metrics["legs"]
        if (
            not frontier.size
            or iteration == max_iterations
            or leg_count > pair_budget(arcs.size)
        ):
            return _SearchResult(visited.rows, frontier)
        candidates = _extended(frontier.rows, arcs.rows)
        iteration = iteration + 1


def _search_with_shortcuts(
    arcs: MaterializedTable, initial_routes: DataFrame, level: int = 0
) -> DataFrame:
    """Return a superset of the best routes from ``initial_routes`` to every reachable node."""

    def is_landmark(column: str) -> Column:
        return pmod(xxhash64(lit(level), column), lit(NODES_PER_LANDMARK)) == 0

    landmarks = arcs.rows.filter(is_landmark("src")).selectExpr(
        "true AS is_leg", "src AS origin", "src AS node", "0 AS depth", "src AS seed"
    )
    should_expand = ~is_landmark("node") | expr("is_leg AND depth = 0")
    routes, frontier = _search(
        arcs, initial_routes.unionByName(landmarks), should_expand
    )
    if frontier.size:
        # The graph is so dense that the legs would approach all pairs; fall back to a plain search.
        return _search(arcs, initial_routes, lit(True)).routes
    local_routes = routes.filter("NOT is_leg")
    reached_landmarks = materialize_with_count(
        local_routes.filter(is_landmark("node")), "arrivals"
    )
    if not reached_landmarks.size:
        return local_routes
    legs = _select_best_routes(routes.filter("is_leg AND depth > 0")).select(
        "origin", "node", "depth"
    )
    legs = materialize(legs.toDF("src", "dst", "hops"), "legs")
    shortcuts = materialize_with_count(legs.filter(is_landmark("dst")), "shortcuts")
    landmark_routes = reached_landmarks.rows
    if shortcuts.size:
        landmark_routes = _search_with_shortcuts(shortcuts, landmark_routes, level + 1)
    landmark_routes = materialize(_select_best_routes(landmark_routes), "stops")
    return union_by_name(
        [local_routes, landmark_routes, _extended(landmark_routes, legs)]
    )


def find_nearest_seeds(arcs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from the seeds of each ``origin``, including the seeds.

    ``seeds`` has integer columns ``origin`` and ``node``. In the result, ``depth`` is the minimum
    hop count from any of the origin's seeds and ``seed`` is the nearest seed, with ties broken by
    the lowest id. Cycles, parallel arcs and duplicate seeds don't affect the result. The search
    runs eagerly and materializes each iteration.
    """
    weighted_arcs = materialize_with_count(
        simplify_arcs(arcs).withColumn("hops", lit(1)), "hops"
    )
    initial_routes = seeds.dropna(subset=["origin", "node"]).selectExpr(
        "false AS is_leg",
        "bigint(origin)",
        "bigint(node)",
        "0 AS depth",
        "bigint(node) AS seed",
    )
    routes, frontier = _search(weighted_arcs, initial_routes, lit(True), DIRECT_HOPS)
    if frontier.size:
        routes = _select_best_routes(
            routes.unionByName(_search_with_shortcuts(weighted_arcs, frontier.rows))
        )
    return routes.drop("is_leg")


def add_previous_node(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Add each node's shortest-path predecessor to the output of :func:`find_nearest_seeds`.

    The predecessor is found per origin and returned as ``via``, with ties broken by the lowest id.
    """
    routes = materialize(routes, "routes")
    join_keys = ["origin", "node", "depth"]
    predecessors = (
        spread_join(
            routes.withColumnRenamed("node", "src"), simplify_arcs(arcs), ["src"]
        )
        .groupBy("origin", "dst", col("depth") + 1)
        .agg(F.min("src"))
    )
    return routes.join(predecessors.toDF(*join_keys, "via"), join_keys, "left")
