"""Graph algorithms using iterative joins over arcs (directed ``bigint`` ``src``/``dst`` edges).

No graph or component is collected onto a single machine. Each iteration covers more hops than the
last, so a chain of a thousand tables takes tens of iterations rather than a thousand. Each
iteration is materialized to truncate lineage and tolerate executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_multiply,
    try_sum,
    when,
    xxhash64,
)

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.operators.joins import (
    estimate_join_size,
    lookup,
    spread_join,
    union_by_name,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import (
    MaterializedTable,
    AppendOnlyTable,
    materialize,
    materialize_with_count,
    materialize_measuring,
)

# Join output budget: a per-row allowance plus a constant that roughly matches the fixed cost of an
# iteration. Iterations that would exceed it use a shorter stride; results are unaffected.
PAIRS_PER_ROW = 16
PAIRS_PER_PASS = 1_000_000
# Continue trimming while an iteration retains at most this fraction of the arcs.
TRIM_MAX_REMAINING_RATIO = 0.75


def simplify_arcs(arcs: DataFrame) -> DataFrame:
    """Remove duplicate arcs and self-loops."""
    return arcs.filter(col("src") != col("dst")).select("src", "dst").distinct()


def _ends(arcs: DataFrame) -> DataFrame:
    return arcs.select(explode(array("src", "dst")).alias("node")).distinct()


def pair_budget(rows: int) -> float:
    """Return the join output budget, in pairs, for an input of ``rows`` rows."""
    return PAIRS_PER_PASS + PAIRS_PER_ROW * rows


def _prepare_path_join(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the inputs and join key for joining on ``first.dst == second.src``."""
    return (
        first.withColumnRenamed("dst", "via"),
        second.withColumnRenamed("src", "via"),
        ["via"],
    )


def _join_paths_within_budget(
    budget: float, first: DataFrame, second: DataFrame
) -> DataFrame | None:
    """Join paths end to start, or return ``None`` if the estimated size exceeds ``budget``."""
    join_args = _prepare_path_join(first, second)
    estimate = estimate_join_size(*join_args)
    return (
        spread_join(*join_args, matches=estimate) if estimate.pairs <= budget else None
    )


def _add_shortest_paths(
    distances: AppendOnlyTable, paths: DataFrame, reach: int
) -> MaterializedTable:
    """Append new pairs with their minimum ``depth`` and return the frontier at depth ``reach``."""
    new_pairs = (
        paths.filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(F.min("depth").alias("depth"))
        .join(distances.rows, ["src", "dst"], "left_anti")
    )
    is_frontier = col("depth") == reach
    added, metrics = distances.add(new_pairs, frontier=count_if(is_frontier))
    return MaterializedTable(
        added.filter(is_frontier).drop("depth"), metrics["frontier"]
    )


def _max_hops_within_budget(
    frontier: DataFrame, distances: AppendOnlyTable, reach: int
) -> int:
    """Return the largest frontier stride within budget, clamped to between 1 and ``reach``."""
    in_degrees = frontier.groupBy(col("dst").alias("src")).agg(
        count("*").alias("arriving")
    )
    pairs_per_depth = (
        distances.rows.groupBy("src", "depth")
        .count()
        .join(in_degrees, "src")
        .groupBy("depth")
        .agg(F.sum(col("count").cast("double") * col("arriving")))
    )
    budget = pair_budget(distances.size)
    for depth, pair_count in sorted(pairs_per_depth.collect()):
        budget -= pair_count
        if budget < 0:
            return max(depth - 1, 1)
    return reach


def compute_shortest_distances(arcs: DataFrame) -> DataFrame:
    """Return the minimum hop count as ``depth`` for each reachable pair with ``src != dst``.

    Uses path doubling: once all distances up to ``k`` are known, any longer shortest path of up to
    ``2k`` hops is a ``k``-hop path followed by a known one. Dense graphs would generate many
    duplicate candidates, so they use a shorter stride.
    """
    direct_paths = arcs.withColumn("depth", lit(1))
    reach = 1
    distances = AppendOnlyTable(direct_paths, "distances")
    frontier = _add_shortest_paths(distances, direct_paths, reach)
    while frontier.size:
        stride = (
            reach
            if reach == 1
            else _max_hops_within_budget(frontier.rows, distances, reach)
        )
        suffixes = distances.rows.filter(col("depth") <= stride).withColumn(
            "depth", col("depth") + reach
        )
        reach += stride
        frontier = _add_shortest_paths(
            distances, spread_join(*_prepare_path_join(frontier.rows, suffixes)), reach
        )
    return distances.rows


def _add_new_bits(state: AppendOnlyTable, bitmaps: DataFrame) -> MaterializedTable:
    """Append and return only the bits not already set for each node and block."""
    incoming_bits = bit_or("bits")
    existing_bits = coalesce(bit_or("known_bits"), lit(0))
    delta = (
        union_by_name([bitmaps, state.rows.withColumnRenamed("bits", "known_bits")])
        .groupBy("node", "block")
        .agg(incoming_bits.bitwiseAND(bitwise_not(existing_bits)).alias("bits"))
    )
    added, metrics = state.add(delta.filter("bits != 0"))
    return MaterializedTable(added, metrics["size"])


def propagate_bitmaps(arcs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute the bitwise OR of ``bits`` over each ``node`` and all nodes that can reach it.

    Sets are encoded as one 64-bit word per ``block``, using up to 64 times fewer rows than explicit
    pairs. Each iteration propagates bits along *jumps* of a fixed hop count, which doubles while
    the join fits the budget. Each bit is stored once and propagated once per jump length. Rows for
    high-degree nodes are distributed across tasks to limit skew. The result has converged once an
    iteration sets no new bits.
    """
    initial = bitmaps.select("node", "block", "bits")
    state, jumps = AppendOnlyTable(initial, "bitmaps"), materialize_with_count(
        simplify_arcs(arcs), "jumps"
    )
    pending, budget, can_double = (
        _add_new_bits(state, initial).rows,
        pair_budget(jumps.size),
        True,
    )

    def propagate_pending() -> MaterializedTable:
        messages = spread_join(
            jumps.rows, pending.withColumnRenamed("node", "src"), ["src"]
        )
        return _add_new_bits(
            state, messages.select(col("dst").alias("node"), "block", "bits")
        )

    def double_jumps() -> MaterializedTable | None:
        joined = (
            _join_paths_within_budget(budget, jumps.rows, jumps.rows)
            if can_double
            else None
        )
        return (
            None
            if joined is None
            else materialize_with_count(simplify_arcs(joined), "jumps")
        )

    while jumps.size:
        delta, doubled_jumps = run_concurrently(
            arcs.sparkSession, lambda job: job(), [propagate_pending, double_jumps]
        )
        if not delta.size:
            break
        jumps, can_double = doubled_jumps or jumps, doubled_jumps is not None
        pending = state.rows if can_double else delta.rows
    return state.rows.groupBy("node", "block").agg(bit_or("bits").alias("bits"))


def sum_counts_with_overflow(count_col: str) -> Column:
    """Sum counts, with null representing ``bigint`` overflow in both input and output."""
    return when(bool_and(isnotnull(count_col)), try_sum(count_col))


def _merge_walks(
    totals: DataFrame, extended_walks: DataFrame, can_double: bool
) -> DataFrame:
    """Merge extended walks into the totals for one iteration of :func:`compute_walk_totals`."""
    walk_count = try_multiply("newest", "ways")
    extended_walks = extended_walks.withColumns(
        {
            "walks": walk_count,
            "newest": walk_count,
            "longest": col("longest") + col("hops"),
        }
    )
    return (
        union_by_name([totals.withColumn("newest", lit(0)), extended_walks])
        .groupBy("src", "dst")
        .agg(
            sum_counts_with_overflow("walks").alias("walks"),
            sum_counts_with_overflow("walks" if can_double else "newest").alias(
                "newest"
            ),
            F.max("longest").alias("longest"),
        )
    )


def compute_walk_totals(arcs: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Count the ``walks`` ending at each ``node`` in ``arcs`` and the hops in the ``longest``.

    The zero-length walk is included, and parallel arcs produce distinct walks. Both values are null
    for nodes reachable from a cycle or deeper than ``max_hops``; ``walks`` is also null on overflow.

    The state table holds two row types. A *total* has a null ``src`` and aggregates walks to ``dst``
    of fewer than ``hop_bound`` hops; ``newest`` counts those within one stride of that bound. A
    *jump* aggregates walks of exactly ``stride`` hops between two nodes. The stride doubles while
    the join fits the budget and then stays fixed, so dense graphs take more iterations but never
    materialize all pairs.
    """
    jumps = arcs.groupBy("src", "dst").agg(
        count("*").alias("walks"), lit(1).alias("longest")
    )
    totals = _ends(arcs).toDF("dst").withColumns({"walks": lit(1), "longest": lit(0)})
    initial = union_by_name([jumps, totals]).withColumn("newest", col("walks"))
    state, row_count = materialize_with_count(initial, "walks")
    budget = pair_budget(row_count)
    longest = col("longest")
    hop_bound, stride, can_double = 1, 1, True
    while True:
        totals = state.filter(isnull("src"))
        if can_double:
            jumps = state.dropna(subset="src").select("src", "dst", "walks", "longest")
            jumps = jumps.toDF("src", "dst", "ways", "hops")
            extended_walks = _join_paths_within_budget(budget, state, jumps)
            can_double = extended_walks is not None
        if not can_double:
            extended_walks = lookup(*_prepare_path_join(totals, jumps), "inner")
        hop_bound += stride
        stride *= 2 if can_double else 1
        state, metrics = materialize_measuring(
            _merge_walks(totals, extended_walks, can_double),
            "walks",
            unfinished=count_if(isnull("src") & (longest == hop_bound - 1)),
            just_finished=count_if(isnull("src") & (longest == hop_bound - 2)),
        )
        # Depths in a DAG are contiguous, so nodes past a gap depend on a cycle and never converge.
        exceeds_limit = max_hops is not None and hop_bound - 1 > max_hops
        if exceeds_limit or not metrics["unfinished"] or not metrics["just_finished"]:
            break
    is_final = longest <= (max_hops if exceeds_limit else hop_bound - 2)
    result_cols = (
        when(is_final, col(name)).alias(name) for name in ("walks", "longest")
    )
    return state.filter(isnull("src")).select(col("dst").alias("node"), *result_cols)


def _label_request(
    requester: ColumnOrName, asked: ColumnOrName, ahead: bool, behind: bool
) -> Column:
    """Build a struct requesting the ``ahead`` and/or ``behind`` label of node ``asked``."""
    fields = {
        "key": requester,
        "asked": asked,
        "for_ahead": lit(ahead),
        "for_behind": lit(behind),
    }
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def _propagate_min_labels(arcs: DataFrame, directed: bool) -> DataFrame:
    """Label each ``node`` with its minimum downstream (``ahead``) and upstream (``behind``) keys.

    A node's key is the hash of its ID, which is one-to-one on 64-bit integers. Each node requests
    labels from its neighbours and from the nodes its labels point to (pointer jumping). Hashing
    randomizes the order so these shortcuts span many hops on a chain of consecutive IDs. A node
    whose labels are equal is strongly connected to the node they point to, its ``mate``, so labels
    can also propagate back to that node.
    """
    src = xxhash64("src")
    dst = xxhash64("dst")
    undirected = not directed
    arc_requests = array(
        _label_request(src, dst, True, undirected),
        _label_request(dst, src, undirected, True),
    )
    shortcut_requests = array(
        _label_request("key", "ahead", True, False),
        _label_request("key", "behind", False, True),
        _label_request("mate", "key", True, True),
    )
    neighbour_requests = arcs.select(inline(arc_requests))
    node_key = xxhash64("node")
    labels = _ends(arcs).withColumns(
        {"key": node_key, "ahead": node_key, "behind": node_key}
    )
    responses = neighbour_requests.withColumns(
        {"ahead": col("asked"), "behind": col("asked")}
    )
    min_ahead = least("ahead", "heard_ahead")
    min_behind = least("behind", "heard_behind")
    while True:
        messages = responses.select(
            "key",
            when(col("for_ahead"), col("ahead")).alias("heard_ahead"),
            when(col("for_behind"), col("behind")).alias("heard_behind"),
        )
        candidates = union_by_name(
            [labels.select("key", "node", "ahead", "behind"), messages]
        )
        updated = (
            candidates.groupBy("key")
            .agg(*(F.min(name).alias(name) for name in candidates.drop("key").columns))
            .select(
                "key",
                "node",
                min_ahead.alias("ahead"),
                min_behind.alias("behind"),
                when(col("ahead") == col("behind"), col("ahead")).alias("mate"),
                ((min_ahead < col("ahead")) | (min_behind < col("behind"))).alias(
                    "has_changed"
                ),
            )
        )
        labels, metrics = materialize_measuring(
            updated, "labels", changed=count_if("has_changed")
        )
        if not metrics["changed"]:
            return labels.select("node", "ahead", "behind")
        requests = neighbour_requests.union(labels.select(inline(shortcut_requests)))
        label_lookup = labels.select(col("key").alias("asked"), "ahead", "behind")
        responses = requests.filter(col("key") != col("asked")).join(
            label_lookup, "asked"
        )


def _assign_component_ids(node_labels: DataFrame) -> DataFrame:
    """Replace ``label`` with ``component`` (its minimum node ID) and ``component_size``."""
    components = node_labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return lookup(node_labels, components, ["label"]).drop("label")


def connected_components(arcs: DataFrame) -> DataFrame:
    """Return ``component`` and ``component_size`` per non-isolated ``node``, ignoring direction."""
    labels = _propagate_min_labels(
        materialize(simplify_arcs(arcs), "links"), directed=False
    )
    return _assign_component_ids(labels.select("node", col("ahead").alias("label")))


def _trim_acyclic_arcs(arcs: DataFrame) -> MaterializedTable:
    """Cheaply prune arcs that leave a source or enter a sink, as they cannot be on a cycle."""
    current = materialize_with_count(arcs, "arcs")
    while current.size:
        reversed_arcs = current.rows.select("dst", "src").toDF("src", "dst")
        trimmed = current.rows.join(reversed_arcs.select("src"), "src", "left_semi")
        trimmed = trimmed.join(reversed_arcs.select("dst"), "dst", "left_semi")
        previous = current
        current = materialize_with_count(trimmed, "arcs")
        if current.size > TRIM_MAX_REMAINING_RATIO * previous.size:
            break
    return current


def strongly_connected_components(arcs: DataFrame) -> DataFrame:
    """Return ``component`` and ``component_size`` per ``node``, excluding single-node components.

    Mutually reachable nodes share the same ``ahead`` label and the same ``behind`` label. A node's
    component is resolved when its two labels are equal. Arcs between differently labelled nodes
    cannot be on a cycle, so they are removed and the process repeats on the remaining subgraphs.
    """
    remaining = _trim_acyclic_arcs(simplify_arcs(arcs))
    resolved = [remaining.rows.limit(0).select("src", "dst").toDF("node", "label")]
    is_resolved = col("ahead") == col("behind")
    while remaining.size:
        labels = _propagate_min_labels(remaining.rows, directed=True)
        resolved.append(
            labels.filter(is_resolved).select("node", col("ahead").alias("label"))
        )
        unresolved = labels.filter(~is_resolved)
        candidate_arcs = lookup(
            remaining.rows,
            unresolved.withColumnRenamed("node", "src"),
            ["src"],
            "inner",
        )
        candidate_arcs = lookup(
            candidate_arcs,
            unresolved.withColumnRenamed("node", "dst"),
            ["dst", "ahead", "behind"],
            "inner",
        )
        remaining = _trim_acyclic_arcs(candidate_arcs.select("src", "dst"))
    return _assign_component_ids(union_by_name(resolved)).filter(
        col("component_size") > 1
    )
