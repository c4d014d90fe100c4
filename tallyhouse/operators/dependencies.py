"""Transitive foreign key dependency analysis. These operators run their traversals eagerly."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from tallyhouse.operators import traversal
from tallyhouse.operators.catalog import DATABASE_KEY
from tallyhouse.operators.graph import build_fk_edges, build_triplets
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.running import add_row_number
from tallyhouse.operators.seeded_search import add_previous_node, find_nearest_seeds
from tallyhouse.sources.scratch import materialize

MAX_HIERARCHY_DEPTH = 500


class Hierarchy(NamedTuple):
    """Hierarchy rows, databases over the depth limit, and nodes whose walk count overflowed."""

    rows: DataFrame
    too_deep: DataFrame
    overflowed: DataFrame


class _CondensedGraph(NamedTuple):
    """The DAG formed by collapsing each strongly connected component into one ``unit``."""

    nodes: DataFrame
    arcs: DataFrame


def _build_dependency_arcs(nodes: DataFrame, fks: DataFrame) -> DataFrame:
    """Build one arc per foreign key edge, from the referencing to the referenced node."""
    endpoints = build_fk_edges(fks, nodes).select(
        "referencing_object_id", "referenced_object_id"
    )
    return endpoints.toDF("src", "dst")


def hierarchy(
    nodes: DataFrame, fks: DataFrame, max_depth: int = MAX_HIERARCHY_DEPTH
) -> Hierarchy:
    """Traverse upstream from every node and count incoming walks per node and child name.

    Every node also has a row with a null ``child_name`` for the walk that starts at it. Edges
    across databases or between nodes with the same name are ignored. A database with a walk longer
    than ``max_depth`` hops (including any cycle) is excluded and reported in ``too_deep`` without
    affecting the others. ``walks`` is null on bigint overflow.
    """

    def endpoints_match(attribute: str) -> Column:
        return col(f"referencing_{attribute}") == col(f"referenced_{attribute}")

    arcs = materialize(
        build_triplets(nodes, fks)
        .filter(
            endpoints_match("server")
            & endpoints_match("database")
            & ~endpoints_match("name")
        )
        .select("referencing_object_id", "referenced_object_id", "referencing_name")
        .toDF("src", "dst", "child_name"),
        "hops",
    )
    totals = traversal.compute_walk_totals(arcs, max_depth)
    too_deep_ids = totals.filter(col("longest").isNull()).select(
        col("node").alias("object_id")
    )
    too_deep = (
        nodes.join(too_deep_ids, "object_id", "left_semi")
        .select(*DATABASE_KEY)
        .distinct()
    )

    incoming_walks = (
        arcs.join(totals.withColumnRenamed("node", "src"), "src")
        .groupBy(col("dst").alias("object_id"), "child_name")
        .agg(traversal.sum_counts_with_overflow("walks").alias("walks"))
    )
    initial_walks = nodes.select("object_id", lit(1).cast("long").alias("walks"))
    valid_nodes = lookup(nodes, too_deep, DATABASE_KEY, "left_anti")
    rows = union_by_name([incoming_walks, initial_walks]).join(valid_nodes, "object_id")
    rows = materialize(
        rows.select("object_id", "object_name", "child_name", "walks"), "hierarchy"
    )
    overflowed = (
        rows.filter(isnull("walks")).select("object_id", "object_name").distinct()
    )
    return Hierarchy(rows, too_deep, overflowed)


def find_upstream_dependencies(
    nodes: DataFrame, fks: DataFrame, seeds: DataFrame | None = None
) -> DataFrame:
    """Find transitive dependencies and their minimum depth for all nodes, or only for ``seeds``."""
    arcs = _build_dependency_arcs(nodes, fks)
    if seeds is None:
        distances = traversal.compute_shortest_distances(arcs)
    else:
        paths = find_nearest_seeds(
            arcs, seeds.selectExpr("object_id AS origin", "object_id AS node")
        )
        distances = paths.filter("depth > 0").withColumnsRenamed(
            {"origin": "src", "node": "dst"}
        )
    names = nodes.select("object_id", "object_name")
    return (
        distances.withColumnsRenamed({"src": "object_id", "dst": "ancestor_id"})
        .join(names, "object_id")
        .join(names.toDF("ancestor_id", "ancestor_name"), "ancestor_id")
        .select("object_id", "ancestor_id", "object_name", "ancestor_name", "depth")
    )


def compute_lineage(
    nodes: DataFrame, fks: DataFrame, seeds: DataFrame, set_id_col: str
) -> DataFrame:
    """Return the tables in each seed set together with their transitive dependencies.

    ``seeds`` has an integer ``set_id_col`` and an ``object_id``; IDs not in ``nodes`` are ignored.
    ``depth`` is the minimum hop count from any seed in the set, and ``seed_id`` is the nearest
    seed, with ties broken by lowest ID. ``child_id`` is the lowest ID among referencing tables at
    the previous depth, so following it leads back to the seed set. It is null for seed tables.
    """
    arcs = materialize(_build_dependency_arcs(nodes, fks), "arcs")
    paths = find_nearest_seeds(
        arcs, seeds.select(set_id_col, "object_id").toDF("origin", "node")
    )
    renames = {
        "origin": set_id_col,
        "node": "object_id",
        "seed": "seed_id",
        "via": "child_id",
    }
    lineage = add_previous_node(paths, arcs).withColumnsRenamed(renames)
    return lineage.join(nodes.select("object_id", "object_name"), "object_id")


def find_cycle_groups(nodes: DataFrame, fks: DataFrame) -> DataFrame:
    """Return nodes with circular dependencies, along with ``cycle_id`` and ``cycle_size``."""
    members = traversal.strongly_connected_components(
        _build_dependency_arcs(nodes, fks)
    )
    return nodes.join(members.toDF("object_id", "cycle_id", "cycle_size"), "object_id")


def find_connected_groups(nodes: DataFrame, fks: DataFrame) -> DataFrame:
    """Add ``group_id``, ``group_tables`` and ``group_edges`` of each node's connected component."""
    arcs = materialize(_build_dependency_arcs(nodes, fks), "arcs")
    members = traversal.connected_components(arcs).toDF(
        "object_id", "group_id", "group_tables"
    )

    def add_component(df: DataFrame) -> DataFrame:
        component_id = coalesce("group_id", "object_id")
        return df.join(members, "object_id", "left").withColumn(
            "group_id", component_id
        )

    out_degrees = add_component(arcs.groupBy(col("src").alias("object_id")).count())
    edge_counts = out_degrees.groupBy("group_id").agg(
        F.sum("count").alias("group_edges")
    )
    nodes_with_counts = lookup(add_component(nodes), edge_counts, ["group_id"])
    return nodes_with_counts.fillna({"group_tables": 1, "group_edges": 0})


def _condense(nodes: DataFrame, fks: DataFrame) -> _CondensedGraph:
    arcs = materialize(_build_dependency_arcs(nodes, fks), "arcs")
    cycles = materialize(traversal.strongly_connected_components(arcs), "cycles")
    for side in ("src", "dst"):
        components = cycles.select(col("node").alias(side), "component")
        arcs = arcs.join(components, side, "left").withColumn(
            side, coalesce("component", side)
        )
        arcs = arcs.select("src", "dst")
    node_units = nodes.join(
        cycles.withColumnRenamed("node", "object_id"), "object_id", "left"
    ).select(*nodes.columns, coalesce("component", "object_id").alias("unit"))
    return _CondensedGraph(node_units, arcs.filter(col("src") != col("dst")))


def assign_load_waves(nodes: DataFrame, fks: DataFrame) -> DataFrame:
    """Assign each node a 1-based ``load_wave`` so that it loads after its dependencies.

    Nodes in the same dependency cycle share a wave.
    """
    graph = _condense(nodes, fks)
    depths = traversal.compute_walk_totals(
        graph.arcs.toDF("dst", "src")
    ).withColumnRenamed("node", "unit")
    wave = (coalesce("longest", lit(0)) + 1).alias("load_wave")
    return graph.nodes.join(depths, "unit", "left").select(*nodes.columns, wave)


def compute_change_impact(
    nodes: DataFrame, fks: DataFrame, usage: DataFrame
) -> DataFrame:
    """Add ``dependent_tables``, ``direct_reports`` and ``affected_reports`` counts to each node.

    Each table and report is assigned a bit position, and each node accumulates a bitmap of its
    downstream dependents. Nodes in a strongly connected component share a bitmap. Ordering the
    positions by database keeps bitmaps dense, since few foreign keys cross databases. The counts
    are exact regardless of the ordering.
    """
    graph = _condense(nodes, fks)
    node_units = materialize(graph.nodes, "units")
    tables = node_units.select(
        "object_id", "unit", struct(*DATABASE_KEY, "object_id").alias("home")
    )
    report_refs = usage.select("object_id", "report_id").join(tables, "object_id")
    report_refs = materialize(report_refs, "readers")
    reports = report_refs.groupBy("report_id").agg(F.min("home").alias("home"))
    assets = union_by_name([tables, reports]).withColumn("is_report", isnull("unit"))
    bitmasks = add_row_number(
        assets, ["is_report"], ["home", "report_id"], "number"
    ).select(
        "unit",
        "report_id",
        struct("is_report", shiftright("number", 6).alias("word")).alias("block"),
        expr("shiftleft(1L, int(number % 64))").alias("bits"),
    )
    report_bits = report_refs.select("unit", "report_id").join(
        bitmasks.drop("unit"), "report_id"
    )
    initial_bits = union_by_name(
        [bitmasks.dropna(subset="unit"), report_bits]
    ).withColumnRenamed("unit", "node")

    bit_count = F.bit_count("bits")
    is_report = col("block.is_report")
    downstream_counts = (
        traversal.propagate_bitmaps(graph.arcs, initial_bits)
        .groupBy(col("node").alias("unit"))
        .agg(
            (F.sum(when(~is_report, bit_count)) - 1).alias("dependent_tables"),
            F.sum(when(is_report, bit_count)).alias("affected_reports"),
        )
    )
    direct_counts = report_refs.groupBy("object_id").agg(
        count_distinct("report_id").alias("direct_reports")
    )
    count_cols = ["dependent_tables", "direct_reports", "affected_reports"]
    return (
        lookup(node_units, downstream_counts, ["unit"])
        .join(direct_counts, "object_id", "left")
        .select(*nodes.columns, *count_cols)
        .fillna(0, count_cols)
    )
