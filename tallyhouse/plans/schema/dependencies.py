"""Lineage and impact analysis queries on the dependency graph."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import dependencies, graph
from tallyhouse.operators.catalog import DATABASE_KEY, foreign_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.sinks import publish_all, read_stored
from tallyhouse.sources.tables import load_tables, read_table

log = logging.getLogger(__name__)


def _read_nodes_and_keys(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    objects, fk_columns = load_tables(spark, source, "catalog_objects", "fk_columns")
    return graph.build_object_nodes(objects), foreign_keys(fk_columns).drop(
        "key_columns"
    )


def _read_usage_edges(spark: SparkSession, source: str, nodes: DataFrame) -> DataFrame:
    return graph.build_usage_edges(
        graph.resolve_report_uses(read_table(spark, source, "report_registry"), nodes)
    )


def table_neighbours(
    spark: SparkSession,
    source: str,
    *,
    names: Sequence[str] = ("FactShipments", "DimDay"),
) -> DataFrame:
    """Find tables that reference or are referenced by the named tables, across all databases."""
    return graph.neighbours(*_read_nodes_and_keys(spark, source), names)


def reference_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rank each database's table names by number of incoming foreign keys."""
    return graph.count_references(*_read_nodes_and_keys(spark, source))


def two_hop_paths(spark: SparkSession, source: str) -> DataFrame:
    """Find every parent-child-grandchild table path, with its two foreign keys."""
    edges = materialize(
        graph.build_triplets(*_read_nodes_and_keys(spark, source)), "edges"
    )
    return graph.find_two_hop_paths(edges)


def dependency_hierarchy(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    max_depth: int = dependencies.MAX_HIERARCHY_DEPTH,
) -> DataFrame:
    """Build the parent-child table hierarchy, with the number of upward walks through each edge.

    Databases that contain a cycle or exceed ``max_depth`` are excluded and listed in
    ``<target>/databases_too_deep``. A count that overflows bigint is null, and its table is listed
    in ``<target>/tables_with_too_many_walks``. Logs a warning with the row count of each non-empty
    list.
    """
    result = dependencies.hierarchy(*_read_nodes_and_keys(spark, source), max_depth)
    target = target or new_scratch_path(spark, "hierarchy")
    diagnostics = {
        "databases_too_deep": result.too_deep,
        "tables_with_too_many_walks": result.overflowed,
    }
    warnings = (
        f"databases exceed {max_depth} levels and are left out",
        "tables with too many walks have a null count",
    )
    for (name, df), warning in zip(publish_all(diagnostics, target).items(), warnings):
        if count := df.count():
            log.warning("%d %s: %s/%s", count, warning, target, name)
    return result.rows


def upstream_tables(
    spark: SparkSession, source: str, *, names: Sequence[str] | None = None
) -> DataFrame:
    """Find each table's transitive upstream dependencies, with the shortest distance to each.

    If ``names`` is given, the traversal starts only from tables with those names.
    """
    nodes, fks = _read_nodes_and_keys(spark, source)
    seeds = None if names is None else nodes.filter(nodes["object_name"].isin(*names))
    return dependencies.find_upstream_dependencies(nodes, fks, seeds)


def report_upstream_lineage(
    spark: SparkSession, source: str, *, seeds: str | DataFrame | None = None
) -> DataFrame:
    """Trace the transitive upstream lineage of each report's tables, with depth and path.

    ``seeds`` is an optional DataFrame or table path with custom sets of starting tables. Each row
    has a ``report_id`` and ``report_name`` identifying the set, and the ``object_id`` of one table.
    """
    nodes, fks = _read_nodes_and_keys(spark, source)
    if seeds is None:
        seeds = materialize(_read_usage_edges(spark, source, nodes), "usage")
    elif isinstance(seeds, str):
        seeds = read_stored(spark, seeds)
    report_names = seeds.groupBy("report_id").agg(
        F.min("report_name").alias("report_name")
    )
    lineage = lookup(
        dependencies.compute_lineage(nodes, fks, seeds, "report_id"),
        report_names,
        ["report_id"],
    )
    return lineage.select(
        "report_id",
        "object_id",
        "report_name",
        "object_name",
        "depth",
        "seed_id",
        "child_id",
    )


def report_impact(spark: SparkSession, source: str) -> DataFrame:
    """Find the reports that depend on each parent table through a direct child table."""
    nodes, fks = _read_nodes_and_keys(spark, source)
    edges = materialize(graph.build_triplets(nodes, fks), "edges")
    return graph.compute_report_impact(
        edges, materialize(_read_usage_edges(spark, source, nodes), "usage")
    )


def report_impact_transitive(spark: SparkSession, source: str) -> DataFrame:
    """Count the tables and reports that a change to each table could transitively affect."""
    nodes, fks = _read_nodes_and_keys(spark, source)
    table_nodes = nodes.select("object_id", "object_name", *DATABASE_KEY)
    return dependencies.compute_change_impact(
        table_nodes, fks, _read_usage_edges(spark, source, nodes)
    ).drop(*DATABASE_KEY)


def dependency_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of tables with circular dependencies, which prevent building the hierarchy."""
    cycle_members = dependencies.find_cycle_groups(*_read_nodes_and_keys(spark, source))
    return cycle_members.select(
        "object_id", *DATABASE_KEY, "object_name", "cycle_id", "cycle_size"
    )


def table_load_order(spark: SparkSession, source: str) -> DataFrame:
    """Assign load waves in topological order, so each table loads after those it references."""
    load_waves = dependencies.assign_load_waves(*_read_nodes_and_keys(spark, source))
    return load_waves.select("object_id", *DATABASE_KEY, "object_name", "load_wave")


def linked_table_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of the foreign key graph: tables to migrate or diagram together."""
    components = dependencies.find_connected_groups(
        *_read_nodes_and_keys(spark, source)
    )
    return components.select(
        "object_id", "object_name", "group_id", "group_tables", "group_edges"
    )
