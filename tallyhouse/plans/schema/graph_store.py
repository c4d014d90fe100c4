"""Persist the dependency graph and publish flat extracts for reporting tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators import catalog, graph
from tallyhouse.operators.catalog import DATABASE_KEY
from tallyhouse.operators.dependencies import hierarchy
from tallyhouse.operators.graph import graph_id
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.quality import require_unique
from tallyhouse.sources.schemas import CATALOG_TABLES
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.tables import load_tables, read_table
from tallyhouse.sources.versions import Refresh, atomic_refresh

VIEW_PREFIX = "graph_"


def store_graph(
    spark: SparkSession, source: str, refresh: Refresh
) -> tuple[DataFrame, DataFrame]:
    """Write ``nodes`` and ``edges`` from the catalog as part of a refresh, and return both.

    Edges are built from the stored nodes, so both endpoints of every edge exist in ``nodes``.
    """
    objects, columns, fk_columns = load_tables(spark, source, *CATALOG_TABLES)
    node_id = graph_id("object", "object_id").alias("node_id")
    nodes = graph.build_object_nodes(objects).select(node_id, "*")
    require_unique({"nodes": nodes.select("object_id")})
    nodes = refresh.write({"nodes": nodes})["nodes"]
    triplets = graph.build_triplets(nodes, catalog.foreign_keys(fk_columns)).select(
        "constraint_id",
        "constraint_name",
        col("referencing_server").alias("server_name"),
        col("referencing_database").alias("database_name"),
        "referenced_object_id",
        "referenced_name",
        "referencing_object_id",
        "referencing_name",
    )
    edges = catalog.add_column_pairs(triplets, fk_columns, columns)
    return nodes, refresh.write({"edges": edges})["edges"]


def build_dependency_graph(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Build and store the foreign key graph, and return its edges with their column pairs."""
    with atomic_refresh(spark, target or new_scratch_path(spark, "graph")) as refresh:
        _, edges = store_graph(spark, source, refresh)
    return edges


def _join_reports_with_uses(
    reports: DataFrame, uses: DataFrame, unresolved_uses: DataFrame
) -> DataFrame:
    unresolved_counts = unresolved_uses.groupBy("report_id").agg(
        count("*").cast("int").alias("unresolved_uses")
    )
    return (
        reports.join(unresolved_counts, "report_id", "left")
        .join(uses, "report_id", "left")
        .fillna(0, ["use_number", "unresolved_uses"])
        .select(
            "report_id",
            "use_number",
            "report_name",
            "report_type",
            "object_id",
            "schema_name",
            "object_name",
            "used_for",
            "unresolved_uses",
        )
    )


def _build_extracts(
    nodes: DataFrame, edges: DataFrame, registry: DataFrame
) -> dict[str, DataFrame]:
    reports = graph.build_report_nodes(registry).select(
        graph_id("report", "report_id").alias("node_id"), "*"
    )
    uses = materialize(
        graph.resolve_report_uses(registry, nodes).drop("report_name"), "uses"
    )
    table_hierarchy = hierarchy(
        nodes, edges.select("referencing_object_id", "referenced_object_id")
    )
    node_sources = (
        (nodes, "object_name", "type_desc"),
        (reports, "report_name", "report_type"),
    )
    return {
        "all_nodes": union_by_name(
            df.select("node_id", *DATABASE_KEY, name_col, type_col).withColumnsRenamed(
                {name_col: "node_name", type_col: "node_type"}
            )
            for df, name_col, type_col in node_sources
        ),
        "child_objects": nodes,
        "parent_objects": nodes.toDF(*(f"parent_{name}" for name in nodes.columns)),
        "relationships": edges.select(
            graph_id("key", "constraint_id").alias("edge_id"),
            graph_id("object", "referenced_object_id").alias("from_id"),
            graph_id("object", "referencing_object_id").alias("to_id"),
            "constraint_name",
            "constraint_columns",
        ),
        "hierarchy": table_hierarchy.rows.select(
            graph_id("object", "object_id").alias("node_id"), "*"
        ),
        "databases_too_deep": table_hierarchy.too_deep,
        "reports": reports,
        "uses": graph.build_usage_edges(uses).select(
            graph_id("use", "report_id", "use_number").alias("edge_id"),
            graph_id("report", "report_id").alias("from_id"),
            graph_id("object", "object_id").alias("to_id"),
            "*",
        ),
        "unresolved_uses": uses.filter(col("problem").isNotNull()).select(
            "report_id", "use_number", "table_name", "used_for", "problem"
        ),
    }


def publish_graph_extracts(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Extend the stored graph with reports and usage edges, and publish it as flat tables.

    Each extract under ``target`` is also registered as a temp view prefixed with ``graph_``. Uses
    with an unmatched or ambiguous table name go to ``unresolved_uses``. Returns each report with
    its resolved uses, or with ``use_number`` 0 if it has none.
    """
    registry = read_table(spark, source, "report_registry")
    require_unique({"reports": registry.select("report_id")})
    with atomic_refresh(spark, target or new_scratch_path(spark, "graph")) as refresh:
        extracts = refresh.write(
            _build_extracts(*store_graph(spark, source, refresh), registry)
        )
    for name, df in extracts.items():
        df.createOrReplaceTempView(VIEW_PREFIX + name)
    return _join_reports_with_uses(
        extracts["reports"], extracts["uses"], extracts["unresolved_uses"]
    )
