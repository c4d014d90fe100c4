"""The dependency graph: tables and views are nodes, foreign keys are edges, reports use nodes.

An edge links the *referenced* object (the parent) to the *referencing* object (the child, which
holds the foreign key). Parallel edges and self-references are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from tallyhouse.functions.text import concat_parts
from tallyhouse.operators.catalog import DATABASE_KEY, KEY_SIDES, USER_TABLE, VIEW
from tallyhouse.operators.joins import lookup, spread_join

DEFAULT_REPORT_TYPE = "SSRS"


def build_object_nodes(objects: DataFrame) -> DataFrame:
    """Return one node per user table or view in the catalog."""
    return objects.filter(col("type_desc").isin(USER_TABLE, VIEW)).select(
        "object_id", *DATABASE_KEY, "schema_name", "object_name", "type_desc"
    )


def build_fk_edges(foreign_keys: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the foreign keys whose endpoints are both in ``nodes``."""
    edges = foreign_keys
    for side in KEY_SIDES:
        join_key = f"{side}_object_id"
        edges = edges.join(
            nodes.select(col("object_id").alias(join_key)), join_key, "left_semi"
        )
    return edges.select(*foreign_keys.columns)


def build_triplets(nodes: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Join edges to both nodes, adding ``<side>_name``, ``<side>_server``, ``<side>_database``."""
    node_attrs = nodes.select("object_id", "object_name", *DATABASE_KEY)
    for side in KEY_SIDES:
        column_names = (
            f"{side}_{suffix}" for suffix in ("object_id", "name", "server", "database")
        )
        foreign_keys = foreign_keys.join(
            node_attrs.toDF(*column_names), f"{side}_object_id"
        )
    return foreign_keys


def neighbours(
    nodes: DataFrame, foreign_keys: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return one row per edge endpoint whose name is in ``names``, across all databases.

    ``direction`` is ``references`` for the target's parents and ``referenced_by`` for its
    dependents.
    """
    return find_parents(nodes, foreign_keys, names).union(
        find_dependents(nodes, foreign_keys, names)
    )


def _find_neighbors(
    nodes: DataFrame,
    foreign_keys: DataFrame,
    names: Sequence[str],
    target_side: str,
    neighbor_side: str,
    direction: str,
) -> DataFrame:
    """Filter to the named nodes first, so only their edges are joined to the other endpoint."""
    targets = nodes.filter(col("object_name").isin(*names))
    targets = targets.selectExpr(
        "object_id AS target_id", "object_name AS target_name", *DATABASE_KEY
    )
    neighbor_nodes = nodes.selectExpr(
        "object_id AS neighbour_id", "object_name AS neighbour_name"
    )
    renames = {
        f"{target_side}_object_id": "target_id",
        f"{neighbor_side}_object_id": "neighbour_id",
    }
    return (
        foreign_keys.withColumnsRenamed(renames)
        .join(targets, "target_id")
        .join(neighbor_nodes, "neighbour_id")
        .withColumn("direction", lit(direction))
        .select(
            "constraint_id",
            "direction",
            *targets.columns,
            *neighbor_nodes.columns,
            "constraint_name",
        )
    )


def find_parents(
    nodes: DataFrame, foreign_keys: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the tables that the named tables reference."""
    return _find_neighbors(
        nodes, foreign_keys, names, "referencing", "referenced", "references"
    )


def find_dependents(
    nodes: DataFrame, foreign_keys: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return the tables that reference the named tables."""
    return _find_neighbors(
        nodes, foreign_keys, names, "referenced", "referencing", "referenced_by"
    )


def count_references(nodes: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    """Count incoming edges per object name and rank within each database; ties share a rank.

    Ranking sorts only a database's distinct counts: at most about ``sqrt(2n)`` for ``n`` edges.
    """
    counts = (
        build_triplets(nodes, foreign_keys)
        .groupBy("referenced_server", "referenced_database", "referenced_name")
        .count()
        .toDF(*DATABASE_KEY, "object_name", "reference_count")
    )
    rank_window = Window.partitionBy(*DATABASE_KEY).orderBy(desc("reference_count"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    rank_keys = [*DATABASE_KEY, "reference_count"]
    ranks = (
        counts.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, rank.cast("int").alias("reference_rank"))
    )
    return lookup(counts, ranks, rank_keys)


def find_two_hop_paths(edges: DataFrame) -> DataFrame:
    """Find all parent-child-grandchild paths in :func:`build_triplets` output; nodes may repeat."""
    first_hop = edges.select(
        col("constraint_id").alias("first_constraint_id"),
        col("constraint_name").alias("first_constraint_name"),
        col("referenced_object_id").alias("parent_id"),
        col("referenced_name").alias("parent_name"),
        col("referencing_object_id").alias("child_id"),
        col("referencing_name").alias("child_name"),
    )
    second_hop = edges.select(
        col("constraint_id").alias("second_constraint_id"),
        col("constraint_name").alias("second_constraint_name"),
        col("referenced_object_id").alias("child_id"),
        col("referencing_object_id").alias("grandchild_id"),
        col("referencing_name").alias("grandchild_name"),
    )
    return spread_join(first_hop, second_hop, ["child_id"]).select(
        *(
            f"{hop}_constraint_{suffix}"
            for suffix in ("id", "name")
            for hop in ("first", "second")
        ),
        *(
            f"{role}_{suffix}"
            for suffix in ("id", "name")
            for role in ("parent", "child", "grandchild")
        ),
    )


def build_report_nodes(registry: DataFrame) -> DataFrame:
    """Return one node per report, representing a consumer outside the database."""
    report_type = coalesce("report_type", lit(DEFAULT_REPORT_TYPE)).alias("report_type")
    return registry.select("report_id", "report_name", report_type, *DATABASE_KEY)


def resolve_report_uses(registry: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve each entry in a report's ``uses`` to a node, numbering the entries from 1.

    The registry has no schema names and inconsistent casing, so an entry resolves only if exactly
    one node in the report's database matches its name case-insensitively. Otherwise the node
    columns are null and ``problem`` is ``unknown_table`` or ``ambiguous_table``.
    """
    node_columns = ("object_id", "schema_name", "object_name")
    join_keys = [*DATABASE_KEY, "_lower_name"]
    nodes_by_name = (
        nodes.withColumn("_lower_name", lower("object_name"))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("matches"), F.min(struct(*node_columns)).alias("node"))
    )
    entries = registry.select(
        "*", posexplode("uses").alias("position", "use")
    ).withColumn("_lower_name", lower("use.table_name"))
    match_count = col("matches")
    problem = when(match_count.isNull(), "unknown_table").when(
        match_count > 1, "ambiguous_table"
    )
    return lookup(entries, nodes_by_name, join_keys).select(
        "report_id",
        "report_name",
        (col("position") + 1).alias("use_number"),
        "use.table_name",
        "use.used_for",
        *(
            when(match_count == 1, col("node")[name]).alias(name)
            for name in node_columns
        ),
        problem.alias("problem"),
    )


def build_usage_edges(uses: DataFrame) -> DataFrame:
    """Return the report-to-table edges resolved by :func:`resolve_report_uses`, with duplicates."""
    return uses.filter(col("problem").isNull()).drop("problem", "table_name")


def compute_report_impact(edges: DataFrame, usage_edges: DataFrame) -> DataFrame:
    """Find the reports that use a direct child of each parent in :func:`build_triplets` output."""
    dependencies = edges.select(
        "constraint_id",
        col("referenced_object_id").alias("parent_id"),
        col("referencing_object_id").alias("child_id"),
        col("referenced_name").alias("parent_name"),
        col("referencing_name").alias("child_name"),
        "constraint_name",
    )
    consumers = usage_edges.select(
        col("object_id").alias("child_id"),
        "report_id",
        "use_number",
        "report_name",
        "used_for",
    )
    return spread_join(dependencies, consumers, ["child_id"]).select(
        "constraint_id",
        "report_id",
        "use_number",
        *dependencies.columns[1:],
        "report_name",
        "used_for",
    )


def graph_id(kind: str, *key_columns: str) -> Column:
    """Build an id such as ``object:17``, prefixed with ``kind`` to avoid collisions."""
    return concat_parts(kind, ":", concat_ws(":", *key_columns))
