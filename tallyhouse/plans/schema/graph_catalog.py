"""Register the dependency graph as catalog tables and views, so it can be queried by name."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyhouse.operators import graph
from tallyhouse.operators.catalog import foreign_keys
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.named_tables import BucketSpec, NamedSchema
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import load_tables

BUCKETS = 8
# Bucket edges and uses by the referencing table or report, since the referenced side may be skewed.
BUCKET_KEYS = {
    "nodes": "object_id",
    "edges": "referencing_object_id",
    "reports": "report_id",
    "uses": "report_id",
}


def _build_graph_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Build the graph's ``nodes``, ``edges``, ``reports`` and resolved ``uses`` tables."""
    tables = load_tables(
        spark, source, "catalog_objects", "fk_columns", "report_registry"
    )
    objects, fk_columns, registry = tables
    nodes = graph.build_object_nodes(objects)
    usage_edges = graph.build_usage_edges(graph.resolve_report_uses(registry, nodes))
    return {
        "nodes": nodes,
        "edges": graph.build_fk_edges(
            foreign_keys(fk_columns).drop("key_columns"), nodes
        ),
        "reports": graph.build_report_nodes(registry),
        "uses": usage_edges.select("report_id", "use_number", "object_id", "used_for"),
    }


def register_graph(
    spark: SparkSession, source: str, schema: str, location: str, buckets: int = BUCKETS
) -> None:
    """Rebuild nodes, edges, reports and uses as bucketed tables in ``schema`` at ``location``.

    The first run starts by creating empty tables, each with a ``<table>_view`` view, so consumers
    can be configured while the data is still loading.
    """
    named_schema = NamedSchema(spark, schema, location)
    tables = _build_graph_tables(spark, source)
    bucket_specs = {name: BucketSpec(key, buckets) for name, key in BUCKET_KEYS.items()}
    if not named_schema.attach().views:
        named_schema.replace(
            {name: df.limit(0) for name, df in tables.items()}, bucket_specs
        )
        named_schema.define_views(
            {
                f"{name}_view": f"SELECT {', '.join(df.columns)} FROM {{schema}}.{name}"
                for name, df in tables.items()
            }
        )
    named_schema.replace(tables, bucket_specs)


def get_diagram_links(spark: SparkSession, schema: str) -> DataFrame:
    """Return the network diagram's links, reading only the views in ``schema``.

    A ``foreign_key`` link points from the referenced table to the referencing table, and a
    ``report_use`` link from a report to its table. ``weight`` counts parallel foreign keys or
    repeated uses.
    """
    nodes, edges, reports, uses = (
        spark.table(f"`{schema}`.{name}_view") for name in BUCKET_KEYS
    )
    objects = nodes.select("object_id", "object_name", "type_desc")
    inputs_by_kind = {
        "foreign_key": (
            edges.select("referenced_object_id", "referencing_object_id"),
            objects,
        ),
        "report_use": (
            uses.select("report_id", "object_id"),
            reports.select("report_id", "report_name", "report_type"),
        ),
    }
    id_cols = ["source_id", "target_id"]
    attribute_cols = [
        f"{side}_{attr}" for side in ("source", "target") for attr in ("name", "type")
    ]
    return union_by_name(
        links.toDF(*id_cols)
        .groupBy(*id_cols)
        .agg(count("*").alias("weight"))
        .join(objects.toDF("target_id", "target_name", "target_type"), "target_id")
        .join(source_nodes.toDF("source_id", "source_name", "source_type"), "source_id")
        .select(lit(kind).alias("link_kind"), *id_cols, *attribute_cols, "weight")
        for kind, (links, source_nodes) in inputs_by_kind.items()
    )


def build_graph_catalog_views(
    spark: SparkSession,
    source: str,
    *,
    schema: str | None = None,
    location: str | None = None,
    buckets: int = BUCKETS,
    rebuilds: int = 2,
) -> DataFrame:
    """Register the graph as catalog tables and views, and read its links from a new session.

    Without ``schema`` and ``location``, this is a trial run with a generated schema name. A second
    rebuild verifies that the views pick up replaced tables; a scheduled job needs only one.
    """
    if (schema is None) != (location is None):
        raise ValueError("give both a schema and its location, or neither")
    schema = schema or f"graph_{uuid.uuid4().hex}"
    location = location or new_scratch_path(spark, "named-graph")
    for _ in range(rebuilds):
        register_graph(spark, source, schema, location, buckets)
    return get_diagram_links(spark.newSession(), schema)
