"""Reports on the tables, columns and foreign keys of every database in the catalog."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators import catalog
from tallyhouse.sources.schemas import CATALOG_TABLES
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import publish_all, read_stored, replace_partition
from tallyhouse.sources.tables import load_tables, read_table

SNAPSHOT_TIMES = (
    datetime(2024, 3, 19, 0, 5, 0),
    datetime(2024, 3, 20, 6, 30, 15),
    datetime(2024, 3, 20, 6, 30, 15),
)


def column_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Build a data dictionary of user-table columns: type, size, flags, default and comment."""
    tables = load_tables(spark, source, "catalog_columns", "catalog_objects")
    return catalog.build_column_dictionary(*tables).drop("column_definition")


def column_definitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the DDL column definitions for each user table."""
    tables = load_tables(spark, source, "catalog_columns", "catalog_objects")
    return catalog.build_column_definitions(*tables)


def relationship_report(spark: SparkSession, source: str) -> DataFrame:
    """List each foreign key with the qualified names and row counts of both tables."""
    fk_columns, objects = load_tables(spark, source, "fk_columns", "catalog_objects")
    return catalog.build_relationship_report(
        catalog.foreign_keys(fk_columns), catalog.build_table_inventory(objects)
    )


def referenced_columns(spark: SparkSession, source: str) -> DataFrame:
    """List the columns referenced by foreign keys for each pair of related tables."""
    return catalog.get_referenced_columns(
        *load_tables(spark, source, "fk_columns", "catalog_columns")
    )


def schema_report_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    server: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the stored schema report and return its table inventory.

    Writes ``tables``, ``child_tables``, ``columns`` and ``table_relationships`` under ``target``.
    Covers the whole catalog unless filtered by ``server`` or ``database``.
    """
    objects, columns, fk_columns = load_tables(spark, source, *CATALOG_TABLES)
    fks = catalog.foreign_keys(fk_columns)
    full_inventory = catalog.build_table_inventory(objects)
    for filter_col, filter_value in zip(catalog.DATABASE_KEY, (server, database)):
        if filter_value is not None:
            objects = objects.filter(col(filter_col) == filter_value)
    if server is not None or database is not None:
        referencing_ids = objects.select(
            col("object_id").alias("referencing_object_id")
        )
        fks = fks.join(referencing_ids, "referencing_object_id", "left_semi")

    inventory = catalog.build_table_inventory(objects)
    relationships = catalog.build_relationship_report(
        fks, full_inventory, parts=("name", "table", "rows")
    )
    report = {
        "tables": catalog.add_usage_counts(inventory, columns, fk_columns),
        "child_tables": inventory.select(
            "object_id",
            col("schema_name").alias("child_schema"),
            col("object_name").alias("child_table"),
            col("qualified_name").alias("child_qualified_name"),
            col("row_count").alias("child_rows"),
        ),
        "columns": catalog.build_column_dictionary(columns, objects),
        "table_relationships": catalog.add_column_pairs(
            relationships, fk_columns, columns
        ),
    }
    return publish_all(report, target or new_scratch_path(spark, "schema-report"))[
        "tables"
    ]


def append_storage_snapshot(
    spark: SparkSession, source: str, target: str, as_of: datetime
) -> DataFrame:
    """Append a snapshot of table sizes and storage types to ``<target>/storage_history``.

    Each snapshot has its own partition, so rerunning with the same ``as_of`` overwrites it without
    adding duplicates. Returns the full history.
    """
    partition_spec = {
        "snapshot_date_key": int(f"{as_of:%Y%m%d}"),
        "snapshot_time_key": int(f"{as_of:%H%M%S}"),
    }
    table_sizes = catalog.build_storage_snapshot(
        read_table(spark, source, "catalog_objects")
    )
    snapshot = table_sizes.select(
        "object_id",
        *(lit(value).alias(name) for name, value in partition_spec.items()),
        *table_sizes.drop("object_id").columns,
    )
    path = f"{target}/storage_history"
    replace_partition(snapshot, path, partition_spec)
    return read_stored(spark, path, snapshot.schema)


def storage_snapshot_append(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    as_of: Sequence[datetime] = SNAPSHOT_TIMES,
) -> DataFrame:
    """Write a storage snapshot for each timestamp (duplicates allowed) and return the history."""
    if not as_of:
        raise ValueError("name at least one time to take a snapshot at")
    target = target or new_scratch_path(spark, "storage")
    return [
        append_storage_snapshot(spark, source, target, timestamp) for timestamp in as_of
    ][-1]
