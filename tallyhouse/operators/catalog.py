"""Reports on catalog snapshots. Object IDs are globally unique, so one job covers all servers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    substring,
    when,
)

from tallyhouse.functions.numbers import array_sum, plus, integer_divide
from tallyhouse.functions.text import (
    substring_after_last,
    ordered_string_agg,
    concat_parts,
    quoted_name,
)
from tallyhouse.operators.joins import lookup

DATABASE_KEY = ("server_name", "database_name")
KEY_SIDES = ("referencing", "referenced")

# System catalog codes and names.
USER_TABLE = "USER_TABLE"
VIEW = "VIEW"
HEAP, CLUSTERED = 0, 1
UNLIMITED_LENGTH = -1
COMMENT_PROPERTY = "MS_Description"
COMMENT_CLASS = "OBJECT_OR_COLUMN"

# Data types that take a precision and scale, take a length, or use two bytes per character.
PRECISION_TYPES = ("decimal", "numeric")
LENGTH_TYPES = ("char", "varchar", "nchar", "nvarchar", "binary", "varbinary")
TWO_BYTE_TYPES = ("nchar", "nvarchar")


def filter_user_tables(objects: DataFrame) -> DataFrame:
    """Filter catalog objects to user tables, including those shipped with the server."""
    return objects.filter(col("type_desc") == USER_TABLE)


def _is_comment(prop: Column) -> Column:
    return (prop["property_name"] == COMMENT_PROPERTY) & (
        prop["class_desc"] == COMMENT_CLASS
    )


def _is_base_partition() -> Column:
    """Return the heap or clustered index partitions, which store the table's data rows."""
    return F.filter(
        "partition_list", lambda partition: partition["index_id"].isin(HEAP, CLUSTERED)
    )


def stored_rows() -> Column:
    """Return the row count of an object's heap or clustered index, or null if unknown."""
    return array_sum(_is_base_partition()["row_count"])


def _lowest_index_row_count() -> Column:
    """Sum partition row counts for the lowest index ID only, since every index repeats the rows."""

    def make_state(index_id: Column, count: Column) -> Column:
        return struct(index_id.alias("index_id"), count.alias("row_count"))

    def merge(acc: Column, partition: Column) -> Column:
        index_id = partition["index_id"]
        count = partition["row_count"]
        return (
            when(index_id.isNull() | (index_id > acc["index_id"]), acc)
            .when(
                index_id == acc["index_id"],
                make_state(index_id, plus(acc["row_count"], count)),
            )
            .otherwise(make_state(index_id, count))
        )

    initial_state = make_state(lit(None).cast("int"), lit(None).cast("long"))
    return aggregate("partition_list", initial_state, merge)["row_count"]


def qualified_name() -> Column:
    """Format an object's name as ``[schema].[name]``."""
    return concat_parts("[", col("schema_name"), "].[", col("object_name"), "]")


def build_table_inventory(objects: DataFrame) -> DataFrame:
    """List each user table with its qualified name, name suffix, dates, row count and comment."""
    comments = F.filter(
        "property_list", lambda prop: _is_comment(prop) & (prop["minor_id"] == 0)
    )
    return filter_user_tables(objects).select(
        "object_id",
        *DATABASE_KEY,
        "schema_name",
        "object_name",
        qualified_name().alias("qualified_name"),
        substring_after_last("object_name", "_").alias("table_suffix"),
        "create_date",
        "modify_date",
        _lowest_index_row_count().alias("row_count"),
        get(comments, 0)["property_value"].alias("table_comment"),
    )


def add_usage_counts(
    inventory: DataFrame, columns: DataFrame, fk_columns: DataFrame
) -> DataFrame:
    """Add each table's ``column_count``, ``outgoing_keys`` and ``incoming_keys``."""
    endpoints = posexplode(array("referencing_object_id", "referenced_object_id"))
    fk_counts = (
        fk_columns.select("constraint_id", endpoints.alias("side", "object_id"))
        .distinct()
        .groupBy("object_id")
        .agg(
            count_if(col("side") == 0).alias("outgoing_keys"),
            count_if(col("side") == 1).alias("incoming_keys"),
        )
    )
    column_counts = columns.groupBy("object_id").agg(F.count("*").alias("column_count"))
    return (
        inventory.join(column_counts, "object_id", "left")
        .join(fk_counts, "object_id", "left")
        .fillna(0, ["column_count", "outgoing_keys", "incoming_keys"])
    )


def build_storage_snapshot(
    objects: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count, storage type and index count of each non-system user table."""
    index_types = col("index_list.index_type")
    table_type = when(array_contains(index_types, HEAP), "Heap").when(
        array_contains(index_types, CLUSTERED), "Clustered"
    )
    index_count = array_size(
        F.filter(index_types, lambda index_type: index_type != HEAP)
    )
    return (
        filter_user_tables(objects)
        .filter(~col("is_system") & (array_size(_is_base_partition()) > 0))
        .select(
            "object_id",
            *DATABASE_KEY,
            "schema_name",
            "object_name",
            stored_rows().alias("row_count"),
            table_type.alias("table_type"),
            when(array_size(index_types) > 0, index_count).alias("index_count"),
            *passthrough_cols,
        )
    )


def _declared_length() -> Column:
    """Return a column's length in characters; the catalog stores it in bytes."""
    byte_length = col("max_length")
    is_two_byte = col("type_name").isin(*TWO_BYTE_TYPES) & (
        byte_length != UNLIMITED_LENGTH
    )
    return when(is_two_byte, integer_divide(byte_length, 2).cast("int")).otherwise(
        byte_length
    )


def _column_ddl() -> Column:
    """A column as it stands in a table statement, such as ``,[Rate] decimal(18, 2) NULL``."""
    type_name = col("type_name")
    length = when(col("max_length") == UNLIMITED_LENGTH, "MAX").otherwise(
        _declared_length().cast("string")
    )
    precision = concat_parts("(", col("num_precision"), ", ", col("num_scale"), ")")
    type_params = (
        when(type_name.isin(*PRECISION_TYPES), precision)
        .when(type_name.isin(*LENGTH_TYPES), concat_parts("(", length, ")"))
        .otherwise("")
    )
    comma = when(col("column_id") == 1, "").otherwise(",")
    nullability = when(~col("is_nullable"), " NOT NULL").otherwise(" NULL")
    return concat_parts(
        comma, "[", col("column_name"), "] ", type_name, type_params, nullability
    )


def build_column_dictionary(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """List each user table column with its type, size, flags, default, comment and definition."""
    tables = filter_user_tables(objects)
    comments = (
        tables.select(
            "object_id", posexplode("property_list").alias("position", "entry")
        )
        .filter(_is_comment(col("entry")))
        .groupBy("object_id", col("entry.minor_id").alias("column_id"))
        .agg(min_by("entry.property_value", "position").alias("column_comment"))
    )
    unwrapped_default = substring("default_text", 2, F.length("default_text") - 2)
    return (
        columns.join(tables.select("object_id", "object_name"), "object_id")
        .join(comments, ["object_id", "column_id"], "left")
        .select(
            "object_id",
            "column_id",
            "object_name",
            "column_name",
            "type_name",
            "user_type_name",
            _declared_length().alias("column_length"),
            "num_precision",
            "num_scale",
            "is_nullable",
            "is_identity",
            "is_computed",
            "is_ansi_padded",
            coalesce("default_name", lit("")).alias("default_name"),
            coalesce(unwrapped_default, lit("")).alias("default_value"),
            "column_comment",
            _column_ddl().alias("column_definition"),
        )
    )


def build_column_definitions(columns: DataFrame, objects: DataFrame) -> DataFrame:
    """Build each user table's column DDL, with one line per column that has a base type."""
    table_ddl = columns.groupBy("object_id").agg(
        F.count("*").alias("column_count"),
        ordered_string_agg(_column_ddl(), "\n", "column_id").alias("definition"),
    )
    return (
        filter_user_tables(objects)
        .select("object_id", "object_name")
        .join(table_ddl, "object_id")
    )


def foreign_keys(fk_columns: DataFrame) -> DataFrame:
    """Return one row per foreign key, with its number of column pairs in ``key_columns``.

    The constraint name and object IDs come from the first column pair.
    """
    constraint_cols = (
        "constraint_name",
        "referencing_object_id",
        "referenced_object_id",
    )
    return fk_columns.groupBy("constraint_id").agg(
        *(min_by(name, "key_position").alias(name) for name in constraint_cols),
        F.count("*").alias("key_columns"),
    )


def _with_column_name(pairs: DataFrame, columns: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_column``, which is null if the column is missing from the catalog."""
    join_keys = [f"{side}_object_id", f"{side}_column_id"]
    names = columns.select("object_id", "column_id", "column_name").toDF(
        *join_keys, f"{side}_column"
    )
    return pairs.join(names, join_keys, "left")


def get_referenced_columns(fk_columns: DataFrame, columns: DataFrame) -> DataFrame:
    """Return the foreign key count and referenced columns for each pair of related objects."""
    names = ordered_string_agg(
        quoted_name("referenced_column"), ", ", "constraint_id", "key_position"
    )
    return (
        _with_column_name(fk_columns, columns, "referenced")
        .groupBy("referenced_object_id", "referencing_object_id")
        .agg(
            size(collect_set("constraint_id")).cast("long").alias("constraint_count"),
            names.alias("column_names"),
        )
    )


def add_column_pairs(
    fks: DataFrame, fk_columns: DataFrame, columns: DataFrame
) -> DataFrame:
    """Add ``constraint_columns``: ordered column pairs formatted as ``[child].[a] = [parent].[b]``.

    ``fks`` must have ``_object_id`` and ``_name`` columns for both sides. Pairs with an unknown
    column are skipped. Foreign keys with no resolved pairs are kept with a null value.
    """
    pairs = lookup(
        fk_columns.select(
            "constraint_id", "key_position", *(f"{s}_column_id" for s in KEY_SIDES)
        ),
        fks,
        ["constraint_id"],
        "inner",
    )
    for side in KEY_SIDES:
        pairs = _with_column_name(pairs, columns, side)
    child, parent = (
        concat_parts(quoted_name(f"{side}_name"), ".", quoted_name(f"{side}_column"))
        for side in KEY_SIDES
    )
    formatted_pairs = ordered_string_agg(
        concat_parts(child, " = ", parent), ", ", "key_position"
    )
    return pairs.groupBy(*fks.columns).agg(formatted_pairs.alias("constraint_columns"))


def build_relationship_report(
    fks: DataFrame, inventory: DataFrame, parts: Sequence[str] = ("table", "rows")
) -> DataFrame:
    """List each foreign key with attributes of its referencing and referenced tables.

    ``parts`` selects from ``name``, ``table`` (qualified name) and ``rows`` (row count).
    Attributes are null for tables missing from the inventory.
    """
    source_cols = {
        "name": "object_name",
        "table": "qualified_name",
        "rows": "row_count",
    }
    tables = inventory.select("object_id", *(source_cols[part] for part in parts))
    output_cols = []
    for side in KEY_SIDES:
        side_cols = [f"{side}_{part}" for part in ("object_id", *parts)]
        fks = fks.join(tables.toDF(*side_cols), side_cols[0], "left")
        output_cols += side_cols
    return fks.select("constraint_id", "constraint_name", "key_columns", *output_cols)
