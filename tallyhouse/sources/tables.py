"""Read source tables from files and conform extracts to their declared schemas."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.schemas import get_table_schema


class MissingColumnsError(ValueError):
    """A source lacks columns that its declared schema requires."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise on missing columns, which Spark would otherwise silently fill with nulls."""
    present = {name.lower() for name in actual}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )


def read_extract(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an extract for :func:`conform_to_schema`, requiring every column in ``schema``."""
    if file_format == "csv":
        extract_df = read_csv(spark, location, schema)
    else:
        extract_df = spark.read.format(file_format).load(location)
    require_columns(extract_df.columns, schema.names, location)
    return extract_df


def read_table(
    spark: SparkSession, source: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``<source>/<table>.<file_format>``, a file or a folder, with its declared schema."""
    location = f"{source}/{table}.{file_format}"
    schema = get_table_schema(table)
    extract_df = read_extract(spark, location, file_format, schema)
    if file_format == "csv":
        return conform_to_schema(extract_df, schema)
    return (
        spark.read.format(file_format)
        .schema(schema)
        .load(location)
        .select(*schema.names)
    )


def load_tables(
    spark: SparkSession, source: str, *tables: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Read several tables from one source and return them in the order given."""
    return run_concurrently(
        spark, lambda table: read_table(spark, source, table, file_format), tables
    )


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    *,
    taken_from: Mapping[str, str] | None = None,
    where: Column | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Rename, cast and drop columns so that ``df`` matches ``schema`` exactly.

    ``taken_from`` maps target columns to differently named source columns; one source column may
    feed several targets. Arrays may arrive as JSON strings. A value that can't be cast raises, or
    becomes null if ``lenient``. ``where`` filters the conformed rows.
    """
    column_mapping = {name: (taken_from or {}).get(name, name) for name in schema.names}
    require_columns(df.columns, column_mapping.values(), "the extract")
    source_types = {field.name.lower(): field.dataType for field in df.schema}

    def cast_column(field: StructField) -> Column:
        source_name = column_mapping[field.name]
        source_col = col("`" + source_name.replace("`", "``") + "`")
        is_string = isinstance(source_types[source_name.lower()], StringType)
        if is_string and isinstance(field.dataType, ArrayType):
            mode = "PERMISSIVE" if lenient else "FAILFAST"
            return from_json(source_col, field.dataType, {"mode": mode})
        return (
            source_col.try_cast(field.dataType)
            if lenient
            else source_col.cast(field.dataType)
        )

    conformed_df = df.select(
        *(cast_column(field).alias(field.name) for field in schema)
    )
    return conformed_df if where is None else conformed_df.filter(where)
