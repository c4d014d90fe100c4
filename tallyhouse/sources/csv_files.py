"""CSV I/O that preserves quotes, newlines, surrounding whitespace, and empty strings vs. nulls."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# RFC 4180 quoting. A null is written as an empty field, and an empty string as a pair of quotes.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
ROWS_PER_FILE = 100_000


def serialize_arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize array columns to JSON strings for formats that support only scalar values."""
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: to_json(name) for name in array_cols})


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write CSV files to a new directory, each with a header and at most ``ROWS_PER_FILE`` rows.

    Files are never split on read, so a ``compression`` like ``gzip`` does not reduce parallelism.
    """
    writer = serialize_arrays_to_json(df).write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, compression=compression, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with the types in ``schema``; array and undeclared columns become strings.

    The first header only determines column order, and a file with a different header fails the
    read. Records may span lines, so files are not splittable and the file count limits parallelism.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine="true",
        enforceSchema="false",
        mode="FAILFAST",
        # Spark reads even a quoted string equal to nullValue as null, so use a unique sentinel.
        nullValue=uuid.uuid4().hex,
    )
    # Set lineSep explicitly: auto-detection would also normalize line endings inside quoted fields.
    line_sep = "\n"
    header = reader.csv(path, lineSep=line_sep).columns
    if header and header[-1].endswith("\r"):
        line_sep = "\r\n"
        header = reader.csv(path, lineSep=line_sep).columns
    scalar_fields = (
        field for field in schema if not isinstance(field.dataType, ArrayType)
    )
    types_by_name = {field.name.lower(): field.dataType for field in scalar_fields}
    fields = [
        StructField(name, types_by_name.get(name.lower(), StringType()))
        for name in header
    ]
    return reader.csv(path, StructType(fields), lineSep=line_sep)
