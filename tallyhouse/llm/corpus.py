"""Read and deduplicate the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(
    spark: SparkSession, source: str, table: str, *extra_columns: str
) -> DataFrame:
    """Read only the standard columns and ``extra_columns`` from ``<source>/<table>.parquet``."""
    return spark.read.parquet(f"{source}/{table}.parquet").select(
        *COLUMNS[table], *extra_columns
    )


def deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the smallest row so that the result is deterministic."""
    value_struct = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(F.min(value_struct).alias("_others"))
    return deduplicated.select(*keys, "_others.*").select(*df.columns)
