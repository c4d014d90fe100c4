"""Parquet sinks that a job can retry after a failure without duplicating or losing rows.

Full overwrites go through :mod:`~tallyhouse.sources.versions`, so a failure leaves the previous
version intact. The other writers overwrite whole partitions of unversioned tables, and never
rewrite rows that exist only in the files being replaced. Each table allows one writer at a time.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.sources.versions import (
    Location,
    Model,
    rebalance_partitions,
    open_model,
    atomic_refresh,
)

BATCH_COLUMN = "load_batch"
MAX_LISTED_PARTITIONS = 5_000
# The name that a standalone published table has within its model.
_DEFAULT_TABLE_NAME = "table"


def _find_published_table(spark: SparkSession, path: str) -> tuple[Model, str] | None:
    """Resolve ``path`` to its single- or multi-table model and table name, if it is versioned."""
    for target, _, name in (
        (path, "", _DEFAULT_TABLE_NAME),
        path.rstrip("/").rpartition("/"),
    ):
        if target and name in (model := open_model(spark, target)).entries:
            return model, name
    return None


def read_stored(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the table at ``path``, using the latest version if it is versioned.

    With ``schema``, select its columns in order and return an empty DataFrame for a missing table.
    """
    if published := _find_published_table(spark, path):
        model, name = published
        return model[name].select(*schema.names) if schema else model[name]
    if schema is None:
        return spark.read.parquet(path)
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(lit(False))


def publish(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    view: str | None = None,
) -> DataFrame:
    """Write ``df`` to ``path`` with the given Spark save mode and return the stored table.

    An overwrite creates a new version, visible to :func:`read_stored` once committed. So does an
    append to a versioned table, which keeps its partitioning. An append to an unversioned table
    just adds files. If ``view`` is set, the table is also registered as a temp view of that name.
    """
    spark = df.sparkSession
    published = _find_published_table(df.sparkSession, path)
    model, name = published or (Model(spark, path), _DEFAULT_TABLE_NAME)
    if mode == "overwrite":
        stored_df = publish_all(
            {name: df}, model.target, partition_by={name: partition_by}
        )[name]
    elif mode == "append" and published:
        with atomic_refresh(spark, model.target) as refresh:
            refresh.append({name: df})
        stored_df = refresh.model[name]
    else:
        writer = (
            rebalance_partitions(df, partition_by)
            .write.mode(mode)
            .partitionBy(*partition_by)
        )
        writer.parquet(model.folders(name)[0] if published else path)
        stored_df = read_stored(spark, path, df.schema)
    if view:
        stored_df.createOrReplaceTempView(view)
    return stored_df


def publish_all(
    tables: Mapping[str, DataFrame],
    target: str,
    *,
    partition_by: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """Atomically overwrite ``<target>/<name>`` for all tables and return the stored tables."""
    with atomic_refresh(next(iter(tables.values())).sparkSession, target) as refresh:
        return refresh.write(tables, partition_by)


def _require_unversioned(spark: SparkSession, path: str) -> None:
    if _find_published_table(spark, path):
        raise ValueError(
            f"{path} has versions, and its readers wouldn't see a replaced partition"
        )


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _require_unversioned(df.sparkSession, path)
    (
        rebalance_partitions(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _escape_partition_value(value: int | date | str) -> str:
    """Percent-encode ASCII punctuation in a partition value so that Spark can read it back."""
    return re.sub(
        r"[^\w.\-\x80-\U0010ffff]", lambda match: f"%{ord(match[0]):02X}", str(value)
    )


def replace_partition(
    df: DataFrame, path: str, partition: Mapping[str, int | date | str]
) -> None:
    """Overwrite the specified partition, even if ``df`` is empty."""
    _require_unversioned(df.sparkSession, path)
    partition_path = "/".join(
        f"{name}={_escape_partition_value(value)}" for name, value in partition.items()
    )
    df.drop(*partition).write.mode("overwrite").parquet(f"{path}/{partition_path}")


def build_partition_filter(df: DataFrame, partition: str) -> Column:
    """Build a partition pruning predicate that matches the partitions present in ``df``.

    If there are more than ``MAX_LISTED_PARTITIONS``, the predicate matches all partitions.
    """
    values = [
        row[0]
        for row in df.select(partition).distinct().take(MAX_LISTED_PARTITIONS + 1)
    ]
    if len(values) > MAX_LISTED_PARTITIONS:
        return lit(True)
    predicate = col(partition).isin(values)
    return predicate | col(partition).isNull() if None in values else predicate


def insert_new_rows(
    df: DataFrame, path: str, *, key: Sequence[str], partition: str, batch: int
) -> DataFrame:
    """Insert the rows of a deduplicated batch whose keys no other batch has written.

    A key must always map to the same partition, as only the affected partitions are scanned.
    Each batch writes its own subpartitions, so retries are idempotent and earlier batches' files
    are left unchanged. Returns the affected partitions, including rows from all batches.
    """
    spark = df.sparkSession
    batch_df = df.withColumn(BATCH_COLUMN, lit(batch))
    partition_filter = build_partition_filter(df, partition)
    existing_df = read_stored(spark, path, batch_df.schema).filter(
        partition_filter & (col(BATCH_COLUMN) != batch)
    )
    new_df = batch_df.join(existing_df, [partition, *key], "left_anti")
    replace_partitions(new_df, path, [partition, BATCH_COLUMN])
    return read_stored(spark, path, batch_df.schema).filter(partition_filter)
