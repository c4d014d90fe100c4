"""Materialized intermediate tables whose disk space can be freed once the next step completes."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from tallyhouse.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class StoredTable:
    """A table written by :func:`store`, with the row count and metrics observed while writing."""

    rows: DataFrame
    size: int
    measures: dict[str, Any]
    _path: str

    def discard(self) -> None:
        """Delete the table. Call only after all downstream results are stored or collected."""
        sc = self.rows.sparkSession.sparkContext
        hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(self._path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def store(rows: DataFrame, purpose: str, **measures: Column) -> StoredTable:
    """Write ``rows`` to a new path in the shared checkpoint directory and clean up shuffle files.

    The written table survives executor loss, so its upstream shuffle files are no longer needed.
    """
    spark = rows.sparkSession
    observation = Observation()
    path = new_scratch_path(spark, purpose)
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    metric_cols = (value.alias(name) for name, value in measures.items())
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        observed_df = rows.observe(observation, count("*").alias("size"), *metric_cols)
        observed_df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    metrics = observation.get
    return StoredTable(
        spark.read.schema(rows.schema).parquet(path), metrics.pop("size"), metrics, path
    )
