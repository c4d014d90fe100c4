"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics. Nothing is deleted here, because a lazy DataFrame may still
read it. An application's tables share one subdirectory, which can be removed once it has ended.
"""

import re
import tempfile
import uuid
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class MaterializedTable(NamedTuple):
    """A materialized intermediate table and its row count."""

    rows: DataFrame
    size: int


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    app_dir = f"tallyhouse-{spark.sparkContext.applicationId}"
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_dir}/{purpose}-{uuid.uuid4().hex}"


def _write(
    rows: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    metric_cols = [expr.alias(name) for name, expr in measures.items()]
    (rows.observe(observation, *metric_cols) if metric_cols else rows).write.parquet(
        path
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metric_cols else {}
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch path and return a DataFrame that reads it back."""
    return materialize_measuring(rows, purpose)[0]


def materialize_measuring(
    rows: DataFrame, purpose: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also collect aggregate metrics in the same job."""
    return _write(rows, new_scratch_path(rows.sparkSession, purpose), **measures)


def materialize_with_count(rows: DataFrame, purpose: str) -> MaterializedTable:
    """Like :func:`materialize`, but also count the rows in the same job."""
    materialized_df, metrics = materialize_measuring(rows, purpose, size=count("*"))
    return MaterializedTable(materialized_df, metrics["size"])


class AppendOnlyTable:
    """An intermediate table that each iteration appends to without rewriting existing rows."""

    def __init__(self, template_df: DataFrame, purpose: str):
        self._folder = new_scratch_path(template_df.sparkSession, purpose)
        self._parts = 0
        self.rows, self.size = template_df.limit(0), 0

    def add(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Append ``rows`` and return them with their metrics, like :func:`materialize_measuring`."""
        appended_df, metrics = _write(
            rows, f"{self._folder}/{self._parts}", size=count("*"), **measures
        )
        self._parts, self.size = self._parts + 1, self.size + metrics["size"]
        reader = rows.sparkSession.read.schema(rows.schema)
        self.rows = reader.parquet(self._folder, recursiveFileLookup=True)
        return appended_df, metrics
