"""Helpers for building small DataFrames from inline test data."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import TABLES, get_table_schema


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    struct_type = StructType.fromDDL(schema)
    records = [
        dict(zip(struct_type.names, r if isinstance(r, tuple) else (r,))) for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_source_df(spark: SparkSession, table: str, columns: str, rows) -> DataFrame:
    """Create a source table DataFrame with values for ``columns`` and nulls in all others."""
    records = (dict(zip(columns.split(), row)) for row in rows)
    column_names = get_table_schema(table).names
    return make_df(
        spark,
        TABLES[table],
        [tuple(map(record.get, column_names)) for record in records],
    )


def make_runs_df(spark: SparkSession, runs) -> DataFrame:
    """Create decoded runs on one server from ``(job, start, seconds, status)``, with IDs from 0."""
    rows = []
    for instance_id, (job, start, seconds, status) in enumerate(runs):
        started_at = datetime.fromisoformat(start)
        ended_at = started_at + timedelta(seconds=seconds)
        rows.append(
            (
                instance_id,
                "server",
                job,
                status,
                started_at.date(),
                started_at,
                ended_at,
                seconds,
            )
        )
    schema = """
        instance_id bigint, server_name string, job_id string, run_status int, run_day date,
        started_at timestamp_ntz, ended_at timestamp_ntz, duration_seconds bigint
    """
    return make_df(spark, schema, rows)
