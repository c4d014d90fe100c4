"""Ingest raw job log extracts: conform, validate, decode, and quarantine invalid entries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, count_if, isnull, when
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.clock import format_time_of_day
from tallyhouse.functions.packed import (
    packed_date,
    packed_duration,
    packed_time,
    parse_packed_timestamp,
)
from tallyhouse.operators.job_log import VALID, verdict
from tallyhouse.operators.joins import repartition_by_range
from tallyhouse.sources.schemas import get_table_schema
from tallyhouse.sources.scratch import materialize_measuring
from tallyhouse.sources.sinks import publish_all
from tallyhouse.sources.tables import conform_to_schema, read_extract

IDENTITY_COLUMNS = ("instance_id", "server_name", "job_id", "step_id", "run_status")
NUMBER_COLUMNS = (
    "instance_id",
    "step_id",
    "run_status",
    "run_date",
    "run_time",
    "run_duration",
)
RAW_COLUMNS = {f"raw_{name}": name for name in NUMBER_COLUMNS}


def _log_fields() -> list[StructField]:
    return [
        field
        for field in get_table_schema("job_history")
        if field.name != "collected_at"
    ]


def _extract_schema(taken_from: Mapping[str, str]) -> StructType:
    """Return the required file schema. Numbers are read as strings to preserve malformed values."""
    names = (taken_from.get(field.name, field.name) for field in _log_fields())
    return StructType([StructField(name, StringType()) for name in names])


def _parse_and_validate(extract: DataFrame, taken_from: Mapping[str, str]) -> DataFrame:
    """Cast to the log schema, keep the raw numeric strings, and add the validation result."""
    schema = StructType(
        [*_log_fields(), *(StructField(raw, StringType()) for raw in RAW_COLUMNS)]
    )
    raw_mapping = {raw: taken_from.get(name, name) for raw, name in RAW_COLUMNS.items()}
    entries = conform_to_schema(
        extract, schema, taken_from={**taken_from, **raw_mapping}, lenient=True
    )
    has_null_identity = array_contains(array(*map(isnull, IDENTITY_COLUMNS)), True)
    return entries.withColumn(
        "verdict", when(has_null_identity, "bad_identity").otherwise(verdict())
    )


def _deduplicate_and_decode(entries: DataFrame, row_count: int) -> DataFrame:
    """Deduplicate the ``row_count`` input entries and decode their packed values where possible.

    The output is sorted by job so that each file stores a job's long ID and server only once.
    """
    instance_id, *other_identity_cols = IDENTITY_COLUMNS
    sort_cols = ("job_id", instance_id, "run_date", "run_time")
    return (
        repartition_by_range(entries, sort_cols, row_count)
        .groupBy(*entries.columns)
        .count()
        .sortWithinPartitions(*sort_cols)
        .select(
            instance_id,
            col("count").alias("copies"),
            "verdict",
            *other_identity_cols,
            packed_date("run_date").alias("run_day"),
            format_time_of_day(packed_time("run_time")).alias("start_time"),
            parse_packed_timestamp("run_date", "run_time").alias("started_at"),
            packed_duration("run_duration").alias("duration_seconds"),
            "message",
            *(raw for raw in RAW_COLUMNS if raw in entries.columns),
        )
    )


def ingest_history_extract(
    spark: SparkSession,
    source: str,
    *,
    target: str,
    file_format: str = "csv",
    taken_from: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate, decode and store the job log files in ``source``, quarantining invalid entries.

    Overwrites ``accepted_entries`` and ``quarantined_entries`` under ``target``; the latter also
    keeps the raw numeric strings. Returns their union, deduplicated, with each entry's occurrence
    count (``copies``) and validation result (``verdict``). The result is ``bad_identity`` if the
    entry's ID, server, job, step or status is missing or can't be parsed.
    ``taken_from`` maps log column names to file column names where they differ.
    """
    taken_from = taken_from or {}
    is_valid = col("verdict") == VALID
    extract = read_extract(spark, source, file_format, _extract_schema(taken_from))
    raw_if_invalid = {raw: when(~is_valid, col(raw)) for raw in RAW_COLUMNS}
    validated = _parse_and_validate(extract, taken_from).withColumns(raw_if_invalid)
    entries, row_counts = materialize_measuring(
        validated, "extract", good=count_if(is_valid), bad=count_if(~is_valid)
    )
    valid = entries.filter(is_valid).drop(*RAW_COLUMNS)
    invalid = entries.filter(~is_valid)
    tables = {
        "accepted_entries": _deduplicate_and_decode(valid, row_counts["good"]),
        "quarantined_entries": _deduplicate_and_decode(invalid, row_counts["bad"]),
    }
    accepted, quarantined = publish_all(tables, target).values()
    return accepted.unionByName(quarantined.drop(*RAW_COLUMNS))
