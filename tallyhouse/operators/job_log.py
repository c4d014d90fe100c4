"""Parse the scheduler log into job runs and step attempts with decoded timestamps.

An entry with step 0 records a whole job *run*; an entry with a higher step records an *attempt* at
that step. Entries may be ingested twice, and are valid only if their start and duration decode.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnotnull, struct, when

from tallyhouse.functions.clock import add_seconds, format_time_of_day
from tallyhouse.functions.packed import packed_date, packed_duration, packed_time
from tallyhouse.operators.joins import repartition_by_range
from tallyhouse.sources.constants import constant_table
from tallyhouse.sources.scratch import materialize

# Scheduler run status codes.
STATUS_LABELS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled", 4: "Running"}
SUCCEEDED = 1
JOB_OUTCOME_STEP_ID = 0

VALID = "ok"
SERVER_JOB_KEY = ("server_name", "job_id")
RUN_DETAIL_COLUMNS = (*SERVER_JOB_KEY, "run_status")


def has_failed() -> Column:
    """Return whether a run or attempt didn't succeed, including retry, canceled and running."""
    return col("run_status") != SUCCEEDED


def statuses(spark: SparkSession) -> DataFrame:
    """Return the run status dimension."""
    return constant_table(
        spark, STATUS_LABELS.items(), "run_status int, status_label string"
    )


def decode_packed(
    df: DataFrame,
    timestamp_prefixes: Sequence[str] = (),
    duration_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Decode the packed columns with the given prefixes in any scheduler table.

    Each ``_date`` and ``_time`` pair yields ``_day``, ``_at`` and ``_clock`` (``HH:mm:ss``); the
    last two are null unless both parts are valid. Each ``_duration`` yields ``_seconds``.
    """
    decoded = {
        f"{prefix}_seconds": packed_duration(f"{prefix}_duration")
        for prefix in duration_prefixes
    }
    derived = {}
    for prefix in timestamp_prefixes:
        day, second = f"{prefix}_day", f"_{prefix}_second"
        decoded |= {
            day: packed_date(f"{prefix}_date"),
            second: packed_time(f"{prefix}_time"),
        }
        derived[f"{prefix}_at"] = add_seconds(day, second)
        derived[f"{prefix}_clock"] = when(isnotnull(day), format_time_of_day(second))
    return (
        df.withColumns(decoded)
        .withColumns(derived)
        .drop(*(f"_{p}_second" for p in timestamp_prefixes))
    )


def verdict() -> Column:
    """Return a log entry's first validation error, or ``ok``."""
    return (
        when(packed_date("run_date").isNull(), "bad_date")
        .when(packed_time("run_time").isNull(), "bad_time")
        .when(packed_duration("run_duration").isNull(), "bad_duration")
        .otherwise(VALID)
    )


def get_rejected_entries(history: DataFrame) -> DataFrame:
    """Return the deduplicated invalid entries with their raw values and ``verdict``."""
    return (
        history.withColumn("verdict", verdict())
        .filter(col("verdict") != VALID)
        .distinct()
    )


def may_overlap_day(day: date) -> Column:
    """Return a predicate on raw entries that matches a superset of those running on ``day``.

    It compares the packed values directly, so the scan can skip old files with no long runs.
    """
    previous_day, target_day = (
        int(f"{d:%Y%m%d}") for d in (day - timedelta(days=1), day)
    )
    # A packed duration of 22 hours is under a day even with 99 minutes and 99 seconds.
    is_long = col("run_duration") >= 23_00_00
    return (col("run_date") <= target_day) & (
        (col("run_date") >= previous_day) | is_long
    )


def _decode_entries(history: DataFrame, *columns: str) -> DataFrame:
    decoded = struct(
        packed_date("run_date").alias("run_day"),
        packed_time("run_time").alias("start_second"),
        packed_duration("run_duration").alias("duration_seconds"),
    )
    # A generator decodes each entry once; a projection would be inlined into every later filter.
    return history.select(*columns, inline(array(decoded)))


def _is_valid() -> Column:
    return (
        isnotnull("run_day") & isnotnull("start_second") & isnotnull("duration_seconds")
    )


def _add_run_timestamps(entries: DataFrame, details: Sequence[str]) -> DataFrame:
    start = col("start_second")
    duration = col("duration_seconds")
    return entries.select(
        "instance_id",
        *details,
        "run_day",
        add_seconds("run_day", start).alias("started_at"),
        add_seconds("run_day", start + duration).alias("ended_at"),
        duration,
    )


def log_entries(
    history: DataFrame, details: Sequence[str], keep_copies: bool = False
) -> DataFrame:
    """Return distinct valid entries: ``instance_id``, ``details``, day, start, end and duration.

    Duplicates match in every column, so they collapse before the shuffle and filters on ``details``
    are still pushed down. Request only the ``details`` you need, as each is shuffled. Callers that
    drop most entries can set ``keep_copies`` to skip the shuffle and deduplicate after filtering.
    """
    valid_df = _decode_entries(history, "instance_id", *details).filter(_is_valid())
    return _add_run_timestamps(
        valid_df if keep_copies else valid_df.distinct(), details
    )


class SplitLog(NamedTuple):
    """Results of :func:`job_runs`, :func:`get_step_attempts` and :func:`get_rejected_entries`."""

    runs: DataFrame
    attempts: DataFrame
    rejected: DataFrame


def split_log(history: DataFrame) -> SplitLog:
    """Eagerly decode, deduplicate and materialize the log for callers that need all three outputs.

    The log is counted and sampled first to range-partition it by job. The long job ids and server
    names then compress well, both in the files and in downstream shuffles.
    """
    details = [*RUN_DETAIL_COLUMNS, "step_id"]
    sort_keys = ("job_id", "step_id", "instance_id")
    entries = _decode_entries(history, "*").select(
        "instance_id",
        *details,
        "run_day",
        "start_second",
        "duration_seconds",
        when(~_is_valid(), struct(*history.columns)).alias("rejected"),
    )
    deduplicated = repartition_by_range(entries, sort_keys, history.count()).distinct()
    entries = materialize(deduplicated.sortWithinPartitions(*sort_keys), "log-entries")
    valid_df = entries.filter(_is_valid())
    return SplitLog(
        _add_run_timestamps(
            valid_df.filter(col("step_id") == JOB_OUTCOME_STEP_ID), RUN_DETAIL_COLUMNS
        ),
        _add_run_timestamps(
            valid_df.filter(col("step_id") > JOB_OUTCOME_STEP_ID), details
        ),
        entries.filter(~_is_valid())
        .select("rejected.*")
        .withColumn("verdict", verdict()),
    )


def job_runs(
    history: DataFrame,
    details: Sequence[str] = RUN_DETAIL_COLUMNS,
    keep_copies: bool = False,
) -> DataFrame:
    """Return job-level runs, including runs of deleted jobs."""
    return log_entries(
        history.filter(col("step_id") == JOB_OUTCOME_STEP_ID), details, keep_copies
    )


def run_starts(history: DataFrame) -> DataFrame:
    """Return distinct ``run_day`` and ``start_second`` per job, even if the duration is invalid."""
    decoded = _decode_entries(
        history.filter(col("step_id") == JOB_OUTCOME_STEP_ID), "job_id"
    )
    return decoded.drop("duration_seconds").dropna().distinct()


def get_step_attempts(
    history: DataFrame, details: Sequence[str] = RUN_DETAIL_COLUMNS
) -> DataFrame:
    """Return step attempts with their ``step_id``; each retry is a separate row."""
    return log_entries(
        history.filter(col("step_id") > JOB_OUTCOME_STEP_ID), [*details, "step_id"]
    )


def join_existing_steps(attempts: DataFrame, steps: DataFrame) -> DataFrame:
    """Keep attempts whose step still exists, adding ``step_uid`` and ``step_name``."""
    step_lookup = steps.select("job_id", "step_id", "step_uid", "step_name")
    return attempts.join(step_lookup, ["job_id", "step_id"])


def step_runs(
    history: DataFrame, steps: DataFrame, details: Sequence[str] = RUN_DETAIL_COLUMNS
) -> DataFrame:
    """Extract step attempts from the log and apply :func:`join_existing_steps`."""
    return join_existing_steps(get_step_attempts(history, details), steps)
