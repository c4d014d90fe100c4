"""Schedule adherence: compare actual job starts with scheduled starts."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendars import DateRange, get_date_range
from tallyhouse.operators.job_log import run_starts
from tallyhouse.operators.planned_starts import (
    missed_starts,
    planned_days,
    undetermined_schedules,
)
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.sinks import publish
from tallyhouse.sources.tables import load_tables

log = logging.getLogger(__name__)


def missed_scheduled_runs(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Return missed starts per schedule, job and day. These are not logged as failures.

    The last day of the log is incomplete and is excluded. A run on any server counts, regardless of
    outcome. Enabled schedules whose start times cannot be derived from their codes are written to
    ``<target>/undetermined_schedules`` with the reason, and their count is logged as a warning.
    """
    tables = load_tables(spark, source, "agent_schedules", "agent_jobs", "job_history")
    schedules, jobs, history = tables
    path = f"{target or new_scratch_path(spark, 'adherence')}/undetermined_schedules"
    if count := publish(undetermined_schedules(schedules), path).count():
        log.warning("%d enabled schedules don't fix their starts: %s", count, path)
    actual_starts = materialize(run_starts(history), "run-starts")
    log_range = get_date_range(actual_starts, "run_day")
    complete_days = DateRange(log_range.first, log_range.last - timedelta(days=1))
    return missed_starts(planned_days(schedules, jobs, complete_days), actual_starts)
