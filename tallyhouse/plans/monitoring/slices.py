"""Filter the monitoring model by several dimensions at once, like slicers on a report page."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tallyhouse.operators import job_log
from tallyhouse.operators.calendars import (
    DateRange,
    add_date_parts,
    add_weeks,
    build_calendar,
)
from tallyhouse.operators.job_definitions import label_categories
from tallyhouse.operators.schedules import job_schedules
from tallyhouse.operators.slicing import Relation, slice_model
from tallyhouse.operators.star import Fact, Link, aggregate_snowflake
from tallyhouse.operators.time_of_day import time_of_day
from tallyhouse.sources.schemas import SCHEDULER_TABLES
from tallyhouse.sources.tables import load_tables

# Cover every date the scheduler can store to avoid scanning fact tables for the calendar bounds.
SCHEDULER_DATE_RANGE = DateRange(date(1753, 1, 1), date(9999, 12, 31))
# The log's packed date and time are foreign keys to the calendar and time-of-day dimensions.
RELATIONS = (
    Relation("agent_jobs", "category_id", "job_categories", "category_id"),
    Relation("agent_alerts", "category_id", "job_categories", "category_id"),
    Relation("job_history", "run_date", "calendar", "date_key"),
    Relation("job_history", "run_time", "time_of_day", "time_key"),
    Relation("job_history", "job_id", "agent_jobs", "job_id"),
    Relation("job_steps", "job_id", "agent_jobs", "job_id"),
    Relation("next_runs", "next_run_date_key", "calendar", "date_key"),
    Relation("next_runs", "job_id", "agent_jobs", "job_id"),
)


def _model(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    tables = dict(zip(SCHEDULER_TABLES, load_tables(spark, source, *SCHEDULER_TABLES)))
    return tables | {
        "job_categories": label_categories(tables["job_categories"]),
        "next_runs": job_schedules(tables["agent_schedules"]),
        "calendar": add_weeks(
            add_date_parts(build_calendar(spark, SCHEDULER_DATE_RANGE))
        ),
        "time_of_day": time_of_day(spark),
    }


def monitoring_filtered_report(
    spark: SparkSession,
    source: str,
    *,
    categories: str = "category_name IN ('Warehouse Loads', 'Unsorted')",
    days: str = "month_key = 202403 AND weekday_number BETWEEN 2 AND 6",
    times: str = "shift_number = 3",
) -> DataFrame:
    """Filter and aggregate runs, step runs, next runs and alerts by server and category.

    Each filter is a SQL predicate on one dimension: category, calendar or time of day. Empty
    filters are ignored. All three apply to runs and step runs, the first two to next runs, and
    only the category filter to alerts.
    """
    filters = {"job_categories": categories, "calendar": days, "time_of_day": times}
    active_filters = {
        name: condition for name, condition in filters.items() if condition
    }
    model = slice_model(_model(spark, source), RELATIONS, active_filters)
    row_count = count("*")
    failure_count = count_if(job_log.has_failed())
    facts = [
        Fact(
            job_log.job_runs(model["job_history"]),
            {
                "run_count": row_count,
                "failed_runs": failure_count,
                "run_seconds": F.sum("duration_seconds"),
            },
        ),
        Fact(
            job_log.step_runs(model["job_history"], model["job_steps"]),
            {"step_run_count": row_count, "failed_step_runs": failure_count},
        ),
        Fact(model["next_runs"], {"next_run_count": row_count}),
        Fact(model["agent_alerts"].drop("job_id"), {"alert_count": row_count}),
    ]
    category_names = model["job_categories"].select("category_id", "category_name")
    links = [
        Link("job_id", model["agent_jobs"].select("job_id", "category_id"), "job_id"),
        Link("category_id", category_names, "category_id"),
    ]
    totals = aggregate_snowflake(facts, links, by=["server_name", "category_name"])
    count_cols = [
        name for fact in facts for name in fact.measures if name != "run_seconds"
    ]
    return totals.fillna(0, count_cols)
