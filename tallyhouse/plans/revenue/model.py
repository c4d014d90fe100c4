"""Refresh a stored time intelligence model: a fact table's calendar and measures table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.calendars import (
    CALENDAR_DATE,
    get_date_range,
    build_standard_calendar,
)
from tallyhouse.operators.quality import require_gap_free
from tallyhouse.operators.time_intelligence import Measure, measure_pack
from tallyhouse.plans.revenue.order_lines import ORDERS, REVENUE, UNITS, period_column
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.sinks import publish_all
from tallyhouse.sources.tables import read_table


def time_intelligence_model_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    fact: str = "order_facts",
    date_col: str = "order_date",
    grain: str = "month",
    by: Sequence[str] = ("territory",),
    measures: Sequence[Measure] = (REVENUE, UNITS, ORDERS),
    calculations: Sequence[str] = (
        "value",
        "qtd",
        "ytd",
        "mat",
        "py",
        "yoy",
        "yoy_ratio",
    ),
) -> DataFrame:
    """Apply time calculations to the base measures and store the results with their calendar.

    Overwrites ``fact_calendar`` and ``measures`` under ``target`` and returns the latter, whose
    columns are named ``<measure>_<calculation>``. The calendar uses the fact table's latest date
    as the current date.
    """
    fact_df = read_table(spark, source, fact)
    date_range = get_date_range(fact_df, date_col)
    calendar = build_standard_calendar(spark, date_range, today=date_range.last)
    require_gap_free(calendar, CALENDAR_DATE)
    metrics = measure_pack(
        fact_df,
        date_col,
        measures,
        calculations,
        grain=grain,
        by=by,
        calendar=date_range,
    )
    report = metrics.drop("anchor_date").withColumnRenamed(
        "period_start", period_column(grain)
    )
    model = {"fact_calendar": calendar, "measures": report}
    return publish_all(model, target or new_scratch_path(spark, "time-intelligence"))[
        "measures"
    ]
