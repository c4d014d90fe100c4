"""A persisted sales model whose order line, calendar and revenue tables update atomically."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, trunc

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.calendars import (
    CALENDAR_DATE,
    add_date_parts,
    build_calendar_for_fact,
)
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.arrivals import arrived_between
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import following, open_model, atomic_refresh

CUTOFFS = (datetime(2022, 1, 1), datetime(2024, 3, 1), datetime(2024, 3, 20))


def _month_start(date_col: str) -> Column:
    return trunc(date_col, "month").alias("month_start")


def _aggregate_monthly_revenue(order_lines: DataFrame) -> DataFrame:
    return order_lines.groupBy("channel", _month_start("order_date")).agg(
        F.sum("amount").alias("revenue")
    )


def read_monthly_summary(spark: SparkSession, target: str) -> DataFrame:
    """Return monthly line counts, day counts and revenue, each from its own published table."""
    model = open_model(spark, target)
    metric_dfs = [
        model["lines"].select(_month_start("order_date"), lit(1).alias("line")),
        model["calendar"].select(_month_start(CALENDAR_DATE), lit(1).alias("day")),
        model["revenue"].drop("channel"),
    ]
    return (
        union_by_name(metric_dfs)
        .groupBy("month_start")
        .agg(
            lit(model.notes.get("attempt")).cast("int").alias("published_by"),
            count("line").alias("line_count"),
            count("day").alias("calendar_days"),
            F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
    )


def sales_model_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoff: datetime | None = None,
    attempt: int = 1,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Atomically rebuild the lines, calendar and revenue tables, and return a monthly summary.

    The model covers lines loaded before ``cutoff``. The source is read once, and the other two
    tables are derived from the stored lines. ``attempt`` is recorded in the model's metadata. If a
    write fails or a row violates its table's validation rule in ``rules``, this raises and readers
    continue to see the previous version.
    """
    target = target or new_scratch_path(spark, "sales-model")
    source_lines = read_table(spark, source, "order_facts")
    with atomic_refresh(
        spark, target, attempt=attempt, cutoff=cutoff and str(cutoff)
    ) as refresh:

        def write_table(name: str, df: DataFrame) -> DataFrame:
            return refresh.write({name: df}, rules=rules)[name]

        stored_lines = write_table(
            "lines", source_lines.filter(arrived_between("loaded_at", None, cutoff))
        )
        write_table(
            "calendar",
            add_date_parts(build_calendar_for_fact(stored_lines, "order_date")),
        )
        write_table("revenue", _aggregate_monthly_revenue(stored_lines))
    return read_monthly_summary(spark, target)


def extend_sales_model(
    spark: SparkSession,
    source: str,
    target: str,
    cutoff: datetime,
    rules: Mapping[str, Column] | None = None,
) -> None:
    """Incrementally load the model up to ``cutoff`` without reading or rewriting existing lines.

    The new lines, totals and cutoff are committed atomically, so retries are idempotent and each
    line is counted exactly once. Does nothing if the model has already reached the cutoff, and
    falls back to a full refresh if it has no recorded cutoff.
    """
    previous_model = open_model(spark, target)
    if not previous_model.notes.get("cutoff"):
        sales_model_refresh(spark, source, target=target, cutoff=cutoff, rules=rules)
        return
    watermark = datetime.fromisoformat(previous_model.notes["cutoff"])
    attempt = previous_model.notes["attempt"] + 1
    if cutoff <= watermark:
        return
    is_new = arrived_between("loaded_at", watermark, cutoff)
    new_lines = read_table(spark, source, "order_facts").filter(is_new)
    with following(previous_model, attempt=attempt, cutoff=str(cutoff)) as refresh:
        appended_lines = refresh.append({"lines": new_lines}, rules)["lines"]
        dates = appended_lines.select("order_date").union(
            previous_model["calendar"].select(CALENDAR_DATE)
        )
        partial_totals = union_by_name(
            [previous_model["revenue"], _aggregate_monthly_revenue(appended_lines)]
        )
        revenue = partial_totals.groupBy("channel", "month_start").agg(
            F.sum("revenue").alias("revenue")
        )
        calendar = add_date_parts(build_calendar_for_fact(dates, "order_date"))
        refresh.write({"calendar": calendar, "revenue": revenue}, rules=rules)


def sales_model_incremental_load(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Run an incremental load of the sales model for each cutoff and return a monthly summary.

    Late-arriving lines count toward the month of their order date. ``published_by`` is the number
    of loads so far.
    """
    target = target or new_scratch_path(spark, "sales-model")
    for cutoff in cutoffs:
        extend_sales_model(spark, source, target, cutoff)
    return read_monthly_summary(spark, target)
