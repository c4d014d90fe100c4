"""The order-line fact table and its base measures."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.time_intelligence import (
    DistinctCount,
    Measure,
    Sum,
    measure_pack,
)
from tallyhouse.operators.time_intelligence.reports import Calculations
from tallyhouse.sources.tables import read_table

REVENUE = Sum("revenue", "amount")
UNITS = Sum("units", "quantity")
ORDERS = DistinctCount("orders", "order_id")
CUSTOMERS = DistinctCount("customers", "customer_key")


def period_column(grain: str) -> str:
    """Return the name of the period start column in reports at the given grain."""
    return "calendar_date" if grain == "day" else f"{grain}_start"


def calculate_by_order_date(
    spark: SparkSession,
    source: str,
    calculations: Calculations,
    *,
    grain: str,
    by: Sequence[str],
    measures: Sequence[Measure] = (REVENUE,),
    with_anchor: bool = False,
    **options: Any,
) -> DataFrame:
    """Apply time calculations to the order lines, forwarding ``options`` to ``measure_pack``."""
    lines = read_table(spark, source, "order_facts")
    metrics = measure_pack(
        lines, "order_date", measures, calculations, grain=grain, by=by, **options
    )
    report = metrics.withColumnRenamed("period_start", period_column(grain))
    return report if with_anchor else report.drop("anchor_date")


def strip_measure_prefix(report: DataFrame) -> DataFrame:
    """Remove the ``revenue_`` prefix from the column names of a revenue-only report."""
    return report.toDF(
        *(name.removeprefix(f"{REVENUE.name}_") for name in report.columns)
    )
