"""Streaming revenue aggregation over order lines, which may arrive months late."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, month, year

from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE
from tallyhouse.operators.joins import union_by_name
from tallyhouse.streaming.base import FileStreamJob, cached

_YEAR_PARTITION_KEYS = ("order_year", "territory")


def _period_to_date_window(*period_cols: Column) -> WindowSpec:
    return Window.partitionBy(*_YEAR_PARTITION_KEYS, *period_cols).orderBy("order_date")


def _revenue_to_date(*period_cols: Column) -> Column:
    return (
        F.sum("revenue")
        .over(_period_to_date_window(*period_cols))
        .cast(MONEY_TOTAL_TYPE)
    )


class RevenueToDate(FileStreamJob):
    """Aggregate daily, month-to-date and year-to-date revenue per territory.

    Batch totals are merged into the stored daily totals, so no order line is read twice. A late
    line affects the running totals for the rest of its year, so its territory's rows are upserted
    from its order date onward.
    """

    source_table = "order_facts"
    result_table = "revenue_to_date"
    result_key = ("order_date", "territory")
    result_schema = f"""
        territory string, order_date date, line_count bigint, revenue {MONEY_TOTAL_TYPE},
        revenue_mtd {MONEY_TOTAL_TYPE}, revenue_ytd {MONEY_TOTAL_TYPE}
    """

    def apply_batch(self, batch_df: DataFrame, batch: int) -> None:
        totals = (
            batch_df.withColumn("order_year", year("order_date"))
            .groupBy(*_YEAR_PARTITION_KEYS, "order_date")
            .agg(count("*").alias("line_count"), F.sum("amount").alias("revenue"))
        )
        with cached(totals) as batch_totals:
            stored_totals = self.earlier_results(
                batch_totals, batch, *_YEAR_PARTITION_KEYS
            )
            daily_totals = (
                union_by_name(
                    [batch_totals.withColumn("has_changed", lit(True)), stored_totals]
                )
                .groupBy(*_YEAR_PARTITION_KEYS, "order_date")
                .agg(
                    F.sum("line_count").alias("line_count"),
                    F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
                    F.max("has_changed").alias("has_changed"),
                )
            )
            to_date_cols = {
                "revenue_mtd": _revenue_to_date(month("order_date")),
                "revenue_ytd": _revenue_to_date(),
                "has_changed": F.max("has_changed").over(_period_to_date_window()),
            }
            self.upsert(
                daily_totals.withColumns(to_date_cols)
                .filter("has_changed")
                .drop("has_changed"),
                batch,
            )
