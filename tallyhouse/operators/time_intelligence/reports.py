"""Operators that apply time intelligence calculations to a fact table."""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, when

from tallyhouse.functions import ColumnOrName, as_column
from tallyhouse.functions.dates import period_start_from_index
from tallyhouse.functions.numbers import safe_divide
from tallyhouse.operators import bitmaps
from tallyhouse.operators.calendars import DateRange, get_date_range
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.statistics import compute_percentiles
from tallyhouse.operators.time_intelligence import spans
from tallyhouse.operators.time_intelligence.calculations import (
    CALCULATIONS,
    Calculation,
    CellContext,
    over,
)
from tallyhouse.operators.time_intelligence.cells import (
    Cells,
    DateSelection,
    SelectedCells,
)
from tallyhouse.operators.time_intelligence.evaluation import CELL, DAY, evaluate
from tallyhouse.operators.time_intelligence.measures import (
    DistinctCount,
    Measure,
    Percentile,
    Sum,
)
from tallyhouse.sources.scratch import materialize

Calculations = Sequence[str] | Mapping[str, Calculation]

HIERARCHY = ("year", "quarter", "month", "day")


def _resolve_calculations(calculations: Calculations) -> Mapping[str, Calculation]:
    if isinstance(calculations, Mapping):
        return calculations
    unknown = [name for name in calculations if name not in CALCULATIONS]
    if unknown:
        raise ValueError(
            f"unknown calculations {unknown}; choose from {', '.join(CALCULATIONS)}"
        )
    return {name: CALCULATIONS[name] for name in calculations}


def measure_pack(
    fact: DataFrame,
    date_col: str,
    measures: Sequence[Measure],
    calculations: Calculations,
    *,
    grain: str,
    by: Sequence[str] = (),
    where: Column | None = None,
    dates: DateSelection | None = None,
    calendar: DateRange | None = None,
    through_end_of: str | None = None,
    dense: bool = True,
) -> DataFrame:
    """Apply each calculation to each base measure, for every period and group.

    Returns ``period_start``, ``anchor_date``, the ``by`` columns and one ``<measure>_<suffix>``
    column per pair. The ``value`` calculation uses the measure name without a suffix.

    :param calculations: names from ``CALCULATIONS``, or a mapping of suffix to custom calculation.
    :param grain: ``day``, ``week``, ``month``, ``quarter`` or ``year``.
    :param where: filter on the fact rows, applied to all calculations.
    :param dates: predicate for the days included in each cell. Lookbacks can still read any day.
    :param calendar: defaults to the unfiltered fact's date range. Rows outside it are ignored.
    :param through_end_of: extends the calendar to the end of its last month, quarter or year.
    :param dense: whether to keep cells in which every span is empty.
    """
    if not measures or not calculations:
        raise ValueError("at least one measure and one calculation are needed")
    if len({measure.name for measure in measures}) < len(measures):
        raise ValueError("the measures' names must differ")

    get_fact_range = cache(lambda: get_date_range(fact, date_col))
    date_range = calendar or get_fact_range()
    if through_end_of:
        date_range = date_range.through_end_of(through_end_of)
    cells = (
        SelectedCells(fact.sparkSession, date_range, grain, dates)
        if dates
        else Cells(date_range, grain)
    )
    filtered_df = fact.withColumn(DAY, col(date_col).cast("date")).filter(
        date_range.holds(col(DAY))
    )
    if where is not None:
        filtered_df = filtered_df.filter(where)

    cell = CellContext(filtered_df, cells, last_fact_day=lambda: get_fact_range().last)
    result_cols = {
        measure.name if suffix == "value" else f"{measure.name}_{suffix}": calculate(
            measure, cell
        )
        for measure in measures
        for suffix, calculate in _resolve_calculations(calculations).items()
    }
    report_df = evaluate(filtered_df, by, cell.tracks, cells, dense).select(
        period_start_from_index(col(CELL), grain).alias("period_start"),
        cell.anchor.alias("anchor_date"),
        *by,
        *(value.alias(name) for name, value in result_cols.items()),
    )
    return report_df.filter(col("anchor_date").isNotNull()) if dates else report_df


def measure_by_role(
    fact: DataFrame,
    roles: Mapping[str, str],
    value: ColumnOrName,
    calculations: Calculations = ("value",),
    *,
    grain: str,
    by: Sequence[str] = (),
    kind: type[Measure] = Sum,
) -> DataFrame:
    """Compute one measure per role-playing date column, on a calendar that covers all roles.

    ``roles`` maps each output measure name to its date column, and ``kind`` is ``Sum``,
    ``Mean`` or ``DistinctCount``. A null date excludes the row from that role only.
    """
    per_role_df = fact.select(
        *by,
        as_column(value).alias("_value"),
        posexplode(array(*roles.values())).alias("_role", "_role_date"),
    )
    measures = [
        kind(name, when(col("_role") == position, col("_value")))
        for position, name in enumerate(roles)
    ]
    calendar = get_date_range(fact, *roles.values())
    return measure_pack(
        per_role_df,
        "_role_date",
        measures,
        calculations,
        grain=grain,
        by=by,
        calendar=calendar,
    )


def _materialize_daily_keys(
    fact: DataFrame, date_col: str, key: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    """Eagerly materialize distinct ``_key`` values per group and day, as bitmaps for integers."""
    if bitmaps.supports_bitmap(fact, key):
        daily_df = bitmaps.build_daily_bitmaps(fact, date_col, {"key": key}, by)
        return bitmaps.members(materialize(daily_df, "daily-keys"), "_key")
    daily_df = fact.select(
        *by, col(date_col).cast("date"), as_column(key).alias("_key")
    )
    return materialize(daily_df.distinct(), "daily-keys")


def _compute_grand_total(
    fact: DataFrame, measure: Measure, by: Sequence[str]
) -> DataFrame:
    if not isinstance(measure, Percentile):
        return fact.groupBy(*by).agg(measure.aggregate().alias(measure.name))
    values_df = fact.select(*by, as_column(measure.value).alias("_value"))
    return compute_percentiles(
        values_df, "_value", {measure.name: measure.fraction}, by
    ).drop("value_count")


def hierarchy_totals(
    fact: DataFrame,
    date_col: str,
    measure: Measure,
    *,
    by: Sequence[str] = (),
    levels: Sequence[str] = HIERARCHY,
) -> DataFrame:
    """Roll up a measure to each ``period_level`` and a grand total, with prior-period comparisons.

    Adds ``<measure>_pp``, ``_pop`` and ``_pop_ratio``. The grand total has no prior period, so its
    growth equals its value. For a sum, all levels share one daily aggregate. For a distinct count,
    the fact table is scanned once, eagerly, and all levels read the materialized daily keys.
    """
    if isinstance(measure, DistinctCount):
        fact = _materialize_daily_keys(fact, date_col, measure.key, by)
        measure = DistinctCount(measure.name, "_key")
    calendar = get_date_range(fact, date_col)
    calculations = ["value", "pp", "pop", "pop_ratio"]
    level_dfs = [
        measure_pack(
            fact,
            date_col,
            [measure],
            calculations,
            grain=level,
            by=by,
            calendar=calendar,
        )
        .drop("anchor_date")
        .select(lit(level).alias("period_level"), "*")
        for level in levels
    ]
    labeled_df = fact.withColumn("period_level", lit("total"))
    total_df = _compute_grand_total(labeled_df, measure, ["period_level", *by])
    return union_by_name(
        [*level_dfs, total_df.withColumn(f"{measure.name}_pop", col(measure.name))]
    )


def guarded_moving_average(
    fact: DataFrame,
    date_col: str,
    value: ColumnOrName,
    days: int,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean per fact row over the last ``days`` days, for each day that has rows.

    ``window_lines`` counts the rows in the window, including those with null values. If there are
    fewer than ``days`` rows, the sample is too small and ``moving_average`` is null.
    """
    report_df = measure_pack(
        fact,
        date_col,
        [Sum("lines", lit(1)), Sum("total", value)],
        {"value": CALCULATIONS["value"], "window": over(spans.last_days(days))},
        grain="day",
        by=by,
        dense=False,
    )
    row_count = col("lines_window")
    return report_df.filter(col("lines").isNotNull()).select(
        *by,
        col("period_start").alias(date_col),
        row_count.alias("window_lines"),
        when(row_count >= days, safe_divide("total_window", row_count)).alias(
            "moving_average"
        ),
    )
