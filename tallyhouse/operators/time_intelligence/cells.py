"""Report periods (cells), with optional filtering of the dates they include."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    greatest,
    last_day,
    least,
    lit,
    map_from_arrays,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from tallyhouse.functions.dates import (
    MONTHS_PER_UNIT,
    UNITS,
    date_literal,
    period_start_from_index,
    period_end,
    period_index,
)
from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange, build_calendar

DateSelection = Callable[[Column], Column]


class Cells:
    """Calendar periods at one grain, indexed from ``first`` (inclusive) to ``end`` (exclusive)."""

    def __init__(self, calendar: DateRange, grain: str):
        if grain not in UNITS:
            raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(UNITS)}")
        self.calendar = calendar
        self.grain = grain
        self.are_whole_months = grain in MONTHS_PER_UNIT
        self._first_day = date_literal(calendar.first)
        self._last_day = date_literal(calendar.last)
        self.first = period_index(self._first_day, grain)
        self.end = period_index(self._last_day, grain) + 1

    def holds_day(self, day: Column) -> Column:
        """Return whether any cell includes ``day``."""
        return day.between(self._first_day, self._last_day)

    def holds_month(self, day: Column) -> Column:
        """Return whether a single cell includes the entire month containing ``day``."""
        if self.grain not in MONTHS_PER_UNIT:
            return lit(False)
        return self.holds_day(trunc(day, "month")) & self.holds_day(last_day(day))

    def first_day(self, cell: Column) -> Column:
        """Return the first day included in the cell."""
        return greatest(period_start_from_index(cell, self.grain), self._first_day)

    def anchor(self, cell: Column) -> Column:
        """Return the last day included in the cell, or null if it has no days."""
        return least(
            period_end(period_start_from_index(cell, self.grain), self.grain),
            self._last_day,
        )

    def anchored_from(self, day: Column) -> Column:
        """Return the first cell with anchor >= ``day``, or ``end`` for no match or a null day."""
        cell = greatest(period_index(day, self.grain), self.first)
        return when(day <= self._last_day, cell).otherwise(self.end)


class SelectedCells(Cells):
    """Cells restricted to the days that match the ``selection`` predicate."""

    def __init__(
        self,
        spark: SparkSession,
        calendar: DateRange,
        grain: str,
        selection: DateSelection,
    ):
        super().__init__(calendar, grain)
        self.are_whole_months = False
        self._spark = spark
        self._selection = selection

    @cached_property
    def _stretches(self) -> list[Row]:
        """Sorted bounds of the selected dates per cell and month; at most 65 rows per year."""
        day = col(CALENDAR_DATE)
        bounds_df = (
            build_calendar(self._spark, self.calendar)
            .filter(self._selection(day))
            .groupBy(
                period_index(day, self.grain).alias("cell"),
                period_index(day, "month").alias("month"),
            )
            .agg(
                unix_date(F.min(day)).alias("first"),
                unix_date(F.max(day)).alias("last"),
                (count("*") == F.day(last_day(F.max(day)))).alias("is_whole"),
            )
        )
        return sorted(bounds_df.collect())

    def _day_per_cell(self, days: dict[int, int]) -> Callable[[Column], Column]:
        day_map = map_from_arrays(lit([*days]), lit([*days.values()])).cast(
            "map<int,int>"
        )
        return lambda cell: date_from_unix_date(try_element_at(day_map, cell))

    @cached_property
    def _last_selected(self) -> Callable[[Column], Column]:
        return self._day_per_cell({row.cell: row.last for row in self._stretches})

    def holds_day(self, day: Column) -> Column:
        return super().holds_day(day) & self._selection(day)

    def holds_month(self, day: Column) -> Column:
        if self.grain not in MONTHS_PER_UNIT:
            return lit(False)
        return period_index(day, "month").isin(
            [r.month for r in self._stretches if r.is_whole]
        )

    def first_day(self, cell: Column) -> Column:
        if self.grain == "day":
            return self.anchor(cell)
        return self._day_per_cell(
            {row.cell: row.first for row in reversed(self._stretches)}
        )(cell)

    def anchor(self, cell: Column) -> Column:
        if self.grain == "day":
            day = period_start_from_index(cell, "day")
            return when(self._selection(day), day)
        return self._last_selected(cell)

    def anchored_from(self, day: Column) -> Column:
        cell = super().anchored_from(day)
        return cell + when(self.anchor(cell) < day, 1).otherwise(0)
