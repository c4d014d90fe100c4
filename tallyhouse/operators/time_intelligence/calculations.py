"""Time intelligence calculations that can be applied to any base measure."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType

from tallyhouse.functions.dates import MONTHS_PER_UNIT, date_literal, period_index
from tallyhouse.functions.numbers import null_safe_subtract, safe_divide
from tallyhouse.operators.time_intelligence import spans
from tallyhouse.operators.time_intelligence.cells import Cells
from tallyhouse.operators.time_intelligence.evaluation import CELL, DAY, MeasureSpan
from tallyhouse.operators.time_intelligence.measures import (
    Decomposable,
    DistinctCount,
    Measure,
    PeriodMean,
)
from tallyhouse.operators.time_intelligence.spans import Span


class CellContext:
    """Evaluation context for a report cell. Records each requested measure and span pair."""

    def __init__(
        self, facts: DataFrame, cells: Cells, last_fact_day: Callable[[], date]
    ):
        self.calendar = cells.calendar
        self.grain = cells.grain
        self.last_fact_day = last_fact_day
        self._facts = facts
        self._cells = cells
        self.tracks: list[MeasureSpan] = []
        self._readings: dict[tuple[str, str], Column] = {}
        self._numbers: dict[str, int] = {}
        self._types: dict[str, DataType] = {}

    @property
    def first_day(self) -> Column:
        """The cell's first day."""
        return self._cells.first_day(col(CELL))

    @property
    def anchor(self) -> Column:
        """The cell's last day."""
        return self._cells.anchor(col(CELL))

    def type_of(self, measure: Measure) -> DataType:
        """Return the data type of the measure's aggregate expression."""
        return self._type(measure.name, measure.aggregate)

    def _type(self, name: str, aggregate: Callable[[], Column]) -> DataType:
        if name not in self._types:
            self._types[name] = self._facts.agg(aggregate()).schema[0].dataType
        return self._types[name]

    def _has_exact_parts(self, measure: Measure) -> bool:
        if not isinstance(measure, Decomposable):
            return False
        total_type = self._type(f"{measure.name}/total", lambda: measure.parts()[0])
        return not isinstance(total_type, FloatType | DoubleType)

    def read(self, measure: Measure, span: Span) -> Column:
        """Return the measure aggregated over the span, or null if the span has no values."""
        key = (measure.name, span.name)
        if key not in self._readings:
            track_args = measure, self._number(measure), span, self._number(span)
            self.tracks.append(MeasureSpan(*track_args, self._has_exact_parts(measure)))
            self._readings[key] = self._value_of(self.tracks[-1])
        return self._readings[key]

    def _number(self, measure_or_span: Measure | Span) -> int:
        return self._numbers.setdefault(measure_or_span.name, len(self._numbers))

    def _value_of(self, track: MeasureSpan) -> Column:
        if track.is_mean:
            return safe_divide(track.total, track.count)
        return when(col(track.count) > 0, col(track.total)).cast(
            self.type_of(track.measure)
        )


Calculation = Callable[[Measure, CellContext], Column]


def over(span: Span) -> Calculation:
    """Build a calculation that aggregates the measure over ``span``."""
    return lambda measure, cell: cell.read(measure, span)


def growth(current: Calculation, previous: Calculation) -> Calculation:
    """Calculate ``current - previous``. A single null counts as 0; two nulls return null."""

    def calculate(measure: Measure, cell: CellContext) -> Column:
        return null_safe_subtract(current(measure, cell), previous(measure, cell)).cast(
            cell.type_of(measure)
        )

    return calculate


def share(numerator: Calculation, denominator: Calculation) -> Calculation:
    """Calculate ``numerator / denominator``, or null if the denominator is 0 or null."""
    return lambda measure, cell: safe_divide(
        numerator(measure, cell), denominator(measure, cell)
    )


def average_of_days(days: int) -> Calculation:
    """Average the measure's daily values over the last ``days`` days, skipping empty days."""
    span = spans.last_days(days)
    return lambda measure, cell: cell.read(
        PeriodMean(f"{measure.name}/day", measure, "day"), span
    )


def average_of_months(months: int) -> Calculation:
    """Average the measure's monthly values over the last ``months``, skipping empty months."""
    span = spans.whole_months(months)

    def calculate(measure: Measure, cell: CellContext) -> Column:
        return cell.read(PeriodMean(f"{measure.name}/month", measure, "month"), span)

    return calculate


def average_per_month(months: int) -> Calculation:
    """Divide the measure over the last ``months`` by the number that overlap the calendar.

    Empty months count toward the divisor. Cells that cover multiple months return null.
    """
    span = spans.whole_months(months)

    def calculate(measure: Measure, cell: CellContext) -> Column:
        month = period_index(cell.anchor, "month")
        elapsed_months = (
            month - period_index(date_literal(cell.calendar.first), "month") + 1
        )
        average = safe_divide(
            cell.read(measure, span), least(elapsed_months, lit(months))
        )
        return when(period_index(cell.first_day, "month") == month, average)

    return calculate


def _prior_period_of_grain(measure: Measure, cell: CellContext) -> Column:
    return cell.read(measure, spans.prior_period(MONTHS_PER_UNIT.get(cell.grain, 1)))


def _cumulative_until_last_fact(measure: Measure, cell: CellContext) -> Column:
    has_started = cell.first_day <= date_literal(cell.last_fact_day())
    return when(has_started, cell.read(measure, spans.all_history()))


def _active_month_names(_: Measure, cell: CellContext) -> Column:
    return cell.read(
        DistinctCount("/month names", F.month(DAY)), spans.trailing_months(12)
    )


_BASE_CALCULATIONS: dict[str, Calculation] = {
    "value": over(spans.own_days()),
    # Period-to-date values and their prior-period equivalents.
    "wtd": over(spans.to_date("week")),
    "mtd": over(spans.to_date("month")),
    "qtd": over(spans.to_date("quarter")),
    "ytd": over(spans.to_date("year")),
    "pmtd": over(spans.months_earlier(spans.to_date("month"), 1)),
    "pqtd": over(spans.months_earlier(spans.to_date("quarter"), 3)),
    "pytd": over(spans.months_earlier(spans.to_date("year"), 12)),
    # The cell shifted back a month, quarter or year; "pp" picks the offset for the grain.
    "pm": over(spans.prior_period(1)),
    "pq": over(spans.prior_period(3)),
    "py": over(spans.prior_period(12)),
    "pp": _prior_period_of_grain,
    "same_weekday_py": over(spans.own_days(days_back=52 * 7)),
    "previous_year": over(spans.previous_year()),
    # Moving totals: the last 365 days, the prior 365 days, a calendar month and a calendar year.
    "mat": over(spans.last_days(365)),
    "pmat": over(spans.last_days(365, days_back=365)),
    "mmt": over(spans.trailing_months(1)),
    "mat_calendar": over(spans.trailing_months(12)),
    # Cumulative values: null after the last fact date, or carried forward if unchecked.
    "cumulative": _cumulative_until_last_fact,
    "cumulative_unchecked": over(spans.all_history()),
    # Snapshots, which are read on exactly one day and never carried forward.
    "balance": over(spans.last_days(1)),
    "balance_pq": over(spans.months_earlier(spans.last_days(1), 3)),
    "balance_py": over(spans.months_earlier(spans.last_days(1), 12)),
    # Moving averages.
    "average_30d": average_of_days(30),
    "average_90d": average_of_days(90),
    "average_3m": average_per_month(3),
    "average_12m": average_per_month(12),
    "active_average_3m": average_of_months(3),
    "active_average_12m": average_of_months(12),
    "active_months_12m": _active_month_names,
    "average_per_active_month": share(
        over(spans.trailing_months(12)), _active_month_names
    ),
}

# Each growth metric compares two base calculations, as a difference and as ``<name>_ratio``.
_GROWTH_OPERANDS = {
    "mom": ("value", "pm"),
    "qoq": ("value", "pq"),
    "yoy": ("value", "py"),
    "pop": ("value", "pp"),
    "same_weekday_yoy": ("value", "same_weekday_py"),
    "momtd": ("mtd", "pmtd"),
    "qoqtd": ("qtd", "pqtd"),
    "yoytd": ("ytd", "pytd"),
    "aoa": ("mat", "pmat"),
}


def _build_template() -> dict[str, Calculation]:
    calculations = dict(_BASE_CALCULATIONS)
    for name, (current, previous) in _GROWTH_OPERANDS.items():
        calculations[name] = growth(
            _BASE_CALCULATIONS[current], _BASE_CALCULATIONS[previous]
        )
        calculations[f"{name}_ratio"] = share(
            calculations[name], _BASE_CALCULATIONS[previous]
        )
    return calculations


CALCULATIONS = _build_template()


def fiscal_calculations(start_month: int) -> dict[str, Calculation]:
    """Build the fiscal YTD, prior fiscal YTD, full prior fiscal year and growth calculations."""
    year_to_date = spans.fiscal_year_to_date(start_month)
    current = over(year_to_date)
    previous = over(spans.months_earlier(year_to_date, 12))
    return {
        "fytd": current,
        "pfytd": previous,
        "pfy": over(spans.previous_year(start_month)),
        "growth": growth(current, previous),
        "growth_ratio": share(growth(current, previous), previous),
    }
