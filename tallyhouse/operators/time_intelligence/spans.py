"""Date spans, defined by mapping each fact date to the report cells that include it.

Both bounds of a span are non-decreasing in the anchor date. The cells that include a fact date are
therefore contiguous: their anchors fall within a half-open date interval.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_add, lit, pmod, trunc, when

from tallyhouse.functions.dates import (
    MONTHS_PER_UNIT,
    fiscal_year_start,
    next_period_start,
    period_start_from_index,
    period_index,
)
from tallyhouse.operators.time_intelligence.cells import Cells

Anchors = tuple[Column, Column]


@dataclass(frozen=True)
class Span:
    """The date window over which a measure is evaluated.

    ``read_by`` maps a fact date to the ``[start, end)`` range of anchors that include it. A null
    start means the range is empty; a null end means it is unbounded. If ``per_month`` is set, the
    measure is evaluated per month and the results are summed, even for distinct counts.
    ``keeps_months_whole`` guarantees that whole-month cells include all or none of a month's days.

    In most spans, dates that share a window also expire together. Sliding windows instead require
    ``turns_at``, which splits time into blocks so that a date's anchor range covers a suffix of one
    block and a prefix of the next. It maps the date to the first anchor of that next block.
    """

    name: str
    read_by: Callable[[Column, Cells], Anchors]
    per_month: bool = False
    keeps_months_whole: bool = False
    turns_at: Callable[[Column], Column] | None = None


def _next_block_start(day: Column, block_size: int, unit: str) -> Column:
    """Return the start date of the next block of ``block_size`` days or months."""
    index = period_index(day, unit)
    return period_start_from_index(
        index - pmod(index, lit(block_size)) + block_size, unit
    )


def _cell_anchors(day: Column, cells: Cells, condition: Column) -> Anchors:
    return when(condition, day), next_period_start(day, cells.grain)


def own_days(days_back: int = 0) -> Span:
    """Return a span of the cell's dates shifted back by ``days_back`` days."""

    def get_anchor_range(day: Column, cells: Cells) -> Anchors:
        report_date = date_add(day, days_back)
        return _cell_anchors(report_date, cells, cells.holds_day(report_date))

    return Span(
        f"own_days({days_back})", get_anchor_range, keeps_months_whole=days_back == 0
    )


def prior_period(months: int) -> Span:
    """Return a span of the cell's dates shifted back by ``months`` months.

    A month fully covered by the cell maps to the entire earlier month. A partial month maps to the
    same days of the month where they exist, so 30 March has no match one month earlier.
    """

    def get_anchor_range(day: Column, cells: Cells) -> Anchors:
        report_date = add_months(day, months)
        has_matching_day = (F.day(report_date) == F.day(day)) & cells.holds_day(
            report_date
        )
        return _cell_anchors(
            report_date, cells, has_matching_day | cells.holds_month(report_date)
        )

    return Span(f"prior_period({months})", get_anchor_range, per_month=True)


def to_date(unit: str) -> Span:
    """Return a week-, month-, quarter- or year-to-date span, including the anchor date."""
    return Span(
        f"to_date({unit})",
        lambda day, _: (day, next_period_start(day, unit)),
        keeps_months_whole=unit in MONTHS_PER_UNIT,
    )


def fiscal_year_to_date(start_month: int) -> Span:
    """Return a year-to-date span for a fiscal year that begins in ``start_month``."""
    return Span(
        f"fiscal_year_to_date({start_month})",
        lambda day, _: (day, add_months(fiscal_year_start(day, start_month), 12)),
        keeps_months_whole=True,
    )


def all_history() -> Span:
    """Return a span of all dates up to and including the anchor."""
    return Span(
        "all_history()",
        lambda day, _: (day, lit(None).cast("date")),
        keeps_months_whole=True,
    )


def last_days(days: int, days_back: int = 0) -> Span:
    """Return a rolling span of ``days`` days, ending ``days_back`` days before the anchor."""
    return Span(
        f"last_days({days}, {days_back})",
        lambda day, _: (date_add(day, days_back), date_add(day, days_back + days)),
        turns_at=lambda day: _next_block_start(date_add(day, days_back), days, "day"),
    )


def trailing_months(months: int) -> Span:
    """Return a rolling span from ``months`` months back (exclusive) to the anchor (inclusive)."""
    return Span(
        f"trailing_months({months})",
        lambda day, _: (day, add_months(day, months)),
        turns_at=lambda day: _next_block_start(day, months, "month"),
    )


def whole_months(months: int) -> Span:
    """Return a span of ``months`` full calendar months, ending with the anchor's month."""

    def get_anchor_range(day: Column, _: Cells) -> Anchors:
        month_start = trunc(day, "month")
        return month_start, add_months(month_start, months)

    return Span(
        f"whole_months({months})",
        get_anchor_range,
        keeps_months_whole=True,
        turns_at=lambda day: _next_block_start(day, months, "month"),
    )


def previous_year(start_month: int = 1) -> Span:
    """Return the full year before the cell's starting year. Years begin in ``start_month``."""

    def get_anchor_range(day: Column, cells: Cells) -> Anchors:
        def get_first_anchor(boundary: Column) -> Column:
            if cells.grain == "day":
                return boundary
            starts_in_prior_year = (
                cells.first_day(period_index(boundary, cells.grain)) < boundary
            )
            next_cell_start = next_period_start(boundary, cells.grain)
            return when(starts_in_prior_year, next_cell_start).otherwise(boundary)

        start = fiscal_year_start(day, start_month)
        return get_first_anchor(add_months(start, 12)), get_first_anchor(
            add_months(start, 24)
        )

    return Span(
        f"previous_year({start_month})", get_anchor_range, keeps_months_whole=True
    )


def months_earlier(span: Span, months: int) -> Span:
    """Return ``span`` evaluated with the anchor shifted back by ``months`` months.

    The shift maps month ends to month ends and clamps other days to the month's length. The first
    anchor whose shifted value reaches a date is that date plus ``months``, also clamped.
    """

    def get_anchor_range(day: Column, cells: Cells) -> Anchors:
        start, end = span.read_by(day, cells)
        return add_months(start, months), add_months(end, months)

    block_boundary = span.turns_at and (
        lambda day: add_months(span.turns_at(day), months)
    )
    return Span(
        f"months_earlier({span.name}, {months})",
        get_anchor_range,
        turns_at=block_boundary,
    )
