"""Time intelligence on base measures: to-date, prior-period, growth, moving and closing values.

A report has one *cell* per period and group. A cell's *anchor* is its last day in the calendar,
whether or not that day has facts. A *span* is the set of days that a calculation reads for a cell.
The base measure is re-evaluated over each span, and an empty span returns null, never 0.

    measure_pack(
        lines, "order_date",
        [Sum("revenue", "amount"), DistinctCount("customers", "customer_key")],
        ["value", "ytd", "py", "yoy_ratio"],
        grain="month", by=["territory"],
    )
"""

from tallyhouse.operators.time_intelligence.calculations import (
    CALCULATIONS,
    Calculation,
    fiscal_calculations,
)
from tallyhouse.operators.time_intelligence.measures import (
    Aggregate,
    DistinctCount,
    Maximum,
    Mean,
    Measure,
    Minimum,
    Percentile,
    Sum,
)
from tallyhouse.operators.time_intelligence.reports import (
    guarded_moving_average,
    hierarchy_totals,
    measure_by_role,
    measure_pack,
)

__all__ = [
    "CALCULATIONS",
    "Aggregate",
    "Calculation",
    "DistinctCount",
    "Maximum",
    "Mean",
    "Measure",
    "Minimum",
    "Percentile",
    "Sum",
    "fiscal_calculations",
    "guarded_moving_average",
    "hierarchy_totals",
    "measure_by_role",
    "measure_pack",
]
