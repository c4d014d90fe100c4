"""Brute-force Python reference for the time calculations, enumerating each cell's input dates."""

from calendar import monthrange
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def date_range(start, end):
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def get_period_start(day, unit):
    if unit in MONTHS_PER_UNIT:
        return date(day.year, day.month - (day.month - 1) % MONTHS_PER_UNIT[unit], 1)
    return day - timedelta(days=day.isoweekday() % 7 if unit == "week" else 0)


def get_month_days(day, months_back=0):
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return [date(year, month + 1, n + 1) for n in range(monthrange(year, month + 1)[1])]


def shift_back_months(day, months_back):
    month_days = get_month_days(day, months_back)
    return (
        month_days[-1]
        if day == get_month_days(day)[-1]
        else month_days[min(day.day, len(month_days)) - 1]
    )


def group_by_period(days, unit):
    periods = defaultdict(list)
    for day in days:
        periods[get_period_start(day, unit)].append(day)
    return periods


def _aggregate_non_null(agg_func, values):
    non_null = [value for value in values if value is not None]
    return agg_func(non_null) if non_null else None


def _ratio(numerator, denominator):
    return (
        float(numerator) / float(denominator)
        if denominator and numerator is not None
        else None
    )


def calculate_cell(cell_days, grain, rows_by_day, agg_func, first_day, last_fact_day):
    """Return all time calculations, keyed by name, for the cell covering ``cell_days``."""
    anchor = cell_days[-1]

    def aggregate_days(days):
        return agg_func([row for day in days for row in rows_by_day.get(day, ())])

    def get_trailing_days(count, days_back=0):
        return [anchor - timedelta(days=days_back + n) for n in range(count)]

    def aggregate_to_date(unit, months_back=0):
        day = shift_back_months(anchor, months_back)
        return aggregate_days(date_range(get_period_start(day, unit), day))

    def get_trailing_month_days(months):
        return date_range(shift_back_months(anchor, months), anchor)[1:]

    def aggregate_prior_period(months_back):
        def get_prior_days(days):
            is_full_month = days == get_month_days(days[0])
            day_numbers = {day.day for day in days}
            return [
                day
                for day in get_month_days(days[0], months_back)
                if is_full_month or day.day in day_numbers
            ]

        return _aggregate_non_null(
            sum,
            (
                aggregate_days(get_prior_days(days))
                for days in group_by_period(cell_days, "month").values()
            ),
        )

    def average_per_month(count):
        months = [
            get_month_days(anchor, n)
            for n in range(count)
            if get_month_days(anchor, n)[-1] >= first_day
        ]
        total = aggregate_days(day for month in months for day in month)
        return (
            _ratio(total, len(months))
            if len(group_by_period(cell_days, "month")) == 1
            else None
        )

    active_months = (
        len({day.month for day in get_trailing_month_days(12) if day in rows_by_day})
        or None
    )
    cumulative = aggregate_days(date_range(first_day, anchor))
    results = {
        "value": aggregate_days(cell_days),
        **{
            f"{unit[0]}td": aggregate_to_date(unit)
            for unit in ("week", *MONTHS_PER_UNIT)
        },
        **{
            f"p{unit[0]}td": aggregate_to_date(unit, months_back)
            for unit, months_back in MONTHS_PER_UNIT.items()
        },
        **{
            f"p{unit[0]}": aggregate_prior_period(months_back)
            for unit, months_back in MONTHS_PER_UNIT.items()
        },
        "pp": aggregate_prior_period(MONTHS_PER_UNIT.get(grain, 1)),
        "same_weekday_py": aggregate_days(
            day - timedelta(weeks=52) for day in cell_days
        ),
        "previous_year": aggregate_days(
            day for day in rows_by_day if day.year == cell_days[0].year - 1
        ),
        "mat": aggregate_days(get_trailing_days(365)),
        "pmat": aggregate_days(get_trailing_days(365, days_back=365)),
        "mmt": aggregate_days(get_trailing_month_days(1)),
        "mat_calendar": aggregate_days(get_trailing_month_days(12)),
        "cumulative": cumulative if cell_days[0] <= last_fact_day else None,
        "cumulative_unchecked": cumulative,
        "balance": aggregate_days([anchor]),
        "balance_pq": aggregate_days([shift_back_months(anchor, 3)]),
        "balance_py": aggregate_days([shift_back_months(anchor, 12)]),
        **{
            f"average_{n}d": _aggregate_non_null(
                fmean, (aggregate_days([day]) for day in get_trailing_days(n))
            )
            for n in (30, 90)
        },
        **{f"average_{n}m": average_per_month(n) for n in (3, 12)},
        **{
            f"active_average_{n}m": _aggregate_non_null(
                fmean, (aggregate_days(get_month_days(anchor, m)) for m in range(n))
            )
            for n in (3, 12)
        },
        "active_months_12m": active_months,
        "average_per_active_month": _ratio(
            aggregate_days(get_trailing_month_days(12)), active_months
        ),
    }
    comparisons = [(f"{u}o{u}", "value", f"p{u}") for u in "mqyp"]
    comparisons += [(f"{u}o{u}td", f"{u}td", f"p{u}td") for u in "mqy"]
    comparisons += [
        ("aoa", "mat", "pmat"),
        ("same_weekday_yoy", "value", "same_weekday_py"),
    ]
    for name, current, prior in comparisons:
        both_null = results[current] is None and results[prior] is None
        results[name] = (
            None if both_null else (results[current] or 0) - (results[prior] or 0)
        )
        results[f"{name}_ratio"] = _ratio(results[name], results[prior])
    return results
