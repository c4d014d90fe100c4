"""Base measures. Each type defines how daily values are aggregated over a span."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, percentile, when

from tallyhouse.functions import ColumnOrName


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """A named aggregate of fact rows. See :class:`Aggregate` for details on ``merge``.

    ``unit`` is set when the result depends on the grain at which facts are pre-aggregated.
    """

    name: str
    merge = None
    unit = None
    is_mean = False

    @abstractmethod
    def aggregate(self) -> Column:
        """Return the aggregate expression for a group of fact rows; null if it has no values."""

    def parts(self) -> tuple[Column, Column]:
        """Return a period's partial aggregates: a total and a count (0 if the total is null)."""
        return self.aggregate(), self.aggregate().isNotNull().cast("long")


class Decomposable(Measure):
    """A measure computed from partial totals and counts, each summed across periods."""

    merge = staticmethod(F.sum)
    is_mean = True


@dataclass(frozen=True, eq=False)
class Sum(Decomposable):
    """The sum of the non-null values. Exact for decimals and integers."""

    value: ColumnOrName
    is_mean = False

    def aggregate(self) -> Column:
        return F.sum(self.value)

    def parts(self) -> tuple[Column, Column]:
        return F.sum(self.value), F.count(self.value)


@dataclass(frozen=True, eq=False)
class Mean(Decomposable):
    """The mean of the non-null values."""

    value: ColumnOrName

    def aggregate(self) -> Column:
        return F.sum(self.value).cast("double") / F.count(self.value)

    def parts(self) -> tuple[Column, Column]:
        return F.sum(self.value), F.count(self.value)


@dataclass(frozen=True, eq=False)
class PeriodMean(Decomposable):
    """The mean of another measure's daily or monthly values, skipping empty periods."""

    inner: Measure
    unit: str = "day"

    def aggregate(self) -> Column:
        raise TypeError(
            f"{self.name} is a mean over periods and has no value for a set of rows"
        )

    def parts(self) -> tuple[Column, Column]:
        return Measure.parts(self.inner)


@dataclass(frozen=True, eq=False)
class DistinctCount(Measure):
    """The exact number of distinct non-null keys."""

    key: ColumnOrName

    def aggregate(self) -> Column:
        count = count_distinct(self.key)
        return when(count > 0, count)


@dataclass(frozen=True, eq=False)
class Percentile(Measure):
    """An exact percentile of the non-null values. Defaults to the median.

    For ``n`` values in ascending order, the result is linearly interpolated at the zero-based index
    ``fraction * (n - 1)``. No single task collects all the values of a span, month or day.
    """

    value: ColumnOrName
    fraction: float = 0.5

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError("a percentile is a fraction from 0 to 1")

    def aggregate(self) -> Column:
        return percentile(self.value, self.fraction)


@dataclass(frozen=True, eq=False)
class Aggregate(Measure):
    """A custom numeric aggregate.

    Pass ``merge`` if daily results can be combined into the span's result, e.g. ``F.max`` for a
    maximum. Without it, each fact row is aggregated once per cell it contributes to: for a rolling
    year, 12 times at monthly grain or 365 times at daily grain.
    """

    expression: Column
    merge: Callable[[ColumnOrName], Column] | None = None

    def aggregate(self) -> Column:
        return self.expression


@dataclass(frozen=True, eq=False)
class Maximum(Measure):
    """The maximum of the non-null values."""

    value: ColumnOrName
    merge = staticmethod(F.max)

    def aggregate(self) -> Column:
        return F.max(self.value)


@dataclass(frozen=True, eq=False)
class Minimum(Measure):
    """The minimum of the non-null values."""

    value: ColumnOrName
    merge = staticmethod(F.min)

    def aggregate(self) -> Column:
        return F.min(self.value)
