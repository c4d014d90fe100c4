"""Forecasts that are trained on aggregates, so a model costs about one grouped scan of the data."""

import math
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    datediff,
    dayofweek,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    sin,
    struct,
    try_divide,
    var_pop,
)

from tallyhouse.functions.clock import to_wall_clock_seconds
from tallyhouse.functions.dates import date_literal
from tallyhouse.functions.numbers import sum_or_zero
from tallyhouse.operators.calendars import CALENDAR_DATE, DateRange, build_calendar
from tallyhouse.operators.job_log import has_failed
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.running import add_totals_as_of
from tallyhouse.sources.scratch import materialize, materialize_measuring

LEVEL_HALF_LIFE_DAYS = 180
# Expected size of a weekday, month or annual trend effect, on a log scale.
EFFECT_PRIOR_SCALE = 0.25


class ShrinkageLevel(NamedTuple):
    """Grouping keys and the row count at which the group mean and prior have equal weight."""

    keys: Sequence[str]
    half_trust: float


def recency_weight(age_days: Column, half_life_days: float) -> Column:
    """Return an exponential decay weight that halves every ``half_life_days`` but stays above 0."""
    return F.pow(0.5, least(age_days / half_life_days, lit(100)))


def predict_by_hierarchical_means(
    training_df: DataFrame, df: DataFrame, levels: Sequence[ShrinkageLevel]
) -> DataFrame:
    """Add ``prediction``: the mean ``target`` at each level, shrunk towards the coarser estimate.

    ``training_df`` must have ``target`` and ``weight``. Small groups adjust the estimate only
    slightly and unseen groups leave it unchanged, so a row that matches no group gets the global
    mean, or null if there is none.
    """
    all_keys = dict.fromkeys(key for level in levels for key in level.keys)
    aggregates = materialize(
        training_df.groupBy(*all_keys).agg(
            count("*").alias("rows"),
            F.sum("weight").alias("weight"),
            F.sum(col("weight") * col("target")).alias("weighted"),
        ),
        "means",
    )
    mean = F.sum("weighted") / F.sum("weight")
    prediction = col("prediction")
    size = col("_size")
    predicted = df.withColumn("prediction", aggregates.agg(mean).scalar())
    for keys, prior_weight in levels:
        means = aggregates.groupBy(*keys).agg(
            mean.alias("_mean"), F.sum("rows").alias("_size")
        )
        adjustment = (col("_mean") - prediction) * size / (size + prior_weight)
        predicted = (
            lookup(predicted, means, keys)
            .withColumn("prediction", prediction + coalesce(adjustment, lit(0.0)))
            .drop("_mean", "_size")
        )
    return predicted


def add_after_failure(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``after_failure``: whether the group's last run to end before this one started failed."""
    end = to_wall_clock_seconds("ended_at").alias("second")
    outcomes = runs.select(
        *by, end, struct(end, has_failed().alias("failed")).alias("outcome")
    )
    starts = runs.withColumn("second", to_wall_clock_seconds("started_at") - 1)
    return add_totals_as_of(starts, outcomes, by, maxima=["outcome"]).select(
        *runs.columns,
        coalesce("running_outcome.failed", lit(False)).alias("after_failure"),
    )


def _calendar_features(history: DateRange) -> dict[str, Column]:
    day = col(CALENDAR_DATE)
    years = datediff(day, date_literal(history.last)) / 365.25
    return {
        **{f"weekday_{n}": (dayofweek(day) == n).cast("double") for n in range(1, 8)},
        **{f"month_{n}": (month(day) == n).cast("double") for n in range(1, 13)},
        "trend": years,
        "sin": sin(years * math.tau),
        "cos": cos(years * math.tau),
    }


def _fit_calendar_pattern(
    history_df: DataFrame, horizon: DateRange, prior_scale: float
) -> DataFrame:
    """Fit the expected ``pattern`` of the overall total for each historical and forecast day.

    Poisson regression makes trend, seasonality and weekday effects multiplicative and keeps the
    pattern positive. Days on which returns exceed sales are treated as having no sales.
    """
    totals = history_df.groupBy(CALENDAR_DATE).agg(
        greatest(F.sum("value"), lit(0.0)).alias("label")
    )
    first_day, total = totals.agg(F.min(CALENDAR_DATE), sum_or_zero("label")).first()
    last_day = horizon.first - timedelta(days=1)
    history = DateRange(first_day or last_day, last_day)
    calendar = build_calendar(
        history_df.sparkSession, DateRange(history.first, horizon.last)
    )

    features = _calendar_features(history)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(calendar.withColumns(features))
    normalized_label = try_divide(
        coalesce("label", lit(0.0)), lit(total / history.days)
    )
    training_df, metrics = materialize_measuring(
        features_df.filter(history.holds(col(CALENDAR_DATE)))
        .join(totals, CALENDAR_DATE, "left")
        .select("features", coalesce(normalized_label, lit(1.0)).alias("label")),
        "daily-totals",
        noise=var_pop("label"),
    )
    # Regularize more strongly for a short or noisy history, shrinking every effect towards zero.
    penalty = (metrics["noise"] + 1 / history.days) / (prior_scale**2 * history.days)
    model = GeneralizedLinearRegression(
        family="poisson", regParam=penalty, tol=1e-4
    ).fit(training_df)
    return model.transform(features_df).select(
        CALENDAR_DATE, col("prediction").alias("pattern")
    )


def forecast_daily(
    daily_df: DataFrame,
    by: Sequence[str],
    horizon: DateRange,
    *,
    prior_scale: float = EFFECT_PRIOR_SCALE,
    half_life_days: float = LEVEL_HALF_LIFE_DAYS,
) -> DataFrame:
    """Return each group's ``prediction`` for every day of ``horizon``, using only earlier data.

    ``daily_df`` has one ``value`` per group and ``calendar_date``. Trend, seasonality and weekday
    effects are fitted on all groups combined to minimize noise, then scaled to each group's recent
    level. The same model is used for any length of history. A day with a negative total across all
    groups is clipped to 0 for the pattern, which can't be negative, but counts in full towards the
    group levels.
    """
    day = col(CALENDAR_DATE)
    value = col("value").cast("double")
    horizon_start = date_literal(horizon.first)
    history_df = daily_df.filter((day < horizon_start) & value.isNotNull()).withColumn(
        "value", value
    )
    pattern = materialize(
        _fit_calendar_pattern(history_df, horizon, prior_scale), "pattern"
    )

    weight = recency_weight(datediff(horizon_start, day), half_life_days)
    expected = (
        pattern.filter(day < horizon_start).agg(F.sum(weight * col("pattern"))).scalar()
    )
    observed = history_df.groupBy(*by).agg(
        sum_or_zero(weight * value).alias("observed")
    )
    groups = daily_df.select(*by).distinct()
    level = coalesce(try_divide("observed", expected), lit(0.0))
    return (
        (lookup(groups, observed, by) if by else observed)
        .withColumn(
            CALENDAR_DATE, explode(sequence(horizon_start, date_literal(horizon.last)))
        )
        .join(pattern, CALENDAR_DATE)
        .select(day, *by, (level * col("pattern")).alias("prediction"))
    )
