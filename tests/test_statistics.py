import random

import numpy as np
import pytest

from tallyhouse.operators import statistics
from tests.comparing import collect_sorted_rows
from tests.frames import make_df


def test_percentiles_match_numpy_across_orders_of_magnitude(spark):
    rng = random.Random(5)
    values = [rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-6, 9) for _ in range(3000)]
    fractions = {
        f"p{n}": fraction for n, fraction in enumerate([0, 0.001, 0.25, 0.5, 0.99, 1])
    }
    df = make_df(spark, "x double", [*values, None])
    actual = statistics.compute_percentiles(df, "x", fractions).first()
    assert list(actual) == pytest.approx(
        [3000, *np.quantile(values, list(fractions.values()))]
    )


def test_median_and_mode_keep_all_null_groups(spark):
    df = make_df(
        spark, "g int, x int", [*((1, x) for x in (1, 1, 2, 3, 3, 9)), (None, None)]
    )
    assert collect_sorted_rows(statistics.median(df, "x", ["g"])) == [
        (None, 0, None),
        (1, 6, 2.5),
    ]
    assert collect_sorted_rows(statistics.mode(df, "x", ["g"])) == [
        (None, None, 0),
        (1, 1, 2),
    ]


def test_constant_values_have_exactly_zero_variance(spark):
    df = make_df(spark, "x double", [0.1] * 1003).repartition(7)
    assert collect_sorted_rows(statistics.compute_dispersion(df, "x")) == [
        (1003, 0.0, 0.0, 0.0, 0.0)
    ]
    assert collect_sorted_rows(statistics.compute_dispersion(df.limit(1), "x")) == [
        (1, None, 0.0, None, 0.0)
    ]


def test_percentiles_reject_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="from 0 to 1"):
        statistics.compute_percentiles(spark.range(1), "id", {"p90": 90})
