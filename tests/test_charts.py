import math

import numpy as np
import pytest

from reelscore.operators.histogram import histogram
from reelscore.operators.smoothing import loess
from reelscore.plans.exploration import year_trend_loess
from reelscore.plans.exploration_sql import YEAR_MEANS
from tests.support import run_sql


@pytest.mark.parametrize(
    "values, options, expected",
    [
        ([0, 1, 2, 3, 4], {"bins": 3}, [(1, -1, 1, 2), (2, 1, 3, 2), (3, 3, 5, 1)]),
        (
            [0, 4, None, math.nan],
            {"bins": 3},
            [(1, -1, 1, 1), (2, 1, 3, 0), (3, 3, 5, 1)],
        ),
        (
            [1, 1, 100, 0, -5],
            {"bins": 2, "log_scale": True},
            [(1, 0.1, 10, 2), (2, 10, 1000, 1)],
        ),
        ([7, 7, math.inf], {"bins": 5, "log_scale": True}, [(1, 7, 7, 2)]),
        ([2, 9], {"bins": 1}, [(1, 2, 9, 2)]),
        ([None], {"bins": 3}, []),
    ],
)
def test_bins_are_centred_and_right_closed(table, values, options, expected):
    result_df = histogram(table([(x,) for x in values], "x double"), "x", **options)
    np.testing.assert_allclose(sorted(result_df.collect()), expected)


def compute_reference_loess(x, y):
    def compute_weights(x0):
        distance = np.abs(x - x0)
        bandwidth = np.sort(distance)[math.floor(0.75 * len(x)) - 1]
        sqrt_weight = np.sqrt(np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3)
        design = (
            np.vander((x - x0) / bandwidth, 3, increasing=True) * sqrt_weight[:, None]
        )
        return np.linalg.pinv(design)[0] * sqrt_weight

    residual_matrix = np.eye(len(x)) - np.array([compute_weights(x0) for x0 in x])
    residual_variance = np.sum((residual_matrix @ y) ** 2) / np.sum(residual_matrix**2)
    return [
        (
            step,
            x0,
            compute_weights(x0) @ y,
            math.sqrt(np.sum(compute_weights(x0) ** 2) * residual_variance),
        )
        for step, x0 in enumerate(np.linspace(x.min(), x.max(), 80), start=1)
    ]


@pytest.mark.parametrize(
    "years", [range(1990, 1997), [7, *range(1950, 2020, 3), 9999]], ids=len
)
def test_loess_matches_matrix_definition(table, years):
    x = np.array(years, float)
    y = np.random.default_rng(1).normal(3.5, 0.2, len(x))
    points_df = table([*zip(x, y), (None, 3.0), (1900.0, None)], "x double, y double")
    actual = sorted(loess(points_df, "x", "y").collect())
    np.testing.assert_allclose(actual, compute_reference_loess(x, y), rtol=1e-7)


def test_loess_reproduces_a_quadratic(table):
    points = [(x, 3.5 + 0.01 * (x - 1995) ** 2) for x in range(1990, 2000)]
    actual = sorted(
        loess(table(points, "x int, y double"), "x", "y", steps=3).collect()
    )
    expected = [(1, 1990, 3.75, 0), (2, 1994.5, 3.5025, 0), (3, 1999, 3.66, 0)]
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_loess_requires_at_least_seven_points(table):
    assert loess(table([(x, x) for x in range(6)], "x int, y int"), "x", "y").isEmpty()


def test_year_trend_smooths_displayed_year_means(spark, sample_dir):
    means = run_sql(YEAR_MEANS, sample_dir).to_pandas().dropna()
    expected = compute_reference_loess(
        means.release_year.to_numpy(), means.shown_mean.to_numpy()
    )
    actual = sorted(year_trend_loess(spark, sample_dir).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-10)
