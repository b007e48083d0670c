"""Tests for walk-forward validation across its execution strategies."""

import numpy as np
import pandas as pd
import pytest

from reelscore.models import walk_forward as walking
from reelscore.models.walk_forward import (
    MAX_CARRY_PERIODS,
    RATING_PERIOD_COLUMNS,
    walk_forward,
)
from tests.support import executed_plans, compute_item_user_residuals, root_mean_square

SCHEMA = "user_id bigint, item_id bigint, rating double, period int"
N_PERIODS = 60


@pytest.fixture(scope="module")
def ratings():
    """Return skewed ratings with duplicates; one user and one movie each have a third of them."""
    samples = (
        np.random.default_rng(5)
        .integers((80, 150, 10, N_PERIODS), size=(900, 4))
        .tolist()
    )
    rows = [
        (
            0 if n % 3 == 0 else user,
            0 if n % 3 == 1 else item,
            (rating_index + 1) / 2,
            3 * period,
        )
        for n, (user, item, rating_index, period) in enumerate(samples)
    ]
    return rows + rows[:40] + [(0, 0, 4.0, 0), (0, 0, 1.0, 90)]


def refit_per_period(rows, lam):
    df = pd.DataFrame(rows, columns=RATING_PERIOD_COLUMNS)
    for period in sorted(set(df.period))[1:]:
        train = df[df.period < period]
        test = df[df.period == period]
        n_cold_start = (
            ~test.user_id.isin(train.user_id) | ~test.item_id.isin(train.item_id)
        ).sum()
        errors = (
            compute_item_user_residuals(train, test, lam),
            test.rating - train.rating.mean(),
        )
        yield period, len(train), len(test), n_cold_start, *map(
            root_mean_square, errors
        )


@pytest.mark.parametrize(
    "lam, few_periods", [(0, 0), (4.25, MAX_CARRY_PERIODS), (4.25, N_PERIODS)]
)
def test_metrics_match_per_period_refit(table, ratings, lam, few_periods):
    invalid_rows = [(0, 1, None, 3), (0, 1, float("nan"), 4), (0, 1, 2.0, None)]
    actual = walk_forward(
        table(ratings + invalid_rows, SCHEMA), lam, few_periods
    ).collect()
    np.testing.assert_allclose(
        sorted(actual), list(refit_per_period(ratings, lam)), rtol=1e-11
    )


def test_metrics_match_per_period_refit_without_broadcast(table, ratings, no_broadcast):
    actual = walk_forward(table(ratings, SCHEMA), 2, few_periods=1).collect()
    np.testing.assert_allclose(
        sorted(actual), list(refit_per_period(ratings, 2)), rtol=1e-11
    )


def test_user_and_movie_in_every_period_do_not_cause_row_explosion(spark):
    # Expanding the hot user's or hot movie's ratings across later periods would yield 2M rows each.
    df = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, 0, id) AS user_id",
        "IF(id % 2 = 1, 1, id) AS item_id",
        "double(id % 5) AS rating",
        "id DIV 2 AS period",
    )
    carried_df, corrections_df = walking._build_carried_rows_and_corrections(
        df, "1D", MAX_CARRY_PERIODS
    )
    assert carried_df.count() == 4000 + sum(range(MAX_CARRY_PERIODS + 1))
    assert corrections_df.count() == 2000 - (MAX_CARRY_PERIODS + 1)


def test_ratings_are_joined_to_user_periods_once(spark, no_broadcast):
    df = spark.range(300).selectExpr(
        "id % 11 AS user_id",
        "id % 7 AS item_id",
        "id % 9 / 2 AS rating",
        "int(id % 4) AS period",
    )
    with executed_plans(spark) as plans:
        assert len(walk_forward(df, 4.25).collect()) == 3
    assert "".join(plans).count("Join [user_id") == 1
