import math

import numpy as np
import pytest

from reelscore.models.effects import (
    GENRE,
    ITEM,
    RELEASE_YEAR,
    STANDARD_FACTORS,
    USER,
    EffectModel,
)
from reelscore.models.evaluation import grid_errors, mark_best
from reelscore.models.fitting import fit, fit_grid
from reelscore.operators.enrich import explode_by_genre
from reelscore.sources.snapshots import get_latest
from reelscore.sources.tables import read_tables
from tests.support import assert_same_table, get_physical_plan

SCHEMA = "user_id bigint, item_id bigint, genre string, release_year int, rating double"
TRAIN = [
    (1, 10, "A", 1990, 5.0),
    (1, 20, "B", 1990, 3.0),
    (2, 10, "A", 1990, 4.0),
    (2, 30, "A", None, 2.0),
    (3, 20, "B", 1990, 3.5),
    (3, 10, "A", 1990, 3.5),
    (4, 40, "C", 1980, math.nan),
]
TEST = [(1, 30, "A", None, 3.0), (2, 20, "B", 1990, 3.0), (3, 30, "A", None, 2.5)]

# Expected effects for TRAIN at shrinkage 0 and 1, as exact fractions. The global mean is 3.5.
EXPECTED_EFFECTS = {
    0: {
        ITEM: {10: 2 / 3, 20: -1 / 4, 30: -3 / 2},
        USER: {1: 7 / 24, 2: -1 / 12, 3: -5 / 24},
        GENRE: {"A": 1 / 48, "B": -1 / 24},
        RELEASE_YEAR: {1990: -1 / 80, None: 1 / 16},
    },
    1: {
        ITEM: {10: 1 / 2, 20: -1 / 6, 30: -3 / 4},
        USER: {1: 2 / 9, 2: -1 / 4, 3: -1 / 9},
        GENRE: {"A": 1 / 36, "B": -5 / 54},
        RELEASE_YEAR: {1990: 25 / 324, None: -19 / 72},
    },
}


def collect_effects(model, factor):
    return dict(model.tables[factor].drop("n_rows").collect())


def test_fit_grid_matches_expected_models_at_every_depth(table):
    grid = fit_grid(table(TRAIN, SCHEMA), STANDARD_FACTORS, [0, 1])
    assert (grid.mu, grid.n_rows) == (3.5, 6)
    for shrinkage, expected in EXPECTED_EFFECTS.items():
        for factor in STANDARD_FACTORS:
            assert collect_effects(grid.model(shrinkage), factor) == pytest.approx(
                expected[factor]
            )

    errors_df = grid_errors(grid, {"test": table(TEST, SCHEMA)}).orderBy("lam", "depth")
    unregularized_rmse = [0.707107, 0.661438, 0.586302, 0.565962, 0.514427]
    regularized_rmse = [0.707107, 0.280542, 0.094879, 0.096373, 0.167033]
    assert [row.rmse for row in errors_df.collect()] == pytest.approx(
        unregularized_rmse + regularized_rmse, abs=1e-6
    )


@pytest.mark.parametrize(
    "order", [(GENRE, USER, RELEASE_YEAR, ITEM), (USER, RELEASE_YEAR, GENRE)]
)
def test_fit_supports_any_factor_order(table, order):
    train_df = table(TRAIN[:6], SCHEMA)
    expected = train_df.toArrow().to_pandas().assign(prediction=3.5)
    for factor in order:
        residuals = (expected.rating - expected.prediction).groupby(
            expected[factor.keys[0]].astype(str)
        )
        expected.prediction += residuals.transform("sum") / (
            residuals.transform("size") + 2
        )
    actual = fit(train_df, order, 2).predict(train_df).collect()
    np.testing.assert_allclose([row.prediction for row in actual], expected.prediction)


def test_reloaded_model_predicts_with_fallback_for_unseen_user(table, folder):
    fit(table(TRAIN, SCHEMA), STANDARD_FACTORS, 1).save(folder)
    model = EffectModel.load(get_latest(folder))
    assert (model.mu, model.shrinkage, tuple(model.tables)) == (
        3.5,
        1,
        STANDARD_FACTORS,
    )

    new_user_df = table([(9, 10, "B", None, None)], SCHEMA)
    expected = 3.5 + 1 / 2 - 5 / 54 - 19 / 72
    assert model.predict(new_user_df).first().prediction is None
    assert model.predict(
        new_user_df, fall_back=True
    ).first().prediction == pytest.approx(expected)


def test_wide_grid_matches_single_fit_on_skewed_data(spark, awkward_dir, no_broadcast):
    ratings_df, movies_df = read_tables(spark, awkward_dir, "ratings", "movies")
    ratings_df = ratings_df.selectExpr("*", "explode(sequence(1, 30))").drop("col")
    grid = fit_grid(ratings_df, STANDARD_FACTORS, range(9), movies_df)
    single_model = fit(explode_by_genre(ratings_df, movies_df), STANDARD_FACTORS, 5)
    assert_same_table(
        grid.model(5).coefficients().toArrow(), single_model.coefficients().toArrow()
    )


def test_grid_scoring_uses_one_join_per_factor(table):
    grid = fit_grid(table(TRAIN, SCHEMA), STANDARD_FACTORS, range(41))
    assert (
        get_physical_plan(grid_errors(grid, {"test": table(TEST, SCHEMA)})).count(
            "Join "
        )
        == 4
    )


def test_mark_best_breaks_ties_by_smallest_shrinkage(table):
    errors = [(0.0, None), (0.25, 0.9), (0.5, 0.8 + 1e-12), (0.75, 0.8)]
    result_df = mark_best(table(errors, "lam double, rmse double"), ["lam"])
    assert [row.lam for row in result_df.collect() if row.is_best] == [0.5]


def test_fit_rejects_invalid_arguments(table):
    train_df = table(TRAIN, SCHEMA)
    with pytest.raises(ValueError, match="shrinkage"):
        fit(train_df, [ITEM], -1)
    with pytest.raises(ValueError, match="first factor"):
        fit(train_df, [USER], 1, movies=train_df)
