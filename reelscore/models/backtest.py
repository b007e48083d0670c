"""Compute holdout errors of the item and user model for many splits and shrinkages in two passes.

No model is stored and no test row is joined to a user effect. Let ``e`` be a row's residual after
the item effect. A user's effect is ``T / (n + user_lam)``, where ``T`` sums ``e`` over the user's
``n`` training rows. If ``E`` sums it over the user's ``m`` test rows, the squared test error is::

    sum(e ** 2) - 2 * sum(E * T / (n + user_lam)) + sum(m * T ** 2 / (n + user_lam) ** 2)

The first sum is computed from per-item aggregates. The other two are sums over users, which can be
pre-aggregated by ``n`` before ``user_lam`` is known. Unseen items and users have effect 0.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.numbers import is_present
from reelscore.functions.sql_text import array_sql, double_sql, doubles_sql
from reelscore.operators.skew import HotKeys, aggregate_after_shuffle, lookup_join
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import literal_table

ERROR_SCHEMA = (
    "part int, item_lam double, user_lam double, n_train bigint, n_test bigint, n_cold bigint, "
    "rmse double, naive_rmse double"
)
# Squared error is smooth in log(1 + shrinkage), so this many points interpolate it to about 1e-11.
INTERPOLATION_POINTS = 16


class _Fold(NamedTuple):
    """A test part and the parts used to train its model."""

    part: int
    training_parts: list[int]
    n_train: int
    mu: float


def backtest(
    ratings: DataFrame,
    trains_on: Callable[[int, int], bool],
    item_lams: Sequence[float],
    user_lams: Sequence[float] | None = None,
) -> DataFrame:
    """Evaluate each ``part`` of the ratings with a model fitted on a subset of the other parts.

    Expects a small number of caller-assigned folds. For time periods derived from the data, use
    :mod:`reelscore.models.walk_forward`.

    ``trains_on(part, other)`` returns whether ``other`` is in the training set for ``part``. Parts
    with no training data are skipped. Returns one row per part and pair of shrinkages; without
    ``user_lams`` the two are equal. ``n_cold`` counts cold-start test rows (unseen item or user),
    and ``naive_rmse`` is the baseline error of predicting the training mean.
    """
    ratings = ratings.filter(is_present("rating")).select(
        "user_id", "item_id", "rating", "part"
    )
    folds = _plan_folds(ratings, trains_on)
    if not folds:
        return literal_table(ratings.sparkSession, [], ERROR_SCHEMA)

    item_totals = materialize(_item_totals(ratings, folds))
    terms = _item_terms(item_totals, item_lams).unionByName(
        _user_terms(ratings, item_totals, folds, item_lams), allowMissingColumns=True
    )
    return _errors(terms, folds, item_lams, user_lams)


def holdout_errors(
    train: DataFrame,
    test: DataFrame,
    item_lams: Sequence[float],
    user_lams: Sequence[float] | None = None,
) -> DataFrame:
    """Run :func:`backtest` on a single train/test split."""
    ratings = train.withColumn("part", F.lit(0)).unionByName(
        test.withColumn("part", F.lit(1))
    )
    return backtest(ratings, lambda part, other: other < part, item_lams, user_lams)


def find_best_shrinkage(
    train: DataFrame, test: DataFrame, low: float, high: float
) -> float | None:
    """Return the shrinkage in ``[low, high]`` that minimizes test error; None if nothing is scored.

    Fits a polynomial to the error curve from a single sweep over Chebyshev nodes. Finding its
    global minimum needs no further pass over the data and cannot get stuck in a local minimum.
    """
    bounds = math.log1p(low), math.log1p(high)
    nodes = np.interp(
        np.polynomial.chebyshev.chebpts2(INTERPOLATION_POINTS), (-1, 1), bounds
    )
    rows = (
        holdout_errors(train, test, np.expm1(nodes).tolist())
        .select("item_lam", "rmse")
        .collect()
    )
    if not rows:
        return None
    lams, errors = np.array(rows).T
    curve = np.polynomial.Chebyshev.fit(
        np.log1p(lams), errors**2, INTERPOLATION_POINTS - 1
    )
    candidates = np.clip([*bounds, *curve.deriv().roots().real], *bounds)
    return float(np.clip(np.expm1(candidates[np.argmin(curve(candidates))]), low, high))


def _plan_folds(
    ratings: DataFrame, trains_on: Callable[[int, int], bool]
) -> list[_Fold]:
    totals = ratings.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    parts = {row.part: row for row in totals.orderBy("part").collect()}
    folds = []
    for part in parts:
        if training_parts := [
            other for other in parts if other != part and trains_on(part, other)
        ]:
            n_train = sum(parts[other].n for other in training_parts)
            mu = sum(parts[other].total for other in training_parts) / n_train
            folds.append(_Fold(part, training_parts, n_train, mu))
    return folds


def _item_totals(ratings: DataFrame, folds: Sequence[_Fold]) -> DataFrame:
    """Aggregate per-item train and test totals as per-fold arrays, centred on each fold's mean."""

    def sum_by_fold(template: str, *, test: bool) -> Column:
        sums = []
        for fold in folds:
            parts = array_sql([fold.part] if test else fold.training_parts)
            term = template.format(mu=double_sql(fold.mu))
            sums.append(f"sum(IF(array_contains({parts}, part), {term}, 0))")
        return F.expr(array_sql(sums))

    return (
        ratings.groupBy("item_id", "part")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(rating) AS total"),
            F.expr("sum(rating * rating) AS squares"),
        )
        .groupBy("item_id")
        .agg(
            sum_by_fold("n", test=False).alias("n_train"),
            sum_by_fold("total - n * {mu}", test=False).alias("train_sum"),
            sum_by_fold("n", test=True).alias("n_test"),
            sum_by_fold("total - n * {mu}", test=True).alias("test_sum"),
            sum_by_fold("squares - {mu} * (2 * total - n * {mu})", test=True).alias(
                "test_squares"
            ),
        )
    )


def _item_terms(item_totals: DataFrame, item_lams: Sequence[float]) -> DataFrame:
    """Compute the squared test error of the mean-only and item-effect models per fold and slot."""
    array_cols = [name for name in item_totals.columns if name != "item_id"]
    return (
        item_totals.select(
            F.posexplode(F.arrays_zip(*array_cols)).alias("fold", "totals")
        )
        .select("fold", "totals.*")
        .filter("n_test > 0")
        .selectExpr("*", f"posexplode({doubles_sql(item_lams)}) AS (slot, lam)")
        .selectExpr("*", "train_sum / (greatest(n_train, 1) + lam) AS effect")
        .groupBy("fold", "slot")
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(test_squares) AS naive_squares"),
            F.expr(
                "sum(test_squares - effect * (2 * test_sum - n_test * effect)) AS squares"
            ),
        )
    )


def _user_terms(
    ratings: DataFrame,
    item_totals: DataFrame,
    folds: Sequence[_Fold],
    item_lams: Sequence[float],
) -> DataFrame:
    """Sum ``E * T`` and ``m * T ** 2`` over users, grouped by fold, slot and ``n``."""
    fold_parts = [{fold.part, *fold.training_parts} for fold in folds]
    when_clauses = " ".join(
        f"WHEN {part} THEN {array_sql(i for i, parts in enumerate(fold_parts) if part in parts)}"
        for part in sorted(set().union(*fold_parts))
    )

    def residual_sums_sql(condition: str) -> str:
        return array_sql(
            f"sum(IF({condition}, centred - item_sum / (item_rows + {double_sql(lam)}), 0))"
            for lam in item_lams
        )

    def aggregate_by_user(joined: DataFrame) -> DataFrame:
        return (
            joined.selectExpr("*", f"explode(CASE part {when_clauses} END) AS fold")
            .selectExpr(
                "user_id",
                "fold",
                f"part = {array_sql(fold.part for fold in folds)}[fold] AS is_test",
                f"rating - {doubles_sql(fold.mu for fold in folds)}[fold] AS centred",
                "train_sum[fold] AS item_sum",
                "greatest(n_train[fold], 1) AS item_rows",
                "n_train[fold] = 0 AS is_new_item",
            )
            .groupBy("user_id", "fold")
            .agg(
                F.expr("count_if(NOT is_test) AS n"),
                F.expr("count_if(is_test) AS m"),
                F.expr("count_if(is_test AND is_new_item) AS n_new_items"),
                F.expr(f"{residual_sums_sql('NOT is_test')} AS T"),
                F.expr(f"{residual_sums_sql('is_test')} AS E"),
            )
        )

    hot_keys = HotKeys(ratings)
    train_totals = item_totals.select("item_id", "n_train", "train_sum")
    joined = lookup_join(ratings, train_totals, "item_id", hot_keys=hot_keys)
    return (
        aggregate_after_shuffle(joined, ["user_id"], aggregate_by_user, hot_keys)
        .filter("m > 0")
        .selectExpr("*", f"explode(sequence(0, {len(item_lams) - 1})) AS slot")
        .groupBy("fold", "slot", "n")
        .agg(
            F.expr("sum(IF(n = 0, m, n_new_items)) AS n_cold"),
            F.expr("sum(E[slot] * T[slot]) AS linear"),
            F.expr("sum(m * T[slot] * T[slot]) AS quadratic"),
        )
    )


def _errors(
    terms: DataFrame,
    folds: Sequence[_Fold],
    item_lams: Sequence[float],
    user_lams: Sequence[float] | None,
) -> DataFrame:
    user_lam = f"explode({doubles_sql(user_lams)})" if user_lams else "item_lam"
    train_sizes = array_sql(f"{fold.n_train}L" for fold in folds)
    return (
        terms.selectExpr("*", f"{doubles_sql(item_lams)}[slot] AS item_lam")
        .selectExpr("*", f"{user_lam} AS user_lam")
        .selectExpr("*", "1 / (greatest(n, 1) + user_lam) AS scale")
        .groupBy("fold", "item_lam", "user_lam")
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(n_cold) AS n_cold"),
            F.expr("sum(naive_squares) AS naive_squares"),
            F.expr(
                "sum(squares) + sum(scale * (scale * quadratic - 2 * linear)) AS squares"
            ),
        )
        .selectExpr(
            f"{array_sql(fold.part for fold in folds)}[fold] AS part",
            "item_lam",
            "user_lam",
            f"{train_sizes}[fold] AS n_train",
            "n_test",
            "n_cold",
            "sqrt(greatest(squares, 0) / n_test) AS rmse",
            "sqrt(greatest(naive_squares, 0) / n_test) AS naive_rmse",
        )
    )
