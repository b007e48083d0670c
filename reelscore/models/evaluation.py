"""Prediction error and ranking metrics on held-out ratings."""

import math
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import accumulate, starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.catalog import split_genres
from reelscore.functions.numbers import (
    round_for_comparison,
    is_present,
    nan_to_null,
    rmse,
    strict_rmse,
)
from reelscore.functions.sql_text import array_sql, double_sql, doubles_sql
from reelscore.models.effects import get_factor_keys
from reelscore.models.fitting import EffectGrid, sort_for_join
from reelscore.operators.profile import combine_scalar_results
from reelscore.operators.ranking import top_per_group
from reelscore.operators.skew import HotKeys, repartition_for_compute
from reelscore.sources.scratch import materialize, materialize_with_totals

# A Poisson(1) count above this has a probability below 1e-10.
MAX_BOOTSTRAP_WEIGHT = 12


def error_summary(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n_rows``, ``n_scored``, ``rmse`` and ``strict_rmse`` per group of predictions."""
    error = nan_to_null("rating") - F.col("prediction")
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count(error).alias("n_scored"),
        rmse(error).alias("rmse"),
        strict_rmse(error).alias("strict_rmse"),
    )


def errors_by_overlap(
    predictions: DataFrame, reference_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_scored`` and ``rmse`` separately for matched and unmatched rows.

    ``flag_col`` marks rows with a null-safe match on ``keys`` in ``reference_df``. Both inputs are
    aggregated by key in a single shuffle, after map-side partial aggregation.
    """
    error = nan_to_null("rating") - F.col("prediction")
    scored = predictions.select(
        *keys, F.lit(False).alias(flag_col), error.alias("error")
    )
    key_stats = (
        scored.union(reference_df.select(*keys, F.lit(True), F.lit(None)))
        .groupBy(*keys)
        .agg(
            F.bool_or(flag_col).alias(flag_col),
            F.count_if(~F.col(flag_col)).alias("n_rows"),
            F.count("error").alias("n_scored"),
            F.expr("sum(error * error) AS squares"),
        )
    )
    return (
        key_stats.filter("n_rows > 0")
        .groupBy(flag_col)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_scored").alias("n_scored"),
            F.expr("sqrt(try_divide(sum(squares), sum(n_scored))) AS rmse"),
        )
    )


def grid_errors(
    grid: EffectGrid,
    test_sets: Mapping[str, DataFrame],
    *,
    fall_back: bool = False,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Evaluate every model depth and shrinkage on the named test sets in a single pass.

    Returns one row per ``test_set``, ``slot`` and ``depth`` (0 is the mean-only model), even for an
    empty test set. ``lam`` is the slot's shrinkage, or null if it is set per factor. ``n_rows``
    counts rated rows, and ``rmse`` covers the ``n_scored`` that have a prediction. ``strict_rmse``
    is null unless all are scored. With ``fall_back``, an unseen level contributes 0 instead of
    leaving the row unscored.

    A test set may have a ``genres`` list instead of ``genre``. It is scored as if exploded by
    genre, but the explode is deferred until after the shuffles.
    """
    keys = get_factor_keys(fitted.factor for fitted in grid.fitted)

    def tag_test_set(set_index: int, test_df: DataFrame) -> DataFrame:
        key_cols = (
            "genres" if key == "genre" and key not in test_df.columns else key
            for key in keys
        )
        return test_df.filter(is_present("rating")).selectExpr(
            f"{set_index}L AS set_no", *key_cols, "rating"
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    df = reduce(union_by_name, starmap(tag_test_set, enumerate(test_sets.values())))
    hot_keys = hot_keys or HotKeys(df)
    for fitted in sort_for_join(grid.fitted):
        if "genre" in fitted.factor.keys and "genres" in df.columns:
            df = _ensure_genre_rows(df)
        df = fitted.join(df, hot_keys)
    # Placeholder rows with a null rating keep empty sets in the result without affecting metrics.
    placeholders = df.sparkSession.range(0, len(test_sets), numPartitions=1).toDF(
        "set_no"
    )
    df = df.unionByName(placeholders, allowMissingColumns=True)

    errors = [f"rating - {double_sql(grid.mu)}"]
    for fitted in grid.fitted:
        effect = fitted.effect_sql("slot")
        errors.append(
            f"{errors[-1]} - " + (f"coalesce({effect}, 0)" if fall_back else effect)
        )
    per_depth_sql = array_sql(
        f"struct({d} AS depth, count(error_{d}) AS n_scored, sum(error_{d} * error_{d}) AS sse)"
        for d in range(len(errors))
    )
    shrinkages_sql = doubles_sql(
        None if isinstance(lam, Mapping) else lam for lam in grid.shrinkages
    )
    # The per-slot explode runs between the last join and the partial aggregation, in the same task.
    return (
        df.selectExpr("*", f"explode(sequence(0, {len(grid.shrinkages) - 1})) AS slot")
        .selectExpr(
            "*", *(f"{error} AS error_{depth}" for depth, error in enumerate(errors))
        )
        .groupBy("set_no", "slot")
        .agg(F.expr("count(rating) AS n_rows"), F.expr(f"{per_depth_sql} AS per_depth"))
        .select(
            "*",
            F.inline("per_depth"),
            F.get(F.lit(list(test_sets)), "set_no").alias("name"),
        )
        .selectExpr(
            "name AS test_set",
            "slot",
            f"{shrinkages_sql}[slot] AS lam",
            "depth",
            "n_rows",
            "n_scored",
            "sqrt(try_divide(sse, n_scored)) AS rmse",
            "IF(n_scored = n_rows, sqrt(try_divide(sse, n_scored)), NULL) AS strict_rmse",
        )
    )


def _ensure_genre_rows(df: DataFrame) -> DataFrame:
    """Explode ``genres`` to one row per genre. Rows that have ``genre`` instead are unchanged."""
    genre = F.coalesce(*(name for name in ("genre",) if name in df.columns), "_piece")
    exploded = df.withColumn("_piece", F.explode_outer(split_genres()))
    return exploded.withColumn("genre", genre).drop("genres", "_piece")


def mark_best(
    errors: DataFrame, tie_breakers: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``is_best``, flagging the grid point with the lowest ``rmse`` per ``within`` group."""
    window = Window.partitionBy(*within).orderBy(
        round_for_comparison("rmse").asc_nulls_last(), *tie_breakers
    )
    return errors.withColumn(
        "is_best", (F.row_number().over(window) == 1) & F.isnotnull("rmse")
    )


def bootstrap_rmse(
    df: DataFrame, error: Column, cluster_col: str, n_resamples: int, seed: int
) -> DataFrame:
    """Return one row with ``n_rows``, ``rmse`` and its cluster-bootstrap ``std_error``.

    Uses a Poisson bootstrap: in each resample, a cluster gets a Poisson(1) weight derived from a
    hash of its id, so there is no need to know, index or shuffle the other clusters.
    """
    cluster_stats = df.groupBy(cluster_col).agg(
        F.count("*").alias("n_rows"),
        F.count(error).alias("n_scored"),
        F.sum(error * error).alias("squares"),
    )
    poisson_pmf = (
        math.exp(-1) / math.factorial(k) for k in range(MAX_BOOTSTRAP_WEIGHT)
    )
    when_clauses = " ".join(
        f"WHEN draw < {double_sql(cdf)} THEN {k}"
        for k, cdf in enumerate(accumulate(poisson_pmf))
    )
    # Resample 0 is the original, unweighted sample.
    weight_sql = (
        f"CASE WHEN resample = 0 THEN 1 {when_clauses} ELSE {MAX_BOOTSTRAP_WEIGHT} END"
    )
    return (
        repartition_for_compute(cluster_stats, cluster_col)
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn(
            "draw", F.xxhash64(F.lit(seed), "resample", cluster_col) / 2.0**64 + 0.5
        )
        .withColumn("weight", F.expr(weight_sql))
        .groupBy("resample")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(
                "sqrt(try_divide(sum(weight * squares), sum(weight * n_scored))) AS rmse"
            ),
        )
        .selectExpr(
            "coalesce(max(n_rows), 0) AS n_rows",
            "max(rmse) FILTER (WHERE resample = 0) AS rmse",
            "stddev(rmse) FILTER (WHERE resample > 0) AS std_error",
        )
    )


def paired_gains(
    df: DataFrame, errors: Mapping[str, Column], cluster_col: str
) -> DataFrame:
    """Compare each model with the previous one on the same rows.

    Returns one row per ``model`` after the first, with its ``rmse``, the RMSE reduction (``gain``)
    and the gain's delta-method ``std_error``, clustered by ``cluster_col``.
    """
    model_names = list(errors)
    sse_exprs = [F.sum(error * error) for error in errors.values()]
    pairs = (
        F.struct(F.lit(name).alias("model"), prev_sse.alias("a"), sse.alias("b"))
        for name, prev_sse, sse in zip(model_names[1:], sse_exprs, sse_exprs[1:])
    )
    cluster_stats = df.groupBy(cluster_col).agg(
        F.count("*").alias("n"), F.array(*pairs).alias("pairs")
    )
    # Sum the difference d directly to preserve precision when two models are nearly equal.
    terms = ("n", "a", "b", "d", "d * d", "d * n", "double(n) * n")
    return (
        cluster_stats.select("n", F.inline("pairs"))
        .withColumn("d", F.expr("a - b"))
        .groupBy("model")
        .agg(*(F.sum(F.expr(term)) for term in terms))
        .toDF("model", "n", "a", "b", "d", "dd", "dn", "nn")
        .selectExpr("*", "sqrt(a / n) + sqrt(b / n) AS both", "d / n AS mean")
        .selectExpr(
            "model",
            "sqrt(b / n) AS rmse",
            "try_divide(mean, both) AS gain",
            "try_divide(sqrt(abs(dd - 2 * mean * dn + mean * mean * nn)), n * both) AS std_error",
        )
    )


def ndcg(scored_items: DataFrame, k: int) -> DataFrame:
    """Compute ``n_items`` and ``ndcg`` at ``k`` for each user with at least two items.

    ``scored_items`` has one row per ``user_id`` and ``item_id``, with the model's ``score`` and the
    ground-truth ``gain``. Ties are broken by ``item_id``.
    """
    candidates = scored_items.select(
        "user_id",
        "item_id",
        "gain",
        F.posexplode(F.array(round_for_comparison("score"), "gain")).alias(
            "is_ideal", "merit"
        ),
    )
    top_k = top_per_group(
        candidates, ["user_id", "is_ideal"], [F.desc("merit"), "item_id"], k
    )
    user_ndcg = top_k.groupBy("user_id").agg(
        F.expr(
            """try_divide(sum(gain / log2(place + 1)) FILTER (WHERE is_ideal = 0),
                          sum(gain / log2(place + 1)) FILTER (WHERE is_ideal = 1)) AS ndcg"""
        )
    )
    item_counts = scored_items.groupBy("user_id").agg(F.count("*").alias("n_items"))
    return item_counts.filter("n_items >= 2").join(user_ndcg, "user_id")


def hit_rates(
    recs_by_method: Mapping[str, DataFrame], likes: DataFrame, k: int, n_items: int
) -> DataFrame:
    """Evaluate the top-``k`` recommendations of each ``method`` against the items users like.

    All inputs must be unique on ``user_id`` and ``item_id``. ``hit_rate``, ``mean_precision`` and
    ``mean_recall`` are averaged over the ``n_users`` with at least one liked item. ``coverage`` is
    the fraction of all ``n_items`` recommended to at least one user.
    """
    likes, join_keys = materialize(likes), ["user_id", "item_id"]
    like_counts, totals = materialize_with_totals(
        likes.groupBy("user_id").count(), n=F.count("*")
    )

    def compute_hit_stats(method: str, recs: DataFrame) -> DataFrame:
        recs = materialize(recs.select(join_keys))
        hits = (
            recs.join(likes, join_keys)
            .groupBy("user_id")
            .agg(F.count("*").alias("hits"))
        )
        hit_totals = hits.join(like_counts, "user_id").selectExpr(
            "count(*) AS n_served",
            "coalesce(sum(hits), 0) AS n_hits",
            "coalesce(sum(hits / count), 0) AS recalls",
        )
        item_count = recs.agg(F.count_distinct("item_id").alias("n_listed"))
        return combine_scalar_results(hit_totals, item_count).withColumn(
            "method", F.lit(method)
        )

    n_users = totals["n"]
    return reduce(
        DataFrame.union, starmap(compute_hit_stats, recs_by_method.items())
    ).selectExpr(
        "method",
        f"{n_users}L AS n_users",
        "n_hits",
        f"try_divide(n_served, {n_users}) AS hit_rate",
        f"try_divide(n_hits, {k * n_users}) AS mean_precision",
        f"try_divide(recalls, {n_users}) AS mean_recall",
        f"try_divide(n_listed, {n_items}) AS coverage",
    )
