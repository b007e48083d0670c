"""Walk-forward validation of the item and user effects model, training on all earlier periods.

Item effects come from running totals per item and period. A user effect needs the residuals of all
the user's earlier ratings against the current item effects. A rating can contribute its residual
in two ways. It can be carried forward to each later period in which its user is active. Or it can
be updated incrementally: each change to the item's effect corrects the user's running total.

Ratings with many later periods use whichever strategy is cheaper. The cost therefore grows neither
with the number of periods in the table, nor with those of a user who is active in nearly all.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.numbers import is_present
from reelscore.functions.sql_text import double_sql
from reelscore.operators.skew import HotKeys, lookup_join
from reelscore.sources.scratch import materialize, materialize_with_totals

RATING_PERIOD_COLUMNS = ["user_id", "item_id", "rating", "period"]
# Up to this many later periods, carrying a rating forward is cheaper than comparing strategies.
MAX_CARRY_PERIODS = 16


def walk_forward(
    rows: DataFrame, shrinkage: float, few_periods: int = MAX_CARRY_PERIODS
) -> DataFrame:
    """Evaluate the model on every period except the first.

    Returns ``period``, ``n_train``, ``n_test``, ``n_cold``, ``rmse`` and ``naive_rmse``. Unseen
    items and users have effect 0, and ``n_cold`` counts the test rows that have either.
    ``naive_rmse`` is the error of predicting the training mean. Rows with a null period are
    dropped. ``few_periods`` only affects performance.
    """
    rows = rows.filter(is_present("rating") & F.isnotnull("period")).select(
        RATING_PERIOD_COLUMNS
    )
    lambda_sql = double_sql(shrinkage)
    expanded, corrections = _build_carried_rows_and_corrections(
        rows, lambda_sql, few_periods
    )
    period_stats = materialize(
        _with_prior_totals(_mark_as_test(rows))
        .filter("n_train > 0")
        .withColumn("mu", F.expr("train_total / n_train"))
        .withColumn(
            "squares", F.expr("n_test * (variance + pow(total / n_test - mu, 2))")
        )
        .select("period", "n_train", "n_test", "mu", "squares")
    )
    item_effect = f"(train_total - n_train * mu) / (greatest(n_train, 1) + {lambda_sql}) AS effect"
    train_means = period_stats["period", "mu"]
    item_stats = materialize(
        lookup_join(
            _with_prior_totals(expanded, "item_id"), train_means, "period", "inner"
        )
        .selectExpr("*", item_effect, "n_train = 0 AS is_new_item")
        .drop("n_train", "train_total")
    )
    # Derive squared errors from these totals, so the much larger user aggregation can skip them.
    item_gains = item_stats.groupBy("period").agg(
        F.expr(
            "sum(effect * (2 * (total - n_test * mu) - n_test * effect)) AS item_gain"
        )
    )
    user_stats = (
        lookup_join(
            expanded,
            item_stats.drop("n_test", "total"),
            ["item_id", "period"],
            "inner",
            unsorted=True,
        )
        .withColumn("error", F.expr("rating - mu - effect"))
        .groupBy("user_id", "period")
        .agg(
            F.expr("count_if(NOT is_test) AS n"),
            F.expr("count_if(is_test) AS m"),
            F.expr("count_if(is_test AND is_new_item) AS n_new_items"),
            F.expr("sum(IF(is_test, 0, error)) AS train_sum"),
            F.expr("sum(IF(is_test, error, 0)) AS test_sum"),
        )
    )
    if corrections is not None:
        user_stats = _apply_corrections(
            lookup_join(user_stats, train_means, "period", tiny=True), corrections
        )
    user_gains = (
        user_stats.withColumn(
            "effect", F.expr(f"train_sum / (greatest(n, 1) + {lambda_sql})")
        )
        .groupBy("period")
        .agg(
            F.expr("sum(IF(n = 0, m, n_new_items)) AS n_cold"),
            F.expr("sum(effect * (2 * test_sum - m * effect)) AS user_gain"),
        )
    )
    return period_stats.join(
        user_gains.join(item_gains, "period"), "period"
    ).selectExpr(
        *("period", "n_train", "n_test", "n_cold"),
        "sqrt(greatest(squares - item_gain - user_gain, 0) / n_test) AS rmse",
        "sqrt(squares / n_test) AS naive_rmse",
    )


def _build_carried_rows_and_corrections(
    rows: DataFrame, lambda_sql: str, few_periods: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ratings with their carried-forward copies, and any incremental corrections."""
    hot_keys = HotKeys(rows)
    active_periods, totals = materialize_with_totals(
        rows.groupBy("user_id").agg(
            F.sort_array(F.collect_set("period"), False).alias("active")
        ),
        most_later=F.max(F.size("active") - 1),
    )

    def with_later_periods(ratings: DataFrame) -> DataFrame:
        n_later = F.expr("int(array_position(active, period)) - 1")
        joined = lookup_join(
            ratings, active_periods, "user_id", hot_keys=hot_keys, unsorted=True
        )
        return joined.withColumn("n_later", n_later)

    enriched = with_later_periods(rows)
    within_limit = F.col("n_later") <= few_periods
    if (totals["most_later"] or 0) <= few_periods:
        return _carry_forward(materialize(enriched)), None

    item_updates = materialize(_compute_item_effect_updates(rows, lambda_sql))
    join_keys = ["item_id", "period"]
    over_limit = lookup_join(
        enriched.filter(~within_limit),
        item_updates[*join_keys, "n_moves"],
        join_keys,
        hot_keys=hot_keys,
    )
    over_limit = materialize(
        over_limit.selectExpr(*RATING_PERIOD_COLUMNS, "n_moves < n_later AS follows")
    )
    incremental_ratings, carried_ratings = (
        over_limit.filter(predicate).select(RATING_PERIOD_COLUMNS)
        for predicate in ("follows", "NOT follows")
    )
    expanded = _carry_forward(enriched.filter(within_limit)).union(
        _carry_forward(with_later_periods(carried_ratings))
    )
    return expanded.union(_mark_as_test(incremental_ratings)), _period_corrections(
        incremental_ratings, item_updates
    )


def _carry_forward(ratings: DataFrame) -> DataFrame:
    """Explode each rating into its own period and its user's ``n_later`` later active periods."""
    return ratings.selectExpr(
        "*", "explode(slice(active, 1, n_later + 1)) AS scored"
    ).selectExpr(
        "user_id", "item_id", "rating", "scored AS period", "scored = period AS is_test"
    )


def _compute_item_effect_updates(rows: DataFrame, lambda_sql: str) -> DataFrame:
    """Compute each item's effect before and after every period in which it is rated.

    ``n_moves`` counts the updates from that period onward. The effect is expressed as
    ``base - weight * mu``, so a change in the global mean alone requires no update.
    """
    denom_before = f"(greatest(n_train, 1) + {lambda_sql})"
    denom_after = f"(n_train + n_test + {lambda_sql})"
    return _with_prior_totals(_mark_as_test(rows), "item_id").selectExpr(
        "item_id",
        "period",
        "row_number() OVER (PARTITION BY item_id ORDER BY period DESC) AS n_moves",
        f"train_total / {denom_before} AS base_before",
        f"n_train / {denom_before} AS weight_before",
        f"(train_total + total) / {denom_after} AS base",
        f"(n_train + n_test) / {denom_after} AS weight",
    )


def _period_corrections(ratings: DataFrame, item_updates: DataFrame) -> DataFrame:
    """Compute per-period deltas to each user's training count and both residual sum terms."""
    return (
        lookup_join(
            ratings.withColumnRenamed("period", "rated_in"),
            item_updates,
            "item_id",
            "inner",
        )
        .filter("period >= rated_in")
        .groupBy("user_id", "period")
        .agg(
            F.expr("count_if(period = rated_in) AS added_rows"),
            F.expr(
                "sum(IF(period = rated_in, rating, base_before) - base) AS added_base"
            ),
            F.expr(
                "sum(IF(period = rated_in, 1, weight_before) - weight) AS added_weight"
            ),
        )
    )


def _apply_corrections(user_stats: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add the corrections of all earlier periods to each user's ``n`` and ``train_sum``."""
    is_correction = F.isnotnull("added_rows")
    running_window = Window.partitionBy("user_id").orderBy("period", is_correction)
    n_rows, base, weight = (
        F.zeroifnull(F.sum(f"added_{name}").over(running_window))
        for name in ("rows", "base", "weight")
    )
    train_sum = F.col("train_sum") + base - weight * F.col("mu")
    return (
        user_stats.unionByName(corrections, allowMissingColumns=True)
        .withColumns({"n": F.col("n") + n_rows, "train_sum": train_sum})
        .filter(~is_correction)
        .select(user_stats.columns)
    )


def _mark_as_test(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_test", F.lit(True))


def _with_prior_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Aggregate test rows by key and period, adding the running count and sum of prior periods."""
    prior_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ratings.groupBy(*keys, "period")
        .agg(
            F.expr("count_if(is_test) AS n_test"),
            F.expr("sum(IF(is_test, rating, 0)) AS total"),
            F.expr("var_pop(IF(is_test, rating, NULL)) AS variance"),
        )
        .withColumn("n_train", F.coalesce(F.sum("n_test").over(prior_window), F.lit(0)))
        .withColumn(
            "train_total", F.coalesce(F.sum("total").over(prior_window), F.lit(0))
        )
    )
