"""DuckDB reference queries for the tuning jobs."""

from reelscore.plans import study_sql as sql

_CURVES = ",\n".join(
    [
        sql.effects("train", sql.GRID),
        sql.predict("scored", "test", sql.GRID),
        sql.errors_by_depth("errors", "scored", sql.GRID),
        f"curves AS (SELECT *, {sql.is_best('lam', 'PARTITION BY depth')} FROM errors)",
    ]
)

LAMBDA_SWEEP = sql.query(
    sql.STUDY,
    _CURVES,
    "SELECT depth, lam, n_scored, rmse, strict_rmse, is_best FROM curves WHERE depth > 0",
)

LEAK_FREE_SWEEP = sql.query(
    sql.JOINED,
    sql.HOLDOUT,
    sql.split("tuning", "dev", "tune", 5),
    sql.split_subset("whole_train", "tuning", "NOT held"),
    sql.split_subset("whole_test", "tuning", "held AND seen"),
    sql.expand("train", "whole_train"),
    sql.expand("test", "whole_test"),
    _CURVES,
    "SELECT lam, n_scored, rmse, is_best FROM curves WHERE depth = 4",
)

SWEEP_ITEM_LITERAL = sql.query(
    sql.STUDY,
    "mean AS (SELECT avg(rating) AS mu, (SELECT count(*) FROM test) AS n_test FROM train)",
    "sums AS (SELECT item_id, sum(rating - mu) AS s FROM train, mean GROUP BY item_id)",
    f"""scored AS (
    SELECT lam, rating, mu + s / (n_test + lam) AS prediction
    FROM test JOIN sums USING (item_id), mean, {sql.GRID})""",
    f"SELECT lam, {sql.RMSE} AS rmse FROM {sql.GRID} LEFT JOIN scored USING (lam) GROUP BY lam",
)

_BEST = "SELECT coalesce(max(lam), 3.75) AS lam FROM curves WHERE depth = 4 AND is_best"

TUNED_REFIT = sql.query(
    sql.STUDY,
    f"best AS MATERIALIZED ({sql.query(_CURVES, _BEST)})",
    sql.effects("dev_x", "best"),
    sql.predict("scored", "validation_x", "best"),
    f"SELECT lam, n_rows, n_scored, rmse FROM best, (SELECT {sql.ERRORS} FROM scored)",
)

PER_FACTOR_LAMBDAS = sql.query(
    sql.RATED,
    sql.PROBE,
    sql.effects("rated", sql.GRID, ["item_id"]),
    "users AS (SELECT lam, user_id, count(*) AS n, sum(rest) AS s FROM r1 GROUP BY lam, user_id)",
    sql.predict("by_item", "probe", sql.GRID, ["item_id"], fall_back=True),
    f"grid AS (SELECT a.lam, b.lam AS user_lam FROM {sql.GRID} AS a, {sql.GRID} AS b)",
    """errors AS (
    SELECT lam AS item_lam, user_lam,
           sqrt(avg(pow(rating - prediction - coalesce(s / (n + user_lam), 0), 2))) AS rmse
    FROM grid LEFT JOIN (SELECT * FROM by_item LEFT JOIN users USING (lam, user_id)) USING (lam)
    GROUP BY lam, user_lam)""",
    f"SELECT *, {sql.is_best('item_lam, user_lam')} FROM errors",
)


def _fold_errors(fold: int) -> str:
    return sql.query(
        f"train AS (SELECT * FROM folded WHERE fold <> {fold})",
        f"test AS (SELECT * FROM folded WHERE fold = {fold})",
        sql.effects("train", sql.GRID, sql.FACTOR_KEYS[:2]),
        sql.predict("scored", "test", sql.GRID, sql.FACTOR_KEYS[:2], fall_back=True),
        f"SELECT lam, {sql.RMSE} AS rmse FROM scored GROUP BY lam",
    )


CROSS_VALIDATED_SWEEP = sql.query(
    sql.RATED,
    "folded AS (SELECT *, ((user_id::HUGEINT + item_id) % 5 + 5) % 5 AS fold FROM rated)",
    "errors AS ("
    + " UNION ALL ".join(f"({_fold_errors(fold)})" for fold in range(5))
    + ")",
    f"""
    SELECT lam, avg(rmse) AS mean_rmse, stddev_samp(rmse) AS sd_rmse
    FROM {sql.GRID} LEFT JOIN errors USING (lam) GROUP BY lam""",
)
