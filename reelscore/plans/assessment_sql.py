"""DuckDB reference queries for the assessment jobs."""

from reelscore.plans import study_sql as sql
from reelscore.plans.study import METHODS

_PROBE_ROWS = ",\n".join([sql.PROBE, sql.expand("probe_x", sql.with_movies("probe"))])
_TABLED = sql.shrinkage_table(0, 1.75, 3.75, 4.25)
_LABELS = [method for method, *_ in METHODS]

# Query fragments for the results table. They require train, test and validation_x.
RESULTS = (
    sql.effects("train", _TABLED),
    sql.predict("tested", "test", _TABLED),
    sql.errors_by_depth("errors", "tested", _TABLED),
    sql.predict("validated", "validation_x", sql.FINAL_SHRINKAGE_TABLE),
    """steps(step, depth, lam) AS (
    VALUES (1, 0, 0), (2, 1, 0), (3, 1, 1.75), (4, 2, 0), (5, 2, 4.25), (6, 3, 0), (7, 3, 4.25),
           (8, 4, 0), (9, 4, 3.75))""",
    f"""
    SELECT step, coalesce({_LABELS}[step], 'Target') AS method, rmse, strict_rmse
    FROM (SELECT step, rmse, strict_rmse FROM steps JOIN errors USING (depth, lam)
          UNION ALL SELECT 0, 0.8649, 0.8649
          UNION ALL SELECT 10, rmse, strict_rmse FROM (SELECT {sql.ERRORS} FROM validated))""",
)

LEADERBOARD = sql.query(sql.STUDY, *RESULTS)

VALIDATION_RMSE = sql.query(
    sql.STUDY,
    sql.effects("train", sql.FINAL_SHRINKAGE_TABLE),
    sql.predict("scored", "validation_x", sql.FINAL_SHRINKAGE_TABLE),
    f"""
    SELECT n_rows, n_scored, rmse, rmse < 0.8649 AS target_met
    FROM (SELECT {sql.ERRORS} FROM scored)""",
)

SPLIT_LEAKAGE_AUDIT = sql.query(
    sql.STUDY,
    sql.effects("train", sql.FINAL_SHRINKAGE_TABLE),
    """marked AS (
    SELECT *, EXISTS (SELECT 1 FROM train AS r
                      WHERE r.user_id = t.user_id AND r.item_id = t.item_id AND r.rating = t.rating
                        AND r.rated_at IS NOT DISTINCT FROM t.rated_at) AS leaked
    FROM test AS t)""",
    sql.predict("scored", "marked", sql.FINAL_SHRINKAGE_TABLE),
    f"SELECT * EXCLUDE (strict_rmse) FROM (SELECT leaked, {sql.ERRORS} FROM scored GROUP BY 1)",
)

PROBE_RMSE = sql.query(
    sql.HISTORY,
    _PROBE_ROWS,
    sql.effects("history", sql.FINAL_SHRINKAGE_TABLE),
    sql.predict("scored", "probe_x", sql.FINAL_SHRINKAGE_TABLE),
    sql.errors_by_depth("errors", "scored", sql.FINAL_SHRINKAGE_TABLE),
    "SELECT * EXCLUDE (lam) FROM errors",
)


def _ablation_query(name: str, ablated_key: str | None) -> str:
    factors = [key for key in sql.FACTOR_KEYS if key != ablated_key]
    return sql.query(
        sql.effects("history", sql.FINAL_SHRINKAGE_TABLE, factors),
        sql.predict(
            "scored", "probe_x", sql.FINAL_SHRINKAGE_TABLE, factors, fall_back=True
        ),
        f"SELECT '{name}' AS left_out, {sql.RMSE} AS rmse FROM scored",
    )


FACTOR_ABLATION = sql.query(
    sql.HISTORY,
    _PROBE_ROWS,
    " UNION ALL ".join(
        f"SELECT * FROM ({_ablation_query(name, key)})"
        for name, key in zip(
            ("none", "item", "user", "genre", "release_year"), (None, *sql.FACTOR_KEYS)
        )
    ),
)

FACTOR_GAINS = sql.query(
    sql.HISTORY,
    _PROBE_ROWS,
    sql.effects("history", sql.FINAL_SHRINKAGE_TABLE),
    sql.predict("scored", "probe_x", sql.FINAL_SHRINKAGE_TABLE, fall_back=True),
    """steps AS (
    SELECT user_id, unnest(['item', 'user', 'genre', 'release_year']) AS added_factor,
           pow(rating - unnest([p0, p1, p2, p3]), 2) AS before,
           pow(rating - unnest([p1, p2, p3, p4]), 2) AS after
    FROM scored)""",
    """overall AS (
    SELECT added_factor, count(*) AS n, avg(before) AS a, avg(after) AS b FROM steps GROUP BY 1)""",
    """users AS (
    SELECT added_factor, sum(before - after - (a - b)) AS influence
    FROM steps JOIN overall USING (added_factor) GROUP BY added_factor, user_id)""",
    """
    SELECT added_factor, sqrt(b) AS rmse, sqrt(a) - sqrt(b) AS gain,
           sqrt(sum(influence * influence)) / n / (sqrt(a) + sqrt(b)) AS std_error
    FROM users JOIN overall USING (added_factor) GROUP BY added_factor, n, a, b""",
)

TEMPORAL_BACKTEST = sql.query(
    sql.RATED,
    f"""dated AS (
    SELECT *, year({sql.RATING_DATE})::INTEGER AS rated_in FROM rated WHERE rated_at <> 0)""",
    """past AS (
    SELECT * FROM dated JOIN (SELECT DISTINCT rated_in AS test_year FROM dated)
    ON rated_in < test_year)""",
    "means AS (SELECT test_year, avg(rating) AS mu, count(*) AS n_train FROM past GROUP BY 1)",
    """items AS (
    SELECT test_year, item_id, sum(rating - mu) / (count(*) + 4.25) AS b_item
    FROM past JOIN means USING (test_year) GROUP BY test_year, item_id)""",
    """users AS (
    SELECT test_year, user_id, sum(rating - mu - b_item) / (count(*) + 4.25) AS b_user
    FROM past JOIN means USING (test_year) JOIN items USING (test_year, item_id)
    GROUP BY test_year, user_id)""",
    """
    SELECT test_year, n_train, count(*) AS n_test, count(*) - count(b_item + b_user) AS n_cold,
           sqrt(avg(pow(rating - mu - coalesce(b_item, 0) - coalesce(b_user, 0), 2))) AS rmse,
           sqrt(avg(pow(rating - mu, 2))) AS naive_rmse
    FROM (SELECT *, rated_in AS test_year FROM dated) JOIN means USING (test_year)
    LEFT JOIN items USING (test_year, item_id) LEFT JOIN users USING (test_year, user_id)
    GROUP BY test_year, n_train""",
)

_SCORED_PROBE = (
    sql.RATED,
    sql.PROBE,
    sql.effects("rated", sql.shrinkage_table(4.25), sql.FACTOR_KEYS[:2]),
    sql.predict(
        "scored",
        "probe",
        sql.shrinkage_table(4.25),
        sql.FACTOR_KEYS[:2],
        fall_back=True,
    ),
)

PREDICTION_CALIBRATION = sql.query(
    *_SCORED_PROBE,
    f"""
    SELECT floor(2 * prediction + 0.5) / 2 AS stars, count(*) AS n_rows,
           avg(prediction) AS mean_prediction, avg(rating) AS mean_rating, {sql.RMSE} AS rmse
    FROM scored GROUP BY stars""",
)

ERROR_BY_SUPPORT = sql.query(
    *_SCORED_PROBE,
    f"""
    SELECT coalesce(length(n2::VARCHAR), 0)::INTEGER AS user_band,
           coalesce(length(n1::VARCHAR), 0)::INTEGER AS item_band,
           count(*) AS n_rows, avg(prediction - rating) AS mean_error, {sql.RMSE} AS rmse
    FROM scored GROUP BY user_band, item_band""",
)

RANKING_QUALITY = sql.query(
    sql.RATED,
    sql.PROBE,
    sql.effects("rated", sql.shrinkage_table(1.75), ["item_id"]),
    "gains AS (SELECT user_id, item_id, avg(rating) AS gain FROM probe GROUP BY user_id, item_id)",
    """placed AS (
    SELECT user_id, gain,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY round(coalesce(effect, 0), 9) DESC, item_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal
    FROM gains LEFT JOIN b1 USING (item_id))""",
    """
    SELECT user_id, count(*) AS n_items,
           sum(gain / log2(place + 1)) FILTER (place <= 10)
               / nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ndcg
    FROM placed GROUP BY user_id HAVING count(*) >= 2""",
)
