"""DuckDB reference queries for the modelling jobs."""

from reelscore.plans import study_sql as sql

_HISTORY_MODEL = ",\n".join(
    [sql.HISTORY, sql.effects("history", sql.FINAL_SHRINKAGE_TABLE)]
)
_SCORED_PROBE = ",\n".join(
    [
        _HISTORY_MODEL,
        sql.expand("probe_x", sql.with_movies("probe_ratings")),
        sql.predict("scored", "probe_x", sql.FINAL_SHRINKAGE_TABLE),
    ]
)


def _plain_and_shrunk_query(depth: int, shrinkage: float) -> str:
    key = sql.FACTOR_KEYS[depth - 1]
    return sql.query(
        sql.HISTORY,
        sql.effects("history", sql.shrinkage_table(0, shrinkage)),
        f"""
        SELECT {key}, n_rows, max(effect) FILTER (lam = 0) AS plain_effect,
               max(effect) FILTER (lam > 0) AS shrunk_effect
        FROM b{depth} GROUP BY {key}, n_rows""",
    )


ITEM_EFFECTS = _plain_and_shrunk_query(1, 1.75)

USER_EFFECTS = _plain_and_shrunk_query(2, 4.25)

GENRE_EFFECTS = _plain_and_shrunk_query(3, 4.25)

YEAR_EFFECTS = _plain_and_shrunk_query(4, 3.75)

REVIEW_TIME_EFFECTS = sql.query(
    sql.HISTORY,
    f"""dated AS (
    SELECT *, date_trunc('month', {sql.RATING_DATE})::DATE AS rated_month FROM history)""",
    sql.effects("dated", sql.FINAL_SHRINKAGE_TABLE, [*sql.FACTOR_KEYS, "rated_month"]),
    "SELECT rated_month, n_rows, effect FROM b5",
)

USER_GENRE_EFFECTS = sql.query(
    sql.HISTORY,
    sql.effects(
        "history", sql.FINAL_SHRINKAGE_TABLE, [*sql.FACTOR_KEYS, "user_id, genre"]
    ),
    "SELECT user_id, genre, n_rows, effect FROM b5",
)

FIT_FINAL_MODEL = sql.query(
    sql.STUDY,
    sql.effects("train", sql.FINAL_SHRINKAGE_TABLE),
    """
    SELECT 'mu' AS factor, NULL::VARCHAR AS factor_level, count(*) AS n_rows, avg(rating) AS effect
    FROM train
    UNION ALL SELECT 'item', item_id::VARCHAR, n_rows, effect FROM b1
    UNION ALL SELECT 'user', user_id::VARCHAR, n_rows, effect FROM b2
    UNION ALL SELECT 'genre', genre, n_rows, effect FROM b3
    UNION ALL SELECT 'release_year', release_year::VARCHAR, n_rows, effect FROM b4""",
)

PREDICT_RATINGS = sql.query(
    _SCORED_PROBE,
    "SELECT user_id, item_id, rating, rated_at, genre, release_year, prediction FROM scored",
)

LOOKUP_EFFECTS = sql.query(
    _SCORED_PROBE,
    f"""
    SELECT user_id, item_id, rating, rated_at, genre, release_year, mu, e1 AS item_effect,
           e2 AS user_effect, e3 AS genre_effect, e4 AS release_year_effect,
           {sql.RATING} - prediction AS residual
    FROM scored""",
)

SCORE_WITH_FALLBACK = sql.query(
    _HISTORY_MODEL,
    sql.expand("requests", sql.with_movies("score_requests")),
    sql.predict("scored", "requests", sql.FINAL_SHRINKAGE_TABLE, fall_back=True),
    """
    SELECT request_id, avg(prediction) AS prediction, count(n2) > 0 AS user_known,
           count(n1) > 0 AS item_known
    FROM scored GROUP BY request_id""",
)

_PRIOR_ROWS_WINDOW = (
    "ORDER BY dated_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP"
)

POINT_IN_TIME_FEATURES = f"""
WITH dated AS (
    SELECT *, coalesce(nullif(rated_at, 0), -9223372036854775807) AS dated_at,
           CASE WHEN rated_at != 0 AND NOT isnan(rating) THEN rating END AS stars
    FROM ratings),
means AS (SELECT *, avg(stars) OVER ({_PRIOR_ROWS_WINDOW}) AS past_mu FROM dated),
items AS (
    SELECT *, count(stars) OVER w AS n_item_past,
           coalesce((sum(stars) OVER w - n_item_past * past_mu) / (n_item_past + 4.25), 0)
               AS item_effect
    FROM means WINDOW w AS (PARTITION BY item_id {_PRIOR_ROWS_WINDOW}))
SELECT user_id, item_id, rating, rated_at, past_mu, n_item_past,
       count(stars) OVER w AS n_user_past, item_effect,
       coalesce(sum(stars - past_mu - item_effect) OVER w, 0) / (n_user_past + 4.25) AS user_effect
FROM items WINDOW w AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW})"""
