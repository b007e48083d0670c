"""DuckDB reference queries for the running totals after the feed is fully processed."""

from reelscore.plans import study_sql as sql
from reelscore.streaming.feed_sql import LIVE

STREAM_ITEM_EFFECTS = sql.query(
    sql.RATED,
    LIVE,
    "every AS (SELECT item_id, rating FROM rated UNION ALL SELECT item_id, rating FROM live)",
    """
    SELECT item_id, count(*) AS n_rated, avg(rating) AS mean_rating,
           sum(rating - mu) / (count(*) + 1.75) AS effect
    FROM every, (SELECT avg(rating) AS mu FROM every) GROUP BY item_id""",
)

STREAM_GENRE_DAILY = sql.query(
    LIVE,
    sql.expand("expanded", sql.with_movies("live")),
    """
    SELECT make_timestamp(rated_at * 1000000)::DATE AS rated_on, genre, count(*) AS n_rated,
           avg(rating) AS mean_rating
    FROM expanded WHERE NOT is_late GROUP BY rated_on, genre""",
)

STREAM_ERROR_MONITOR = sql.query(
    sql.RATED,
    LIVE,
    sql.effects("rated", sql.shrinkage_table(4.25), sql.FACTOR_KEYS[:2]),
    sql.predict("scored", "live", sql.shrinkage_table(4.25), sql.FACTOR_KEYS[:2]),
    f"""
    SELECT make_timestamp(epoch_us(received_at))::DATE AS received_on, count(*) AS n_events,
           count(prediction) AS n_scored, {sql.RMSE} AS rmse, rmse < 0.8649 AS target_met
    FROM scored GROUP BY received_on""",
)

STREAM_RATING_SESSIONS = sql.query(
    LIVE,
    """paused AS (
    SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
    FROM live)""",
    """numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY rated_at)
              AS session
    FROM paused)""",
    """
    SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n_rated,
           avg(rating) AS mean_rating
    FROM numbered GROUP BY user_id, session""",
)
