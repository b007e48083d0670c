"""DuckDB reference queries for the exploration jobs."""

from reelscore.plans import study_sql as sql

_ITEMS = (
    "items AS (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id)"
)
_USERS = (
    "users AS (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id)"
)
_EXPANDED = ",\n".join([sql.JOINED, sql.expand("expanded", "joined")])
_MEAN = f"avg({sql.RATING})"
_YEARS = f"""years AS (
    SELECT release_year, count(*) AS n_ratings, {_MEAN} AS mean_rating,
           CASE WHEN mean_rating BETWEEN 3.2 AND 4.2 THEN mean_rating END AS shown_mean
    FROM expanded GROUP BY release_year)"""


def _with_ties(direction: str) -> str:
    rank_expr = f"rank() OVER (ORDER BY n_ratings {direction})::INTEGER AS place"
    return sql.query(
        _ITEMS,
        _USERS,
        f"""
        SELECT 'items' AS list_name, item_id AS entity_id, NULL::VARCHAR AS title, n_ratings,
               {rank_expr}
        FROM items QUALIFY place <= 5
        UNION ALL SELECT 'titled_items', item_id, title, n_ratings, {rank_expr}
        FROM items LEFT JOIN movies USING (item_id) QUALIFY place <= 3
        UNION ALL SELECT 'users', user_id, NULL, n_ratings, {rank_expr}
        FROM users QUALIFY place <= 3""",
    )


def _histogram(
    values_query: str, n_bins: int, count_col: str, edge_template: str = "{}"
) -> str:
    return sql.query(
        f"points AS (SELECT x FROM ({values_query}) WHERE NOT isnan(x))",
        f"""layout AS (
        SELECT min(x) AS low, (max(x) - low) / {n_bins - 1} AS w,
               CASE WHEN w = 0 THEN low ELSE w / 2 + floor((low - w / 2) / w) * w END AS origin
        FROM points)""",
        """counts AS (
        SELECT CASE WHEN w = 0 THEN 1 ELSE greatest(1, ceil((x - origin) / w - 1e-8))::INTEGER END
                   AS bin_no,
               count(*) AS n
        FROM points, layout GROUP BY bin_no)""",
        "bins AS (SELECT unnest(generate_series(1, max(bin_no)))::INTEGER AS bin_no FROM counts)",
        f"""
        SELECT bin_no, {edge_template.format("origin + (bin_no - 1) * w")} AS lower_edge,
               {edge_template.format("origin + bin_no * w")} AS upper_edge, coalesce(n, 0) AS {count_col}
        FROM bins LEFT JOIN counts USING (bin_no), layout""",
    )


RATINGS_PER_ITEM = sql.query(
    _ITEMS,
    "SELECT item_id, title, n_ratings FROM items LEFT JOIN movies USING (item_id)",
)

RATINGS_PER_USER = sql.query(
    _USERS,
    "SELECT *, row_number() OVER (ORDER BY n_ratings DESC, user_id) AS place FROM users",
)

RATING_DISTRIBUTION = f"""
SELECT *, row_number() OVER (ORDER BY n_ratings DESC, rating NULLS LAST)::INTEGER AS place
FROM (SELECT {sql.RATING} AS rating, count(*) AS n_ratings FROM ratings GROUP BY 1)"""

USER_MEAN_RATING = f"""
SELECT user_id, count({sql.RATING}) AS n_rated, {_MEAN} AS mean_rating
FROM ratings GROUP BY user_id"""

HEAVY_USERS = sql.query(_USERS, "SELECT * FROM users WHERE n_ratings > 1000")

LIGHT_USERS = sql.query(_USERS, "SELECT * FROM users WHERE n_ratings < 15")

TOP_WITH_TIES = _with_ties("DESC")

BOTTOM_WITH_TIES = _with_ties("ASC")

GENRE_COUNTS = sql.query(
    _EXPANDED,
    f"""
    SELECT genre, count(*) AS n_ratings,
           round_even(avg(100 * {sql.RATING}), 0) / 100 AS mean_rating,
           row_number() OVER (ORDER BY count(*) DESC, genre NULLS LAST)::INTEGER AS place
    FROM expanded GROUP BY genre""",
)

GENRE_MEANS = sql.query(
    _EXPANDED,
    f"""
    SELECT genre, count(*) AS n_ratings, {_MEAN} AS mean_rating,
           CASE WHEN mean_rating BETWEEN 3.5 AND 4.1 THEN mean_rating END AS shown_mean,
           row_number() OVER (ORDER BY {_MEAN} DESC NULLS LAST, genre NULLS LAST)::INTEGER AS place
    FROM expanded GROUP BY genre""",
)

YEAR_MEANS = sql.query(_EXPANDED, _YEARS, "SELECT * FROM years")

HIST_RATING = _histogram("SELECT rating AS x FROM ratings", 10, "n_ratings")

HIST_USER_MEAN = _histogram(
    f"SELECT {_MEAN} AS x FROM ratings GROUP BY user_id", 10, "n_users"
)

HIST_ITEM_COUNT_LOG = _histogram(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY item_id",
    30,
    "n_items",
    "pow(10, {})",
)

HIST_USER_COUNT_LOG = _histogram(
    "SELECT log10(count(*)) AS x FROM ratings GROUP BY user_id",
    10,
    "n_users",
    "pow(10, {})",
)

MOVIE_AGE_MEANS = sql.query(
    sql.RATED,
    f"""
    SELECT (year({sql.RATING_DATE}) - {sql.RELEASE_YEAR})::INTEGER AS age_years,
           count(*) AS n_rated, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
    FROM {sql.with_movies("rated")} GROUP BY age_years""",
)

POPULARITY_BIAS = sql.query(
    sql.RATED,
    """deciles AS (
    SELECT item_id,
           10 * (row_number() OVER (ORDER BY count(*) DESC, item_id) - 1) // count(*) OVER () + 1
               AS decile
    FROM rated GROUP BY item_id)""",
    """
    SELECT decile::INTEGER AS decile, count(DISTINCT item_id) AS n_items, count(*) AS n_rated,
           avg(rating) AS mean_rating,
           sum(count(*)) OVER (ORDER BY decile) / sum(count(*)) OVER () AS cumulative_share
    FROM rated JOIN deciles USING (item_id) GROUP BY decile""",
)

EXPLORATION_REPORT = sql.query(
    sql.STUDY,
    "items AS (SELECT count(*) AS n FROM dev GROUP BY item_id)",
    "users AS (SELECT count(*) AS n FROM dev GROUP BY user_id)",
    """
    SELECT (SELECT count(*) FROM dev) AS n_dev,
           (SELECT count(*) FROM validation) AS n_validation,
           EXISTS (SELECT 1 FROM dev WHERE rated_at IS NULL OR title IS NULL OR genres IS NULL)
               AS dev_missing,
           EXISTS (SELECT 1 FROM validation
                   WHERE rated_at IS NULL OR title IS NULL OR genres IS NULL) AS validation_missing,
           (SELECT avg(rating) FROM dev) AS mean_rating,
           (SELECT count(*) FROM items) AS n_items,
           (SELECT count(*) FROM users) AS n_users,
           (SELECT count(*) FROM items WHERE n = 1) AS n_single_items,
           (SELECT count(*) FROM users WHERE n > 1000) AS n_heavy_users,
           (SELECT count(*) FROM users WHERE n < 15) AS n_light_users,
           (SELECT rating FROM dev GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_rating,
           (SELECT genre FROM dev_x WHERE genre IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_genre,
           (SELECT release_year FROM dev_x WHERE release_year IS NOT NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS top_year""",
)
