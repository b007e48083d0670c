"""DuckDB reference queries for the exact profiling jobs."""

from reelscore.plans import study_sql as sql

PREVIEW_ROWS = sql.query(
    sql.JOINED,
    """
    SELECT row_number() OVER (ORDER BY user_id, item_id, rating NULLS FIRST,
                                       rated_at NULLS FIRST)::INTEGER AS place, *
    FROM joined QUALIFY place <= 6""",
)

TABLE_SHAPE = sql.query(
    sql.JOINED,
    """
    SELECT *, (SELECT count(*) FROM joined) AS n_rows, 6 AS n_columns
    FROM (VALUES ('user_id', 1, 'bigint'), ('item_id', 2, 'bigint'), ('rating', 3, 'double'),
                 ('rated_at', 4, 'bigint'), ('title', 5, 'string'), ('genres', 6, 'string'))
         AS described(column_name, column_no, data_type)""",
)

COLUMN_SUMMARY = sql.query(
    sql.JOINED,
    " UNION ALL BY NAME ".join(
        [
            f"""
            SELECT '{name}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
                   min(x) AS min_value, quantile_cont(x, 0.25) AS q1,
                   quantile_cont(x, 0.5) AS median_value, avg(x) AS mean_value,
                   quantile_cont(x, 0.75) AS q3, max(x) AS max_value
            FROM (SELECT CASE WHEN NOT isnan({name}) THEN {name}::DOUBLE END AS x FROM joined)"""
            for name in ("user_id", "item_id", "rating", "rated_at")
        ]
        + [f"""
            SELECT '{name}' AS column_name, count(*) AS n_rows,
                   count(*) - count({name}) AS n_missing
            FROM joined""" for name in ("title", "genres")]
    ),
)

MISSING_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) > 0 AS any_missing, count(*) AS n_incomplete
    FROM {sql.with_movies(table)}
    WHERE rating IS NULL OR isnan(rating) OR rated_at IS NULL OR title IS NULL OR genres IS NULL"""
    for table in ("ratings", "probe_ratings")
)

DISTINCT_COUNTS = f"""
SELECT count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       count(DISTINCT user_id) AS n_users, avg({sql.RATING}) AS mean_rating
FROM ratings"""

CATALOG_AUDIT = sql.query(
    "counts AS (SELECT item_id, count(*) AS n FROM ratings GROUP BY item_id)",
    """pieces AS (
    SELECT item_id, string_split(genres, '|') AS every, [p FOR p IN every IF p <> ''] AS filled
    FROM movies)""",
    f"""problems AS (
    SELECT item_id, 'unlisted' AS problem FROM counts ANTI JOIN movies USING (item_id)
    UNION ALL SELECT item_id, 'unrated' FROM movies ANTI JOIN counts USING (item_id)
    UNION ALL SELECT item_id, 'no_year' FROM movies WHERE {sql.RELEASE_YEAR} IS NULL
    UNION ALL SELECT item_id, 'no_genre' FROM pieces WHERE coalesce(len(filled), 0) = 0
    UNION ALL SELECT item_id, 'extra_piece' FROM pieces
              WHERE len(filled) > 0 AND len(list_distinct(filled)) < len(every)
    UNION ALL SELECT item_id, 'shared_title' FROM movies
              WHERE title <> '' QUALIFY count(*) OVER (PARTITION BY title) > 1)""",
    """
    SELECT item_id, problem, coalesce(n, 0) AS n_ratings
    FROM problems LEFT JOIN counts USING (item_id)""",
)
