"""DuckDB reference queries for the recommendation jobs. They score all pairs; use small inputs."""

from reelscore.plans import study_sql as sql

TOP_RECOMMENDATIONS = sql.query(
    sql.HISTORY,
    sql.effects("history", sql.FINAL_SHRINKAGE_TABLE),
    sql.expand("pieces", "(SELECT *, NULL::BIGINT AS user_id FROM movies)"),
    sql.predict("scored", "pieces", sql.FINAL_SHRINKAGE_TABLE, fall_back=True),
    "merits AS (SELECT item_id, avg(e1 + e3 + e4) AS merit FROM scored GROUP BY item_id)",
    """
    SELECT user_id,
           row_number() OVER (PARTITION BY user_id
                              ORDER BY round(merit, 9) DESC, item_id)::INTEGER AS place,
           item_id, mu + effect + merit AS prediction
    FROM (SELECT * FROM b2, merits, mean) ANTI JOIN ratings USING (user_id, item_id)
    QUALIFY place <= 10""",
)

BEST_ITEMS_PER_GENRE = sql.query(
    sql.RATED,
    sql.effects("rated", sql.shrinkage_table(1.75), ["item_id"]),
    """labels AS (
    SELECT DISTINCT item_id, title, unnest(string_split(genres, '|')) AS genre FROM movies)""",
    """
    SELECT genre, item_id, title, n_rows AS n_rated, mu + effect AS score,
           rank() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC)::INTEGER AS place
    FROM labels JOIN b1 USING (item_id), mean
    WHERE genre <> '' QUALIFY place <= 10""",
)

SIMILAR_ITEMS = sql.query(
    sql.RATED,
    """latest AS (
    SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1)""",
    """pairs AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_common,
           corr(a.rating, b.rating) AS similarity
    FROM latest AS a JOIN latest AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id
    HAVING count(*) >= 20 AND min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating))""",
    """
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id
                              ORDER BY round(similarity, 9) DESC, neighbour_id)::INTEGER AS place,
           neighbour_id, n_common, similarity
    FROM pairs QUALIFY place <= 10""",
)
