"""DuckDB reference queries for the preparation jobs."""

from reelscore.plans import study_sql as sql

ENRICH_RATINGS = "SELECT * FROM ratings LEFT JOIN movies USING (item_id)"

TITLE_YEARS = f"""
SELECT item_id, {sql.SHORT_TITLE} AS short_title, {sql.RELEASE_YEAR} AS release_year FROM movies"""

PREPARE_MODEL_ROWS = sql.query(
    sql.JOINED, sql.expand("rows", "joined"), "SELECT * FROM rows"
)

CENTER_ON_MEAN = sql.query(
    sql.RATED,
    """
    SELECT *, CASE WHEN NOT isnan(rating) THEN rating - (SELECT avg(rating) FROM rated) END
              AS centered
    FROM ratings""",
)

SEMI_JOIN_KNOWN = """
SELECT * FROM probe_ratings
WHERE user_id IN (SELECT user_id FROM ratings) AND item_id IN (SELECT item_id FROM ratings)"""

ANTI_JOIN_ROWS = """
SELECT * FROM probe_ratings AS p
WHERE NOT EXISTS (
    SELECT 1 FROM ratings AS r
    WHERE r.user_id = p.user_id AND r.item_id = p.item_id
      AND r.rating IS NOT DISTINCT FROM p.rating AND r.rated_at IS NOT DISTINCT FROM p.rated_at)"""

UNION_ROWS = "SELECT * FROM ratings UNION ALL BY NAME SELECT * FROM probe_ratings"

HOLDOUT_SPLIT = sql.query(
    sql.STUDY,
    "SELECT *, 'dev' AS side FROM dev UNION ALL SELECT *, 'validation' FROM validation",
)

TUNING_SPLIT = sql.query(
    sql.STUDY,
    "SELECT *, 'train' AS side FROM train UNION ALL SELECT *, 'test' FROM test",
)
