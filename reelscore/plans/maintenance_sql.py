"""DuckDB reference queries for the merge jobs."""

MERGE_RATING_FEED = """
WITH candidates AS (
    SELECT *, NULL AS event_id, false AS withdrawn FROM ratings WHERE NOT isnan(rating)
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM rating_feed WHERE withdrawn OR NOT isnan(rating))
SELECT user_id, item_id, rating, rated_at, event_id IS NOT NULL AS from_feed
FROM candidates
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
    PARTITION BY user_id, item_id
    ORDER BY rated_at DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC)"""

MERGE_MOVIE_CHANGES = """
SELECT item_id, title, genres, change_id FROM movie_changes
QUALIFY NOT removed
    AND row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
UNION ALL
SELECT *, NULL FROM movies ANTI JOIN movie_changes USING (item_id)"""
