"""DuckDB reference query for the outcome table after both streams are fully processed."""

from reelscore.streaming.feed_sql import LIVE

STREAM_REQUEST_OUTCOMES = f"""
WITH {LIVE}
SELECT request_id, event_id, rating, rated_at - requested_at AS delay_seconds
FROM score_requests AS r
LEFT JOIN (SELECT * FROM live WHERE NOT is_late) AS e
    ON e.user_id = r.user_id AND e.item_id = r.item_id
   AND rated_at BETWEEN requested_at AND requested_at + 3600"""
