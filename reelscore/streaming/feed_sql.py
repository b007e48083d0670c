"""DuckDB SQL for the deduplicated live rating events."""

LIVE = """live AS (
    SELECT DISTINCT *, epoch_us(received_at) > (rated_at + 86400) * 1000000 AS is_late
    FROM rating_feed WHERE NOT withdrawn AND NOT isnan(rating))"""
