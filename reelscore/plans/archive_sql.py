"""DuckDB reference queries for the delivery quality report and archive line validation."""

from reelscore.plans import study_sql as sql


def parse_bigint(field: str) -> str:
    """Return SQL that parses a field as a bigint, or yields null if it is malformed."""
    return f"CASE WHEN regexp_full_match({field}, ' *-?[0-9]{{1,18}} *') THEN {field}::BIGINT END"


def parse_double(field: str) -> str:
    """Return SQL that parses a field as a double, or yields null if it is malformed."""
    pattern = r" *-?[0-9]{1,18}(\.[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN {field}::DOUBLE END"


RATING_FIELDS = f"""rating_fields AS (
    SELECT file_name, {parse_bigint("f[1]")} AS user_id, {parse_bigint("f[2]")} AS item_id,
           {parse_double("f[3]")} AS rating, {parse_bigint("f[4]")} AS rated_at,
           CASE WHEN replace(raw_line, ' ', '') = '' THEN 'blank'
                WHEN len(f) <> 4 THEN 'field_count'
                WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR rated_at IS NULL
                    THEN 'bad_number'
                WHEN rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> floor(rating * 2)
                    THEN 'off_scale'
           END AS fault
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM rating_lines))"""

MOVIE_FIELDS = f"""movie_fields AS (
    SELECT raw_line, {parse_bigint("f[1]")} AS item_id, coalesce(f[2], '') AS title,
           coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(raw_line, '::') AS f FROM movie_lines))"""

DELIVERY_QUALITY_REPORT = sql.query(
    RATING_FIELDS,
    MOVIE_FIELDS,
    "listed AS (SELECT DISTINCT item_id, 'ok' AS ok FROM movie_fields)",
    """
    SELECT file_name, coalesce(fault, ok, 'unknown_movie') AS outcome, count(*) AS n_lines,
           count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
    FROM rating_fields LEFT JOIN listed USING (item_id) GROUP BY file_name, outcome""",
)
