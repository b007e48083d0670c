"""DuckDB SQL fragments for the splits and the additive model.

These implement the definitions directly, with whole-table windows and one fit per shrinkage, and
share no optimisations with the Spark jobs they verify. The helpers build common table expressions
(CTEs) and other fragments for :func:`query`.
"""

from collections.abc import Sequence

FACTOR_KEYS = ("item_id", "user_id", "genre", "release_year")
GRID = "(SELECT range / 4 AS lam FROM range(41))"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '\(([0-9]{4})\)', 1) AS INTEGER)"
SHORT_TITLE = r"regexp_replace(title, ' \([0-9]{4}\)', '')"
RATING = "(CASE WHEN NOT isnan(rating) THEN rating END)"
RATING_DATE = "make_timestamp(nullif(rated_at, 0) * 1000000)::DATE"
RMSE = "sqrt(avg(pow(rating - prediction, 2)))"
ERRORS = f"""count(*) AS n_rows, count(prediction) AS n_scored, {RMSE} AS rmse,
    CASE WHEN count(prediction) = count(*) THEN {RMSE} END AS strict_rmse"""

RATED = "rated AS (SELECT * FROM ratings WHERE NOT isnan(rating))"
PROBE = "probe AS (SELECT * FROM probe_ratings WHERE NOT isnan(rating))"
JOINED = "joined AS (SELECT * FROM ratings LEFT JOIN movies USING (item_id))"


def query(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    return "WITH " + ",\n".join(parts[:-1]) + "\n" + parts[-1]


def shrinkage_table(*values: float) -> str:
    """Build a subquery with one row per shrinkage value."""
    return f"(SELECT unnest({list(values)})::DOUBLE AS lam)"


def with_movies(source: str) -> str:
    """Build a subquery that left-joins a rating table to the catalogue."""
    return f"(SELECT * FROM {source} LEFT JOIN movies USING (item_id))"


def expand(name: str, source: str) -> str:
    """Build a CTE that explodes joined ratings by genre."""
    return f"""{name} AS (
    SELECT * EXCLUDE (title, genres), {SHORT_TITLE} AS title,
           unnest(coalesce(string_split(genres, '|'), [NULL])) AS genre,
           {RELEASE_YEAR} AS release_year
    FROM {source})"""


def split(
    name: str, source: str, salt: str, holdout_divisor: int, *extra_hash_cols: str
) -> str:
    """Build CTEs that flag rows as ``held``, and ``seen`` if user and item are in training data."""
    hash_fields = ", ".join(
        [
            "user_id",
            "item_id",
            "trunc(rating * 2)::BIGINT",
            "rated_at",
            *extra_hash_cols,
        ]
    )
    return f"""{name}_strata AS (
    SELECT rows.*, len([b FOR b IN breaks IF b > list_min(breaks) AND b < rating]) AS stratum
    FROM {source} AS rows,
         (SELECT list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS breaks
          FROM {source})),
{name}_flags AS MATERIALIZED (
    SELECT * EXCLUDE (stratum),
           row_number() OVER (PARTITION BY stratum
                              ORDER BY md5(concat_ws(':', '{salt}', 1, {hash_fields})))
               <= ceil(count(*) OVER (PARTITION BY stratum) / {holdout_divisor}) AS held
    FROM {name}_strata),
{name} AS (
    SELECT *, user_id IN (SELECT user_id FROM {name}_flags WHERE NOT held)
              AND item_id IN (SELECT item_id FROM {name}_flags WHERE NOT held) AS seen
    FROM {name}_flags)"""


def split_subset(name: str, source: str, condition: str) -> str:
    """Build a CTE that selects the subset of a split matching ``condition``."""
    return f"{name} AS (SELECT * EXCLUDE (held, seen) FROM {source} WHERE {condition})"


def effects(train: str, shrinkages: str, factors: Sequence[str] = FACTOR_KEYS) -> str:
    """Build the ``mean`` CTE and the effect CTEs ``b1``, ``b2``, ... for every shrinkage."""
    ctes = [
        f"mean AS (SELECT avg(rating) AS mu FROM {train})",
        f"r0 AS NOT MATERIALIZED (SELECT *, rating - mu AS rest FROM {train}, mean, {shrinkages})",
    ]
    for depth, keys in enumerate(factors, start=1):
        ctes.append(
            f"""b{depth} AS MATERIALIZED (
    SELECT lam, {keys}, count(*) AS n_rows, sum(rest) / (count(*) + lam) AS effect
    FROM r{depth - 1} GROUP BY lam, {keys}),
r{depth} AS NOT MATERIALIZED (
    SELECT t.* REPLACE (rest - effect AS rest) FROM r{depth - 1} AS t {_join_effects(depth, keys)})"""
        )
    return ",\n".join(ctes)


def predict(
    name: str,
    test: str,
    shrinkages: str,
    factors: Sequence[str] = FACTOR_KEYS,
    *,
    fall_back: bool = False,
) -> str:
    """Build a CTE with each depth's prediction (``p0``, ...), effect and training row count."""
    columns, joins = ["t.*", "mu AS p0"], []
    for depth, keys in enumerate(factors, start=1):
        effect = f"coalesce(b{depth}.effect, 0)" if fall_back else f"b{depth}.effect"
        columns.append(f"b{depth}.n_rows AS n{depth}, {effect} AS e{depth}")
        columns.append(f"p{depth - 1} + e{depth} AS p{depth}")
        joins.append(_join_effects(depth, keys))
    return f"""{name} AS (
    SELECT {", ".join(columns)}, p{len(factors)} AS prediction
    FROM (SELECT * FROM {test}, mean, {shrinkages}) AS t {" ".join(joins)})"""


def errors_by_depth(name: str, predictions: str, shrinkages: str) -> str:
    """Build a CTE of :func:`predict` errors for every depth and shrinkage, even for empty input."""
    return f"""{name} AS (
    SELECT depth, lam, coalesce(n_rows, 0) AS n_rows, coalesce(n_scored, 0) AS n_scored,
           rmse, strict_rmse
    FROM (SELECT range::INTEGER AS depth, lam FROM range(5), {shrinkages})
    LEFT JOIN (
        SELECT depth, lam, {ERRORS}
        FROM (SELECT lam, rating, unnest([0, 1, 2, 3, 4]) AS depth,
                     unnest([p0, p1, p2, p3, p4]) AS prediction FROM {predictions})
        GROUP BY depth, lam) USING (depth, lam))"""


def is_best(tie_breaker: str, partition_clause: str = "") -> str:
    """Build the column expression that flags the row with the lowest RMSE."""
    order_by = f"ORDER BY round(rmse, 9) NULLS LAST, {tie_breaker}"
    return f"rmse IS NOT NULL AND row_number() OVER ({partition_clause} {order_by}) = 1 AS is_best"


def _join_effects(depth: int, keys: str) -> str:
    conditions = (
        f"t.{key} IS NOT DISTINCT FROM b{depth}.{key}"
        for key in ["lam", *keys.split(", ")]
    )
    return f"LEFT JOIN b{depth} ON {' AND '.join(conditions)}"


# HOLDOUT splits the `joined` table into dev and validation; TUNING splits dev into train and test.
HOLDOUT = ",\n".join(
    [
        split(
            "holdout", "(SELECT * FROM joined WHERE NOT isnan(rating))", "holdout", 10
        ),
        split_subset("dev", "holdout", "NOT (held AND seen)"),
        split_subset("validation", "holdout", "held AND seen"),
        expand("dev_x", "dev"),
        expand("validation_x", "validation"),
    ]
)
TUNING = ",\n".join(
    [
        split("tuning", "dev_x", "tune", 5, "genre"),
        split_subset("train", "tuning", "NOT held"),
        split_subset("test", "tuning", "held AND seen"),
    ]
)
STUDY = ",\n".join([JOINED, HOLDOUT, TUNING])
HISTORY = ",\n".join([RATED, expand("history", with_movies("rated"))])
FINAL_SHRINKAGE_TABLE = shrinkage_table(3.75)
