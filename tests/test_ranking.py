from pyspark.sql import functions as F

from reelscore.models.effects import GENRE, RELEASE_YEAR
from reelscore.models.fitting import fit_on_cells
from reelscore.operators.ranking import (
    explode_sequence,
    top_k_by_count,
    number_rows,
    number_rows_per_group,
    top_per_group,
)
from reelscore.operators.rating_stats import RatingStats
from tests.support import (
    executed_plans,
    to_multiset,
    get_physical_plan,
    session_settings,
)


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 3 AS n")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df, n_rows = number_rows(df, F.desc("n"), "id")
    expected = sorted(range(5000), key=lambda id_: (-(id_ % 3), id_))
    assert len(numbered_df.inputFiles()) > 1
    assert n_rows == 5000
    assert dict(numbered_df.select("place", "id").collect()) == dict(
        enumerate(expected, start=1)
    )


def test_top_k_by_count_includes_all_ties(table):
    counts_df = table([(9,), (7,), (7,), (1,), (1,), (1,)], "n bigint")
    top_df, bottom_df = (
        top_k_by_count(counts_df, "n", 2, largest=largest) for largest in (True, False)
    )
    assert to_multiset(top_df) == to_multiset([(9, 1), (7, 2), (7, 2)])
    assert to_multiset(bottom_df) == to_multiset([(1, 1)] * 3)


def test_explode_sequence_is_contiguous_across_chunks(table):
    exploded_df = explode_sequence(
        table([(1,), (25_000,)], "last int"), F.col("last"), "n"
    )
    assert to_multiset(exploded_df) == to_multiset(
        [(1, 1), *((25_000, n) for n in range(1, 25_001))]
    )


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS side")
    top_df = top_per_group(df, ["side"], [F.desc("id")], 1)
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)
    assert to_multiset(top_df) == to_multiset([(98, 0, 1), (99, 1, 1)])


def test_skewed_group_is_numbered_across_partitions(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, NULL, id DIV 3) AS key", "id"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows_per_group(df, ["key"], F.desc("id"))
        partition_sizes = (
            numbered_df.groupBy(F.spark_partition_id()).agg(F.count("place")).collect()
        )
    assert max(count for _, count in partition_sizes) < 5000
    expected = {n: 3 - n % 3 if n % 3 else 10_000 - n // 3 for n in range(30_000)}
    assert dict(numbered_df.select("id", "place").collect()) == expected


def test_ranking_high_cardinality_genres_avoids_single_partition(spark):
    # Movie n has n % 2 + 1 ratings and 1,000 genres, numbered n * 1000 through n * 1000 + 999.
    genres_expr = "transform(sequence(0, 999), n -> lpad(id * 1000 + n, 6, '0'))"
    movies = spark.range(1000).selectExpr(
        "id AS item_id", f"array_join({genres_expr}, '|') AS genres"
    )
    ratings = spark.range(1000).selectExpr(
        "explode(sequence(0, id % 2)) AS user_id", "id AS item_id", "3D AS rating"
    )
    with executed_plans(spark) as plans:
        ranked_df = RatingStats.of(ratings, movies).genre_counts()
    assert "SinglePartition" not in "".join([*plans, get_physical_plan(ranked_df)])
    assert len(ranked_df.inputFiles()) > 1
    rank_expr = (
        "(2 - n_ratings) * 500000 + int(genre) DIV 2000 * 1000 + int(genre) % 1000 + 1"
    )
    assert ranked_df.filter(f"place = {rank_expr}").count() == 10**6


def test_fit_partitions_every_window_by_genre(spark):
    cells_df = spark.range(9).selectExpr(
        "string(id) AS genre",
        "1990 AS release_year",
        "1L AS n_rows",
        "array(1D) AS residual",
    )
    with executed_plans(spark) as plans:
        genre_effects, year_effects = fit_on_cells(
            cells_df, {GENRE: [1], RELEASE_YEAR: [1]}
        )
    windows = [line for line in "".join(plans).splitlines() if "Window [" in line]
    assert windows and all("genre#" in line for line in windows)
    assert genre_effects.count() == 9 and year_effects.collect() == [(1990, 9, [4.5])]
