import numpy as np
import pytest

from reelscore.operators.sketches import (
    approximate_quartiles,
    approximate_distinct_counts,
    frequent_values,
)
from reelscore.plans import profiling
from tests.support import to_multiset, read_pandas


def assert_near_quartiles(actual, values):
    values = np.sort(values.dropna().to_numpy(float))
    assert (actual.n_values, actual.min_value, actual.max_value) == (
        len(values),
        *values[[0, -1]],
    )
    for p, estimate in zip(
        (0.25, 0.5, 0.75), (actual.q1, actual.median_value, actual.q3)
    ):
        ranks = np.flatnonzero(values == estimate) + 1
        assert np.abs(ranks - p * len(values)).min() <= 0.001 * len(values) + 1


def assert_frequency_estimates(estimates, values):
    counts, n = values.value_counts(), len(values)
    assert set(counts.index[counts > 0.002 * n]) <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= 0.001 * n
        assert abs(estimate - counts[value]) <= 0.001 * n


def test_genre_audience_counts_are_exact_at_low_cardinality(spark, awkward_dir):
    ratings = read_pandas(awkward_dir, "ratings").merge(
        read_pandas(awkward_dir, "movies"), "left"
    )
    ratings = ratings.assign(genre=ratings.genres.fillna("?").str.split("|")).explode(
        "genre"
    )
    expected = [
        (genre, len(group), group.user_id.nunique(), group.item_id.nunique())
        for genre, group in ratings.groupby("genre")
    ]
    result_df = profiling.approx_genre_audience(spark, awkward_dir).fillna("?")
    assert to_multiset(result_df) == to_multiset(expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    unique_df = spark.range(0, 200_000, 1, 1).selectExpr("id", "'a' AS kind")
    duplicated_df = spark.range(0, 500_000, 1, 7).selectExpr(
        "199999 - id % 200000 AS id", "'a' AS kind"
    )
    unique_estimate, duplicated_estimate = (
        approximate_distinct_counts(df, "kind").first().id
        for df in (unique_df, duplicated_df)
    )
    assert unique_estimate == duplicated_estimate == pytest.approx(200_000, rel=0.03)


def test_rating_column_quartiles_are_within_error_bounds(spark, awkward_dir):
    ratings = read_pandas(awkward_dir, "ratings")
    actual = profiling.approx_column_quartiles(spark, awkward_dir).collect()
    assert [row.column_name for row in actual] == list(ratings)
    for row in actual:
        assert_near_quartiles(row, ratings[row.column_name])


def test_movie_and_user_frequencies_are_within_error_bounds(spark, awkward_dir):
    ratings = read_pandas(awkward_dir, "ratings")
    actual = profiling.approx_frequent_items(spark, awkward_dir).collect()
    assert {row.n_total for row in actual} == {len(ratings)}
    for factor in ("item", "user"):
        estimates = {
            row.entity_id: row.approx_ratings for row in actual if row.factor == factor
        }
        assert_frequency_estimates(estimates, ratings[f"{factor}_id"])


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 4 = 0, -floor(sqrt(id % 40000)), id) AS x"
    )
    values = df.toArrow().to_pandas().x
    frequent_df = frequent_values(df, {"x": "x"}, 0.002).select("value", "estimate")
    assert_frequency_estimates(dict(frequent_df.collect()), values)
    assert_near_quartiles(approximate_quartiles(df).first(), values)
