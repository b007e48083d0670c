import numpy as np
import pytest
from reelscore.models.segments import find_segments
from reelscore.sources.tables import read_table
from tests.support import (
    compute_item_user_residuals,
    read_pandas,
    root_mean_square,
)


def compute_probe_rmse(predictions_df):
    predictions = predictions_df.toArrow().to_pandas()
    return root_mean_square(predictions.rating - predictions.prediction)


def compute_additive_model_rmse(data_dir):
    ratings, probe = (
        read_pandas(data_dir, name) for name in ("ratings", "probe_ratings")
    )
    return root_mean_square(compute_item_user_residuals(ratings, probe, 4.25))


def build_genre_preference_matrix(data_dir):
    ratings = read_pandas(data_dir, "ratings").dropna(subset="rating")
    ratings = ratings[ratings.groupby("user_id").rating.transform("size") >= 15]
    ratings = ratings.merge(read_pandas(data_dir, "movies"), "left")
    has_genre = ratings.genres.fillna("").str.get_dummies("|")
    centred = ratings.rating - ratings.groupby("user_id").rating.transform("mean")
    totals = has_genre.mul(centred, axis=0).groupby(ratings.user_id).sum()
    return totals / (has_genre.groupby(ratings.user_id).sum() + 4.25)


@pytest.mark.parametrize("n_different", [1, 3, 5])
def test_rare_vectors_form_separate_segments(table, n_different):
    rows = [(n, "Saga", 0.1) for n in range(400)]
    rows += [(n, "Farce", n * 1e-9 if n < n_different else 0.0) for n in range(400)]
    vectors_df = table(rows, "user_id bigint, genre string, liking double")
    assignments_df, centroids_df = find_segments(vectors_df, 5, 1)
    assert {row.segment for row in assignments_df.collect()} == set(range(n_different))
    assert centroids_df.count() == 2 * n_different
