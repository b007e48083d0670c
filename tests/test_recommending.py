import numpy as np
import pytest
from reelscore.models.recommending import recommend_by_effects
from reelscore.plans.recommendation_sql import TOP_RECOMMENDATIONS
from reelscore.plans.study import fit_history_model
from reelscore.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_table,
    run_sql,
)


def test_search_expands_for_users_with_too_few_top_candidates(spark, awkward_dir):
    ratings, movies = read_tables(spark, awkward_dir, "ratings", "movies")
    result_df = recommend_by_effects(
        fit_history_model(ratings, movies), movies, ratings, 10, head_items=11
    )
    assert_same_table(result_df.toArrow(), run_sql(TOP_RECOMMENDATIONS, awkward_dir))
