import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.operators.splits import rating_digest, split_sample, stratified_sample
from reelscore.sources.tables import SCHEMAS
from tests import awkward
from tests.support import to_multiset, get_physical_plan

RATINGS = awkward.tables()["ratings"]


def compute_reference_sample(rows, fraction, purpose, seed):
    def hash_row(row):
        user, item, rating, *rest = row
        fields = (purpose, seed, user, item, int(rating * 2), *rest)
        return hashlib.md5(
            ":".join(str(f) for f in fields if f is not None).encode()
        ).hexdigest()

    rows = [row for row in rows if row[2] is not None and not math.isnan(row[2])]
    upper_bounds = np.unique(
        np.quantile([row[2] for row in rows], [0, 0.25, 0.5, 0.75, 1])
    )[1:]
    flagged_rows = []
    for stratum in range(1, 5):
        stratum_rows = sorted(
            (row for row in rows if 1 + sum(upper_bounds < row[2]) == stratum),
            key=hash_row,
        )
        sample_size = math.ceil(fraction * len(stratum_rows))
        flagged_rows += [
            (*row, stratum, rank < sample_size) for rank, row in enumerate(stratum_rows)
        ]
    return flagged_rows


@pytest.mark.parametrize(
    "stars",
    [
        [3.0] * 100,
        [1.0],
        [1.0, 5.0],
        [0.5] * 60 + [2.0, 4.5] * 20,
        [-1.0, 3.0, 3.3, 7.0] * 9,
    ],
    ids=len,
)
def test_sample_sizes_are_exact_for_degenerate_strata(table, stars):
    rows = [(n, n, rating, None) for n, rating in enumerate(stars)]
    # 0.07 * 100 is slightly above 7 in floating point; the sample size must not round up to 8.
    sample_df = stratified_sample(
        table(rows, SCHEMAS["ratings"]), 0.07, rating_digest("x", 3)
    )
    assert to_multiset(sample_df) == to_multiset(
        compute_reference_sample(rows, Fraction(7, 100), "x", 3)
    )


def test_sample_depends_on_seed_but_not_row_order(table):
    def draw_sample(rows, seed):
        ratings = table(rows, SCHEMAS["ratings"])
        return to_multiset(
            stratified_sample(ratings, Fraction(1, 3), rating_digest("x", seed))
        )

    assert (
        draw_sample(RATINGS, 1)
        == draw_sample(RATINGS[::-1], 1)
        != draw_sample(RATINGS, 2)
    )


def test_sample_size_is_exact_when_cutoff_splits_large_duplicate_group(spark):
    duplicates_df = spark.range(60_001).selectExpr(
        "1L AS user_id",
        "1L AS item_id",
        "4D AS rating",
        "IF(id < 50, id, 0) AS rated_at",
    )
    sample_df = stratified_sample(duplicates_df, Fraction(1, 2), rating_digest("x", 1))
    assert dict(sample_df.groupBy("held").count().collect()) == {
        True: 30_001,
        False: 30_000,
    }
    assert to_multiset(sample_df.select(duplicates_df.columns)) == to_multiset(
        duplicates_df
    )
    assert (
        sample_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 50_000
    )


def test_flagging_holdout_rows_requires_no_shuffle(table):
    ratings = table([(n, n, n % 5 + 1.0, n) for n in range(200)], SCHEMAS["ratings"])
    assert "Exchange" not in get_physical_plan(
        stratified_sample(ratings, 0.1, rating_digest("x", 1))
    )


def count_stored_draws(spark, sample_df):
    return (
        spark.read.parquet(*sample_df.inputFiles()).filter("_draw IS NOT NULL").count()
    )


def test_sampling_hash_is_stored_only_for_rows_near_cutoff(spark, table):
    stored_fractions = []
    for n_rows in (10_000, 160_000):
        rows = [(n, n % 97, n % 10 / 2 + 0.5, n) for n in range(n_rows)]
        ratings, fraction = table(rows, SCHEMAS["ratings"]), Fraction(1, 10)
        sample_df = stratified_sample(
            ratings, fraction, rating_digest("x", 1), expected_rows=n_rows
        )
        expected = (
            row for row in compute_reference_sample(rows, fraction, "x", 1) if row[-1]
        )
        assert to_multiset(sample_df.filter("held")) == to_multiset(expected)
        stored_fractions.append(count_stored_draws(spark, sample_df) / n_rows)
    assert (
        stored_fractions[1] < 0.025 and stored_fractions[1] < stored_fractions[0] / 3.5
    )


@pytest.mark.parametrize(
    "share", [Fraction(1, 100), Fraction(1, 5), Fraction(99, 100), 1]
)
def test_sample_is_exact_when_cutoff_is_outside_wait_list(table, share, caplog):
    ratings = table(RATINGS, SCHEMAS["ratings"])
    with caplog.at_level("INFO", "reelscore"):
        sample_df = stratified_sample(
            ratings, share, rating_digest("x", 1), expected_rows=10**15
        )
    assert "outside the wait-list" in caplog.text
    assert to_multiset(sample_df) == to_multiset(
        compute_reference_sample(RATINGS, share, "x", 1)
    )


@pytest.mark.parametrize("return_unseen", [True, False])
@pytest.mark.parametrize("broadcast", [True, False])
def test_cold_start_holdout_rows_are_moved_to_train_or_dropped(
    request, table, return_unseen, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    train = [(1, 10), (2, 20)]
    seen = [(1, 20)] * 2
    unseen = [(3, 10), (3, 10), (1, 30), (10, 1)]
    flagged_rows = [(*row, False) for row in train] + [
        (*row, True) for row in seen + unseen
    ]
    sample_df = table(flagged_rows, "user_id bigint, item_id bigint, held boolean")
    split = split_sample(sample_df, return_unseen=return_unseen)
    assert to_multiset(split.kept) == to_multiset(train + unseen * return_unseen)
    assert to_multiset(split.held) == to_multiset(seen)


def test_reading_splits_does_not_shuffle_input_rows(spark, no_broadcast):
    sample_df = spark.range(3000).selectExpr(
        "nullif(id DIV 2, 0) AS user_id",
        "id % 7 AS item_id",
        "id < 10 OR id % 4 = 1 AS held",
    )
    split = split_sample(sample_df, return_unseen=True)
    plan_lines = [
        line for split_df in split for line in get_physical_plan(split_df).splitlines()
    ]
    assert all(
        "_word" in line or "_grouping" in line
        for line in plan_lines
        if "Exchange h" in line
    )
    assert (split.kept.count(), split.held.count()) == (2253, 747)
