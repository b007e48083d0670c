import math

import numpy as np
import pytest

from reelscore.plans.assessment import rmse_bootstrap, temporal_backtest
from tests.support import (
    compute_item_user_residuals,
    read_pandas,
    root_mean_square,
    write_tables,
)


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_bootstrap_agrees_with_the_delta_method(spark, data_dir):
    ratings, probe = (
        read_pandas(data_dir, name) for name in ("ratings", "probe_ratings")
    )
    errors = compute_item_user_residuals(ratings, probe, 4.25)
    rmse = root_mean_square(errors)
    influence = (errors**2 - rmse**2).groupby(probe.user_id).sum()
    std_error = math.sqrt((influence**2).sum()) / (2 * len(errors) * rmse)

    actual, rerun = (rmse_bootstrap(spark, data_dir).first() for _ in range(2))
    assert (actual.n_rows, actual.rmse) == (len(errors), pytest.approx(rmse))
    assert actual.std_error == pytest.approx(std_error, rel=0.25)
    assert actual == pytest.approx(rerun, rel=1e-12)


def test_backtest_handles_over_1000_yearly_periods(spark, tmp_path):
    seconds_per_year = 31_556_952
    rng = np.random.default_rng(3)
    samples = rng.integers((150, 30, 10), size=(2400, 3)).tolist()
    rows = [
        (
            user,
            item,
            (rating_index + 1) / 2,
            n // 2 * seconds_per_year + seconds_per_year // 2,
        )
        for n, (user, item, rating_index) in enumerate(samples)
    ]
    data_dir = write_tables(tmp_path, ratings=rows)
    actual = sorted(temporal_backtest(spark, data_dir).collect())
    assert [row.test_year for row in actual] == list(range(1971, 3170))

    ratings = read_pandas(data_dir, "ratings")
    for row in actual[::37]:
        n_train = 2 * (row.test_year - 1970)
        train = ratings[:n_train]
        test = ratings[n_train : n_train + 2]
        n_cold_start = (
            ~test.user_id.isin(train.user_id) | ~test.item_id.isin(train.item_id)
        ).sum()
        errors = (
            compute_item_user_residuals(train, test, 4.25),
            test.rating - train.rating.mean(),
        )
        assert row[1:] == pytest.approx(
            (n_train, 2, n_cold_start, *map(root_mean_square, errors))
        )
