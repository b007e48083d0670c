import math
import re
from collections import Counter

import numpy as np
import pytest

from reelscore.operators import quantiles
from reelscore.operators.profile import summarize
from reelscore.operators.quantiles import Range, bracketed_quantiles, exact_quantiles
from reelscore.plans.profiling import column_summary
from tests.support import executed_plans, write_tables

PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.75, 1)
RNG = np.random.default_rng(3)
COLUMNS = {
    "even": RNG.random(500),
    "far_apart": np.where(RNG.random(500) < 0.9, RNG.random(500) * 1e-6, 5e15),
    "tied": RNG.integers(1, 4, 500) / 2,
    "constant": np.full(500, -2.5),
}


@pytest.mark.parametrize(
    "guess", [Range(0, 1), Range(-9, -8), Range(-math.inf, math.inf)]
)
def test_quantiles_are_exact_for_any_initial_range(table, monkeypatch, guess):
    monkeypatch.setattr(quantiles, "BINS", 8)
    df = table(zip(*COLUMNS.values()), ", ".join(f"{name} double" for name in COLUMNS))
    actual = exact_quantiles(df, dict.fromkeys(COLUMNS, guess), PROBABILITIES)
    for name, values in COLUMNS.items():
        expected = np.quantile(values, PROBABILITIES)
        np.testing.assert_allclose(
            [q.value for q in actual[name]], expected, rtol=1e-12
        )
        assert [q.n_through for q in actual[name]] == [
            sum(values <= q) for q in expected
        ]


def test_quantiles_skip_missing_values_and_all_null_columns(table):
    rows = [(x, None) for x in (1.0, 2.0, 3.0, 4.0, None, math.nan)]
    initial_ranges = dict.fromkeys("xy", Range(0, 1))
    actual = exact_quantiles(
        table(rows, "x double, y bigint"), initial_ranges, (0.25, 0.5)
    )
    assert actual == {"x": [(1.75, 1), (2.5, 2)]}


@pytest.mark.parametrize("shift", [0, 0.2, -9])
def test_inaccurate_brackets_add_scans_without_changing_results(spark, table, shift):
    df = table(zip(*COLUMNS.values()), ", ".join(f"{name} double" for name in COLUMNS))
    brackets = {
        name: [
            Range(*np.quantile(values, [p - 0.02, p + 0.02]) + shift)
            for p in (0.1, 0.5)
        ]
        for name, values in COLUMNS.items()
    }
    with executed_plans(spark) as plans:
        actual = bracketed_quantiles(df, brackets, (0.1, 0.5))
    assert ("".join(plans).count("LocalTableScan") == 1) == (shift == 0)
    for name, values in COLUMNS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, (0.1, 0.5)), rtol=1e-12
        )


def test_summary_scans_each_numeric_column_at_most_twice(spark, tmp_path):
    n_rows = 200_001
    columns = {
        "user_id": (RNG.pareto(0.3, n_rows) % 2**62).astype(int),
        "item_id": RNG.zipf(1.3, n_rows) % 10**6,
        "rating": RNG.integers(1, 11, n_rows) / 2,
        "rated_at": np.sort(RNG.integers(10**9, 2 * 10**9, n_rows)),
    }
    rows = zip(*(values.tolist() for values in columns.values()))
    data_dir = write_tables(tmp_path, ratings=rows, movies=[(1, "Listed (2001)", None)])
    with executed_plans(spark) as plans:
        actual = {
            row.column_name: row[1:]
            for row in column_summary(spark, data_dir).collect()
        }

    scans = re.findall(
        r"FileScan parquet \[([^]]*)\](?!.*reelscore-scratch)", "".join(plans)
    )
    scan_counts = Counter(re.findall(r"(\w+)#", " ".join(scans)))
    assert scan_counts == {**dict.fromkeys(columns, 2), "title": 1, "genres": 1}
    for name, values in columns.items():
        min_value, q1, median, q3, max_value = np.quantile(
            values, [0, 0.25, 0.5, 0.75, 1]
        )
        expected = n_rows, 0, min_value, q1, median, values.mean(), q3, max_value
        assert actual[name] == pytest.approx(expected, rel=1e-12)
    assert actual["title"] == (n_rows, sum(columns["item_id"] != 1), *[None] * 6)


def test_summary_handles_missing_and_infinite_values(table):
    rows = [(x, None, "") for x in (-math.inf, 1.0, 2.0, 3.0, 4.0, None, math.nan)]
    assert summarize(table(rows, "x double, y int, z string")).collect() == [
        ("x", 7, 2, -math.inf, 1.0, 2.0, -math.inf, 3.0, 4.0),
        ("y", 7, 7, *[None] * 6),
        ("z", 7, 0, *[None] * 6),
    ]
