"""Helpers for writing input tables and for comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelscore.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path: Path, name: str, rows) -> None:
    """Write rows of the named input table as one Parquet file."""
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema((column, ARROW_TYPES[dtype]) for column, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_tables(data_dir: Path, **tables) -> str:
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_lines(path: Path, lines, ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.register(name, pq.read_table(path))
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    double_cols = [field.name for field in actual.schema if field.type == pa.float64()]
    exact_cols = [name for name in actual.column_names if name not in double_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = (
        table.sort_by(sort_keys).to_pydict() for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name] == expected[name], name
    for name in double_cols:
        assert [x is None for x in actual[name]] == [
            x is None for x in expected[name]
        ], name
        arrays = (np.array(table[name], float) for table in (actual, expected))
        np.testing.assert_allclose(*arrays, rtol=1e-12, atol=1e-10, err_msg=name)


def to_multiset(rows) -> Counter:
    """Count occurrences of each row in an iterable or DataFrame, treating NaNs as equal."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(
            "NaN" if isinstance(value, float) and math.isnan(value) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df) -> str:
    # Plan string truncation depends on the calling thread's active session.
    spark = df.sparkSession
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that records the physical plan of each DataFrame written or collected in the block."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(get_physical_plan(df)) or action(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class, "write", property(with_plan_capture(df_class.write.fget))
        )
        for action in ("collect", "toArrow"):
            patch.setattr(
                df_class, action, with_plan_capture(getattr(df_class, action))
            )
        yield plans


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)


def compute_item_user_residuals(
    train: pd.DataFrame, test: pd.DataFrame, lam: float
) -> pd.Series:
    """Fit item and user effects in pandas and return the residuals of the rated test rows."""
    train, test = (df.dropna(subset="rating") for df in (train, test))
    train_resid = train.rating - train.rating.mean()
    test_resid = test.rating - train.rating.mean()
    for key in ("item_id", "user_id"):
        effect = train_resid.groupby(train[key]).sum() / (
            train.groupby(key).size() + lam
        )
        train_resid = train_resid - train[key].map(effect)
        test_resid = test_resid - test[key].map(effect).fillna(0)
    return test_resid


def root_mean_square(errors: pd.Series) -> float:
    return math.sqrt((errors**2).mean())


def delete_last_commit(output_dir: str) -> None:
    """Delete each stream's last checkpoint commit to simulate a stop between batch write and commit."""
    commit_dirs = list(Path(output_dir).glob("*/progress/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdecimal()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def explode_genres_with_year(df: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
    """Explode to one row per ``genre`` and add ``year`` in pandas, filling nulls in both with "none"."""
    joined = df.merge(movies[["item_id", "title", "genres"]], "left")
    year = joined.title.str.extract(r"\(([0-9]{4})\)")[0]
    enriched = joined.assign(genre=joined.genres.str.split("|"), year=year)
    return enriched.explode("genre", ignore_index=True).fillna(
        {"genre": "none", "year": "none"}
    )


def compute_regularized_means(
    values: pd.Series, group_keys: pd.Series, lam: float
) -> pd.Series:
    return values.groupby(group_keys).sum() / (values.groupby(group_keys).size() + lam)
