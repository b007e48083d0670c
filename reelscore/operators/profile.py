"""Data profiling: table shape, column statistics, missing values and row previews."""

import operator
from collections import ChainMap
from collections.abc import Sequence
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from reelscore.functions.numbers import is_present, nan_to_null
from reelscore.operators.quantiles import (
    SKETCH_SIZE,
    Range,
    bracketed_quantiles,
    exact_quantiles,
    sketch_brackets,
)
from reelscore.operators.ranking import number_small_table
from reelscore.session import run_concurrently
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import literal_table

QUARTILES = (0.25, 0.5, 0.75)
# Per-task sketches are merged into this many intermediate sketches before the final merge.
MERGE_FAN_IN = 64
SUMMARY_SCHEMA = (
    "column_name string, n_rows bigint, n_missing bigint, min_value double, q1 double, "
    "median_value double, mean_value double, q3 double, max_value double"
)


def numeric_columns(rows: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]


def is_incomplete(rows: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate for rows with a null or NaN in any of ``columns`` (default: all)."""
    numeric_cols = numeric_columns(rows)
    missing_checks = (
        ~is_present(c) if c in numeric_cols else F.isnull(c)
        for c in columns or rows.columns
    )
    return reduce(operator.or_, missing_checks)


def shape(rows: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Return each column's position and type, along with the table's row and column counts.

    Pass ``schema`` to describe a wider table with the same number of rows, without building it.
    """
    fields = (schema or rows.schema).fields
    column_info = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
        )
        for position, field in enumerate(fields, start=1)
    ]
    return rows.agg(F.count("*").alias("n_rows")).select(
        F.inline(F.array(*column_info)), "n_rows", F.lit(len(fields)).alias("n_columns")
    )


def summarize(rows: DataFrame, value_counts: DataFrame | None = None) -> DataFrame:
    """Return each column's missing count and, if numeric, its range, mean and exact quartiles.

    Numeric columns are scanned twice, and the others once. ``value_counts`` can supply extra
    pre-aggregated columns, weighted by ``count``; they override columns of the same name.
    """
    weighted_cols = value_counts.drop("count").columns if value_counts else []
    jobs = {"rows": partial(_compute_column_summaries, rows.drop(*weighted_cols))}
    if value_counts:
        jobs["counted"] = lambda: _compute_column_summaries(
            materialize(value_counts), "count"
        )
    column_stats = ChainMap(*run_concurrently(rows.sparkSession, jobs).values())
    summary = [
        (name, *column_stats[name])
        for name in dict.fromkeys(rows.columns + weighted_cols)
    ]
    return literal_table(rows.sparkSession, summary, SUMMARY_SCHEMA)


def preview(rows: DataFrame, n: int = 6) -> DataFrame:
    """Return the first ``n`` rows in ascending order of all columns, numbered by ``place``."""
    first_rows = rows.orderBy(rows.columns).limit(n)
    return number_small_table(first_rows, *rows.columns).select("place", *rows.columns)


def combine_scalar_results(*results: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), results)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def sketch_merge_key() -> Column:
    """Return a grouping key for merging sketches in two stages instead of in a single task."""
    return (F.spark_partition_id() % MERGE_FAN_IN).alias("_merge_step")


def _compute_column_summaries(
    rows: DataFrame, weight: str | None = None
) -> dict[str, tuple]:
    """Compute each column's statistics, in ``SUMMARY_SCHEMA`` order."""
    n_rows, column_stats = _first_pass_stats(rows, weight)
    numeric_stats = {
        name: column_stats[name] for name in numeric_columns(rows) if name != weight
    }
    numeric_stats = {
        name: stats for name, stats in numeric_stats.items() if stats.n_values
    }
    if weight:
        # Sketches don't support weights, but pre-aggregated data is small enough to rescan.
        ranges = {
            name: Range(stats.low, stats.high) for name, stats in numeric_stats.items()
        }
        exact = exact_quantiles(rows, ranges, QUARTILES, weight)
        quartiles = {
            name: [q.value for q in quantiles] for name, quantiles in exact.items()
        }
    else:
        brackets = {
            name: list(starmap(Range, stats.brackets))
            for name, stats in numeric_stats.items()
        }
        quartiles = bracketed_quantiles(rows, brackets, QUARTILES)

    def summarize_distribution(name: str) -> list[float | None]:
        if name not in quartiles:
            return [None] * 6
        stats, (q1, median, q3) = column_stats[name], quartiles[name]
        return [stats.low, q1, median, stats.total / stats.n_values, q3, stats.high]

    return {
        name: (n_rows, n_rows - stats.n_values, *summarize_distribution(name))
        for name, stats in column_stats.items()
    }


def _first_pass_stats(
    rows: DataFrame, weight: str | None
) -> tuple[int, dict[str, Row]]:
    """Compute the row count, per-column ``n_values`` and numeric statistics in a single pass."""
    row_weight = F.col(weight) if weight else F.lit(1)
    columns = [name for name in rows.columns if name != weight]
    numeric_cols = numeric_columns(rows)

    def build_partial_agg(name: str) -> Column:
        value = (
            nan_to_null(name).cast("double") if name in numeric_cols else F.col(name)
        )
        agg_exprs = [F.sum(F.when(value.isNotNull(), row_weight)).alias("n_values")]
        if name in numeric_cols:
            agg_exprs += [
                F.min(value).alias("low"),
                F.max(value).alias("high"),
                F.sum(value * row_weight).alias("total"),
                F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
            ]
        return F.struct(*agg_exprs).alias(name)

    def build_final_agg(name: str) -> Column:
        partial_stats = F.col(name)
        n_values = F.zeroifnull(F.sum(partial_stats["n_values"]))
        agg_exprs = [n_values.alias("n_values")]
        if name in numeric_cols:
            sketch = F.kll_merge_agg_double(partial_stats["sketch"], SKETCH_SIZE)
            agg_exprs += [
                F.min(partial_stats["low"]).alias("low"),
                F.max(partial_stats["high"]).alias("high"),
                F.sum(partial_stats["total"]).alias("total"),
                F.when(n_values > 0, sketch_brackets(sketch, QUARTILES)).alias(
                    "brackets"
                ),
            ]
        return F.struct(*agg_exprs)

    n_rows, *column_stats = (
        rows.groupBy(sketch_merge_key())
        .agg(F.sum(row_weight).alias("_n_rows"), *map(build_partial_agg, columns))
        .agg(F.zeroifnull(F.sum("_n_rows")), *map(build_final_agg, columns))
        .first()
    )
    return n_rows, dict(zip(columns, column_stats))
