"""Single-pass approximations using mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.numbers import nan_to_null
from reelscore.functions.sql_text import array_sql
from reelscore.operators.profile import QUARTILES, sketch_merge_key, numeric_columns


def approximate_distinct_counts(
    df: DataFrame, group_col: str, log2_entries: int = 14
) -> DataFrame:
    """Return ``n_rows`` and the approximate distinct count of every other column per group.

    Counts up to ``2 ** log2_entries`` are exact; above that, the relative standard error is
    ``2 ** (-log2_entries / 2)``. The Theta sketch retains the smallest hashes, so estimates depend
    only on the set of values, not on row order or duplicates.
    """
    columns = [column for column in df.columns if column != group_col]
    partial_sketches = df.groupBy(group_col, sketch_merge_key()).agg(
        F.count("*").alias("n_rows"),
        *(F.theta_sketch_agg(column, log2_entries).alias(column) for column in columns),
    )
    return partial_sketches.groupBy(group_col).agg(
        F.sum("n_rows").alias("n_rows"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(c, log2_entries)).alias(c)
            for c in columns
        ),
    )


def approximate_quartiles(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return each numeric column's exact range and its quartiles to within ``rank_error`` in rank.

    Each partial sketch is reduced to evenly spaced quantiles, each representing an equal fraction
    of its values. The quartiles come from the weighted distribution of all these quantiles. The
    error budget is split equally between the sketch and the quantile spacing.
    """
    n_quantiles = math.ceil(2 / rank_error)
    probabilities_sql = array_sql(
        f"{i / n_quantiles!r}D" for i in range(1, n_quantiles + 1)
    )

    def summarize_column(name: str) -> Column:
        value = nan_to_null(name).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.percentile_approx(value, F.expr(probabilities_sql), n_quantiles).alias(
                "marks"
            ),
        )

    # Add an all-null row so that every numeric column is reported even if the input is empty.
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    window = Window.partitionBy("column_name")
    cumulative_fraction = F.try_divide(
        F.sum("n").over(window.orderBy("mark")), F.sum("n").over(window)
    )
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= p, F.col("mark"))) for p in QUARTILES
    )
    return (
        df.unionByName(null_row, allowMissingColumns=True)
        .groupBy(sketch_merge_key())
        .agg(F.array(*map(summarize_column, numeric_columns(df))).alias("figures"))
        .select(F.inline("figures"))
        .selectExpr(
            "column_name",
            "n",
            "low",
            "high",
            "posexplode_outer(marks) AS (number, mark)",
        )
        .withColumn("share", cumulative_fraction)
        .groupBy("column_name")
        .agg(
            F.expr("sum(IF(number = 0, n, 0))"),
            F.min("low"),
            q1,
            median,
            q3,
            F.max("high"),
        )
        .toDF(
            "column_name",
            "n_values",
            "min_value",
            "q1",
            "median_value",
            "q3",
            "max_value",
        )
        .orderBy(F.array_position(F.lit(df.columns), F.col("column_name")))
    )


def frequent_values(
    df: DataFrame, columns: Mapping[str, str], support: float
) -> DataFrame:
    """Find the values that occur in more than a ``support`` fraction of rows (heavy hitters).

    ``columns`` maps labels to columns of the same type. The result has ``label``, ``value``,
    ``estimate`` and the exact row count ``n_total``. There are no false negatives, values below
    ``support / 2`` are never reported, and estimates are off by at most ``support * n_total / 4``.
    """
    k = math.ceil(2 / support)
    # The sketch's error is at most 3.5 divided by the number of values it tracks.
    max_tracked = math.ceil(3.5 * 4 / support)
    partial_sketches = df.groupBy(sketch_merge_key()).agg(
        F.count("*").alias("_n"),
        *(
            F.expr(f"approx_top_k_accumulate(`{c}`, {max_tracked}) AS `{c}`")
            for c in columns.values()
        ),
    )
    estimates = [
        F.struct(
            F.lit(label).alias("label"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(`{column}`, {max_tracked}), {k})"
            ).alias("top"),
        )
        for label, column in columns.items()
    ]
    return (
        partial_sketches.groupBy(F.lit(0).alias("_all"))
        .agg(F.sum("_n").alias("n_total"), F.array(*estimates).alias("estimates"))
        .select("n_total", F.inline("estimates"))
        .select("label", F.inline("top").alias("value", "estimate"), "n_total")
        .filter(F.col("estimate") > 0.75 * support * F.col("n_total"))
    )
