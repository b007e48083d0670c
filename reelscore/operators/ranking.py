"""Distributed row numbering and ranking for tables too large for an unpartitioned window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.operators.skew import HotKeys, lookup_join, repartition_for_compute
from reelscore.sources.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
POSITION_BITS = 33
MAX_SEQUENCE_LENGTH = 10_000


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers in ``place``, and its total row count."""

    rows: DataFrame
    n_rows: int


def number_rows(df: DataFrame, *order_by: Column | str) -> NumberedRows:
    """Add a global 1-based row number in the given sort order as bigint column ``place``.

    The sort is distributed: each row number is the row's position in its partition plus the row
    count of all earlier partitions. The sorted rows are materialized so that task retries cannot
    change the partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", POSITION_BITS).cast("int")
    position = F.col("_id").bitwiseAND(2**POSITION_BITS - 1)

    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    *offsets, n_rows = accumulate(ordered_sizes, initial=0)
    offset = F.expr(f"array({', '.join(f'{start}L' for start in offsets)})")[
        partition_id
    ]
    return NumberedRows(
        sorted_df.withColumn("place", offset + position + 1).drop("_id"), n_rows
    )


def number_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number per group, in the given sort order, as bigint column ``place``.

    Groups too large for one task use the distributed sort in :func:`number_rows`.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("bigint")
    )
    is_hot = HotKeys(df).test(group_cols)
    if is_hot is None:
        return df.withColumn("place", row_number)

    # Break ties on the input partition ID so that even duplicate rows can be split across tasks.
    hot_df = df.filter(is_hot).withColumn("_origin", F.spark_partition_id())
    hot_df = number_rows(hot_df, *group_cols, *order_by, "_origin").rows
    offsets = materialize(
        hot_df.groupBy(*group_cols).agg((F.min("place") - 1).alias("_n_before"))
    )
    hot_df = lookup_join(hot_df, offsets, group_cols, match_nulls=True, tiny=True)
    hot_df = hot_df.select(
        *df.columns, (F.col("place") - F.col("_n_before")).alias("place")
    )
    return df.filter(~is_hot).withColumn("place", row_number).union(hot_df)


def number_small_table(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add an int row number, ``place``, to a DataFrame already limited to fit in one partition."""
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def explode_sequence(df: DataFrame, stop: Column, output_col: str) -> DataFrame:
    """Repeat each row with a bigint index from 1 to ``stop`` inclusive; ``stop`` must be at least 1.

    Long sequences are split into chunks that are distributed across tasks.
    """
    chunk_starts = F.sequence(F.lit(1), stop.cast("bigint"), F.lit(MAX_SEQUENCE_LENGTH))
    chunk_values = F.sequence(
        "_start", F.least(F.col("_start") + (MAX_SEQUENCE_LENGTH - 1), stop)
    )
    chunks = repartition_for_compute(
        df.withColumn("_start", F.explode(chunk_starts)), *df.columns, "_start"
    )
    return chunks.select(*df.columns, F.explode(chunk_values).alias(output_col))


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    *,
    ties=False,
) -> DataFrame:
    """Return the rows ranked in the top ``k`` of each group, with their rank in ``place``.

    Spark applies the limit within each task before the shuffle, so skewed groups stay cheap.
    """
    rank = (F.rank() if ties else F.row_number()).over(
        Window.partitionBy(*group_cols).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def top_k_by_count(
    df: DataFrame, count_col: str, k: int, *, largest: bool
) -> DataFrame:
    """Return the rows ranked in the top ``k`` by ``count_col``; ties share a rank in ``place``.

    Only the first ``k`` distinct counts are ranked, so even millions of tied rows stay distributed.
    """
    order_by = F.desc(count_col) if largest else F.asc(count_col)
    n_preceding = F.sum("_n_tied").over(Window.orderBy(order_by)) - F.col("_n_tied")
    ranks = (
        df.groupBy(count_col)
        .agg(F.count("*").alias("_n_tied"))
        .orderBy(order_by)
        .limit(k)
        .withColumn("_n_before", n_preceding)
        .filter(F.col("_n_before") < k)
        .select(count_col, (F.col("_n_before") + 1).cast("int").alias("place"))
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, "place")
