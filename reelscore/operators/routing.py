"""Skew-aware bucketing: shuffle once by a key, then reuse the layout for joins and aggregations.

Salting spreads a hot key by extending the join key, which forces a shuffle of any table bucketed by
the original key. This module partitions by a *routing key* instead. It equals the original key,
except for hot keys, where a row hash distributes the rows across all buckets. Hot-key rows are then
joined to a broadcast of the few lookup rows they need.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reelscore.sources.buckets import Bucketing
from reelscore.sources.scratch import ZSTD_PARQUET_OPTIONS, materialize

ROUTABLE_TYPES = ("int", "bigint", "string")


def bucket_count(df: DataFrame, key: str) -> int | None:
    """Return the bucket count if the plan is hash-partitioned by a routable ``key``, else None."""
    if dict(df.dtypes)[key] not in ROUTABLE_TYPES:
        return None
    partitioning = df._jdf.queryExecution().sparkPlan().outputPartitioning().toString()
    match = re.fullmatch(
        rf"hashpartitioning\({re.escape(key)}#\d+L?, (\d+)\)", partitioning
    )
    return int(match[1]) if match else None


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distributes rows evenly and is stable across task retries.

    The partition ID is included so that even duplicate rows are spread out.
    """
    numeric_cols = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
    ]
    return F.hash(F.spark_partition_id(), *numeric_cols)


@dataclass(frozen=True)
class Routing:
    """A skew-aware bucketing scheme for a key. ``is_hot`` is None if there are no hot keys."""

    key: str
    n_buckets: int
    is_hot: Column | None

    @property
    def route(self) -> str:
        """The name of the routing key column."""
        return self.key if self.is_hot is None else f"_route_{self.key}"

    @property
    def buckets(self) -> Bucketing:
        """The bucketing spec for the routing key."""
        return Bucketing(self.route, self.n_buckets)

    def with_route(self, df: DataFrame) -> DataFrame:
        """Add the routing key column if there are hot keys."""
        if self.is_hot is None:
            return df
        synthetic_key = row_hash(df).cast(df.schema[self.key].dataType)
        return df.withColumn(
            self.route, F.when(self.is_hot, synthetic_key).otherwise(F.col(self.key))
        )

    def store(self, df: DataFrame, *, presort: bool = False) -> DataFrame:
        """Materialize ``df`` bucketed by the routing key, so that it needs no further shuffle.

        The writer's sort hashes two keys per comparison. ``presort`` sorts on the routing key
        first, which is faster when a task has enough memory for two copies of its bucket.
        """
        if self.is_hot is None:
            return self._stored(df, presort)
        # A non-hot key equals its routing key, so write null and restore it on read to save space.
        compact_df = self.with_route(df).withColumn(
            self.key, F.when(self.is_hot, F.col(self.key))
        )
        return self._stored(compact_df, presort).withColumn(
            self.key, F.coalesce(self.key, self.route)
        )

    def aggregate(
        self,
        bucketed_df: DataFrame,
        keys: Sequence[str],
        agg_fn: Callable[[GroupedData], DataFrame],
    ) -> DataFrame:
        """Group by ``keys``, apply ``agg_fn`` and materialize the result bucketed by ``self.key``.

        ``keys`` must include ``self.key``. Only the partial aggregates of hot keys are shuffled.
        """
        buckets = Bucketing(self.key, self.n_buckets)
        if self.is_hot is None:
            return materialize(
                buckets.arrange(agg_fn(bucketed_df.groupBy(*keys))), bucketing=buckets
            )
        non_hot_df = bucketed_df.filter(~self.is_hot).withColumn(
            self.key, F.col(self.route)
        )
        aggregates = (
            agg_fn(df.groupBy(*keys))
            for df in (non_hot_df, bucketed_df.filter(self.is_hot))
        )
        return materialize(
            DataFrame.union(*map(buckets.arrange, aggregates)), bucketing=buckets
        )

    def join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left-join ``df``, which must have the routing key, to a table bucketed by ``self.key``."""
        value_cols = [name for name in lookup_df.columns if name != self.key]
        join_condition = F.col(self.route) == F.col("_table_key")
        bucketed_lookup = lookup_df.withColumnRenamed(self.key, "_table_key")
        if self.is_hot is None:
            return df.join(bucketed_lookup, join_condition, "left").drop("_table_key")

        hot_lookup = lookup_df.filter(self.is_hot).toDF(
            *(f"_hot_{name}" for name in lookup_df.columns)
        )
        return (
            df.join(bucketed_lookup, join_condition & ~self.is_hot, "left")
            .join(
                F.broadcast(hot_lookup),
                F.col(self.key) == F.col(f"_hot_{self.key}"),
                "left",
            )
            .select(
                *df.columns, *(F.coalesce(c, f"_hot_{c}").alias(c) for c in value_cols)
            )
        )

    def _stored(self, df: DataFrame, presort: bool) -> DataFrame:
        df = self.buckets.arrange(df)
        if presort:
            # Spark eliminates a sort that is followed by another sort; observe() prevents that.
            df = df.sortWithinPartitions(self.route).observe("presorted", F.count("*"))
        return materialize(
            df, bucketing=self.buckets, parquet_options=ZSTD_PARQUET_OPTIONS
        )
