"""Skew-aware joins and aggregations.

A single movie or shared account can have a third of all ratings. Hot keys are detected by sampling.
The sample only affects partitioning: results are complete and identical whichever keys it detects.
"""

import logging
import math
import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.operators.routing import ROUTABLE_TYPES, Routing, bucket_count, row_hash
from reelscore.sources.buckets import MAX_BUCKETS

logger = logging.getLogger(__name__)

SAMPLE_FRACTION = 0.01
# Minimum occurrences in the sample for a key's count to be reliable.
MIN_SAMPLE_COUNT = 20
# Tables up to this multiple of the broadcast threshold cannot overload a task, regardless of skew.
SKEW_BROADCAST_MULTIPLIER = 4
# Salts are hash-partitioned, so many distinct values are needed to balance the partitions.
MIN_SALT_BUCKETS = 256
TINY_TABLE_BYTES = 2**20
# Prefiltering a lookup table pays off when it is this many times larger than the other side.
PREFILTER_SIZE_RATIO = 16
BLOOM_FILTER_BITS = 2**27
# Target maximum on-disk input per bucket, since Spark cannot split a bucket across tasks.
BUCKET_TASK_BYTES = 512 * 2**20
# Maximum on-disk bytes per task on the build side of a hash join, as the hash table cannot spill.
HASHED_TASK_BYTES = 8 * 2**20


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a compute-heavy step on small input.

    Without an explicit count, Spark would coalesce the input into a few partitions.
    """
    return rows.repartition(shuffle_partitions(rows), *keys)


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if its files are too small for Spark to split.

    A few megabytes can hold a million ratings, which is too much hashing for one or two tasks.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(scan_df)
    task_bytes = _get_sql_conf(scan_df).filesOpenCostInBytes()
    if (
        TINY_TABLE_BYTES < size < task_bytes * n_cores / 2
        and len(scan_df.inputFiles()) < n_cores / 2
    ):
        return scan_df.repartition(n_cores)
    return scan_df


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a stored table."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the source tables of ``rows``, or None if it is unknown.

    Unlike :func:`estimated_bytes`, this is not inflated by joins.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    return None if _get_sql_conf(rows).defaultSizeInBytes() in sizes else sum(sizes)


def estimate_task_count(rows: DataFrame, task_bytes: int | None = None) -> int:
    """Estimate the task count for ``task_bytes`` of on-disk input each, with at least one per core.

    ``task_bytes`` defaults to the session's ``spark.sql.files.maxPartitionBytes``.
    """
    size = scanned_bytes(rows)
    task_bytes = task_bytes or _get_sql_conf(rows).filesMaxPartitionBytes()
    n_tasks = shuffle_partitions(rows) if size is None else math.ceil(size / task_bytes)
    return max(n_tasks, rows.sparkSession.sparkContext.defaultParallelism)


def estimate_bucket_count(rows: DataFrame) -> int:
    """Estimate a bucket count by input size, from the shuffle partition count to ``MAX_BUCKETS``."""
    n_buckets = math.ceil((scanned_bytes(rows) or 0) / BUCKET_TASK_BYTES)
    return min(max(n_buckets, shuffle_partitions(rows)), MAX_BUCKETS)


def broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast join threshold in bytes, or -1 if it is disabled."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame, min_threshold: int = -1) -> bool:
    """Return whether ``df`` fits within the broadcast threshold, or ``min_threshold`` if larger."""
    return estimated_bytes(df) <= max(broadcast_threshold(df), min_threshold)


def prefilter_lookup_table(
    lookup_df: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large lookup table to the join keys in ``rows``, provided ``rows`` is small.

    A small batch then costs a scan of the table instead of a shuffle. The filter drops null keys.
    """
    exceeds_size_ratio = estimated_bytes(
        lookup_df
    ) > PREFILTER_SIZE_RATIO * estimated_bytes(rows)
    if exceeds_size_ratio and fits_broadcast(rows) and not fits_broadcast(lookup_df):
        return lookup_df.join(F.broadcast(rows.select(*on)), list(on), "left_semi")
    return lookup_df


def apply_bloom_filter(
    large_df: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter ``large_df`` with a Bloom filter built from the keys in ``rows``, including nulls.

    The smaller table's keys are hashed into a fixed-size bitmap, which is broadcast. There are no
    false negatives; with far more keys than bits, the filter saturates and passes every row.
    """
    bitmap, word_matches, is_bit_set = _build_key_bitmap(rows, on)
    return large_df.join(bitmap, word_matches & is_bit_set, "left_semi")


def flag_bloom_matches(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Flag the rows that would pass :func:`apply_bloom_filter` with the keys in ``keys_df``."""
    bitmap, word_matches, is_bit_set = _build_key_bitmap(keys_df, on)
    flag = F.coalesce(is_bit_set, F.lit(False)).alias(output_col)
    return rows.join(bitmap, word_matches, "left").select(*rows.columns, flag)


def _build_key_bitmap(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return the key bitmap as 64-bit words, a join condition on the word index, and a bit test."""
    position = F.pmod(F.xxhash64(*on), F.lit(BLOOM_FILTER_BITS))
    word_index = F.shiftright(position, 6)
    bit_index = (position % 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = rows.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return (
        F.broadcast(bitmap),
        word_index == F.col("_word"),
        F.getbit("_bits", bit_index) == 1,
    )


class HotKeys:
    """Lazily detects and caches the keys of a table that would overload a shuffle task."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._hashes: dict[tuple[str, ...], list[int]] = {}

    def test(self, keys: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of ``keys``, or None if there are none."""
        keys = tuple(keys)
        if keys not in self._hashes:
            self._hashes[keys] = self._find(keys)
        return (
            F.xxhash64(*keys).isin(self._hashes[keys]) if self._hashes[keys] else None
        )

    def can_overload_join(self) -> bool:
        """Return whether the table is large enough for a skewed join to cost more than sampling."""
        return estimated_bytes(
            self._rows
        ) > SKEW_BROADCAST_MULTIPLIER * broadcast_threshold(self._rows)

    def found_for(self, *key_sets: Sequence[str]) -> "HotKeys":
        """Eagerly detect hot keys for ``key_sets`` so the table can be released; return ``self``."""
        for keys in key_sets:
            self.test(keys)
        return self

    def for_keys(self, keys: Sequence[str], derived_df: DataFrame) -> "HotKeys":
        """Return this detector if its table has all ``keys``, else a new one for ``derived_df``."""
        return self if set(keys) <= set(self._rows.columns) else HotKeys(derived_df)

    def _find(self, keys: tuple[str, ...]) -> list[int]:
        sample = self._rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
        counts = sample.groupBy(F.xxhash64(*keys).alias("key")).count()
        # A hot key exceeds a quarter of the mean bucket size, which bounds the number of hot keys.
        mean_bucket_size = F.sum("count") / estimate_bucket_count(self._rows)
        threshold = counts.agg(
            F.greatest(mean_bucket_size / 4, F.lit(MIN_SAMPLE_COUNT))
        ).scalar()
        hot_hashes = [
            row.key for row in counts.filter(F.col("count") > threshold).collect()
        ]
        logger.info("%d hot values of %s", len(hot_hashes), ", ".join(keys))
        return hot_hashes


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot_keys: HotKeys | None = None,
    tiny: bool = False,
    unsorted: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, preserving column order.

    A lookup table within the broadcast threshold is broadcast. A larger one is shuffled: hot keys
    are salted across all partitions, and only their lookup rows are replicated. In a left join, a
    lookup table already bucketed by the join key keeps its layout and only ``rows`` is shuffled.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Join keys must have the same
    types on both sides. Pass ``hot_keys`` to sample a cheaper upstream DataFrame instead of
    ``rows``. With ``tiny``, a table of up to 1 MiB, such as genres, is broadcast regardless of the
    threshold.

    With ``unsorted``, a shuffle hash join is used if each lookup partition is small enough to hash.
    This avoids a sort, but sorted rows compress better if the result is written to disk.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_table_{key}" for key in join_keys}
    equal = F.equal_null if match_nulls else operator.eq
    conditions = [equal(F.col(key), F.col(key_aliases[key])) for key in join_keys]

    if fits_broadcast(lookup_df, TINY_TABLE_BYTES if tiny else -1):
        lookup_df = F.broadcast(lookup_df)
    elif (
        how == "left"
        and len(join_keys) == 1
        and not match_nulls
        and bucket_count(lookup_df, *join_keys)
    ):
        return _bucketed_lookup_join(rows, [lookup_df], *join_keys, hot_keys)
    else:
        use_shuffle_hash = unsorted and _fits_hash_tables(lookup_df)
        if (is_hot := _hot_key_condition(rows, join_keys, hot_keys)) is not None:
            rows, lookup_df = _salt_hot_keys(rows, lookup_df, is_hot)
            conditions.append(F.col("_salt") == F.col("_table_salt"))
        if use_shuffle_hash:
            lookup_df = lookup_df.hint("shuffle_hash")

    joined_df = rows.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how)
    return joined_df.drop(*key_aliases.values(), "_salt", "_table_salt")


def lookup_join_many(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    key: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply a left :func:`lookup_join` with each table, shuffling ``rows`` at most once."""
    large_tables = [table for table in tables if not fits_broadcast(table)]
    if len(large_tables) > 1 and dict(rows.dtypes)[key] in ROUTABLE_TYPES:
        rows = _bucketed_lookup_join(rows, large_tables, key, hot_keys)
        tables = [table for table in tables if table not in large_tables]
    for table in tables:
        rows = lookup_join(rows, table, key, hot_keys=hot_keys)
    return rows


def aggregate_after_shuffle(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    hot_keys: HotKeys,
) -> DataFrame:
    """Apply an aggregation whose buffer is much wider than its input rows.

    For keys with few rows per task, partial aggregates would be larger than the input, so those
    rows are shuffled first. Hot keys still use map-side partial aggregation.
    ``agg_fn`` must group by at least ``keys``.
    """
    is_hot = hot_keys.for_keys(keys, rows).test(keys)
    if is_hot is None:
        return agg_fn(rows.repartition(*keys))
    non_hot_df = agg_fn(rows.filter(~is_hot).repartition(*keys))
    return non_hot_df.unionByName(agg_fn(rows.filter(is_hot)))


def _fits_hash_tables(df: DataFrame) -> bool:
    return estimated_bytes(df) <= HASHED_TASK_BYTES * shuffle_partitions(df)


def _hot_key_condition(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None
) -> Column | None:
    hot_keys = (hot_keys or HotKeys(rows)).for_keys(keys, rows)
    return hot_keys.test(keys) if hot_keys.can_overload_join() else None


def _bucketed_lookup_join(
    rows: DataFrame, tables: Sequence[DataFrame], key: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Co-partition and left-join the inputs, using at least the tables' highest bucket count."""
    bucket_counts = [bucket_count(table, key) or 0 for table in tables]
    n_buckets = max(bucket_counts)
    size = scanned_bytes(rows)
    if size is None or size >= n_buckets * BUCKET_TASK_BYTES:
        n_buckets = max(n_buckets, estimate_bucket_count(rows))

    routing = Routing(key, n_buckets, _hot_key_condition(rows, [key], hot_keys))
    joined_df = routing.with_route(rows)
    for table, count in sorted(
        zip(tables, bucket_counts), key=operator.itemgetter(1), reverse=True
    ):
        # Repartition explicitly, or Spark would shuffle the rows to match the lower bucket count.
        bucketed_lookup = (
            table.repartition(n_buckets, key) if 0 < count < n_buckets else table
        )
        joined_df = routing.join(joined_df, bucketed_lookup)
    return joined_df.select(
        *rows.columns, *(c for table in tables for c in table.columns if c != key)
    )


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    n_salts = max(shuffle_partitions(rows), MIN_SALT_BUCKETS)
    salt = F.pmod(row_hash(rows), F.lit(n_salts))
    max_salt = F.when(is_hot, n_salts - 1).otherwise(0)
    return (
        rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0)),
        lookup_df.withColumn("_table_salt", F.explode(F.sequence(F.lit(0), max_salt))),
    )


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
