"""Assign records to shards by weighted rendezvous hashing, using only Spark SQL expressions.

Each shard is scored from a hash of its id and the record's key, and the highest score wins
(Schindelhauer and Schomaker, 2005). A shard's scores are independent of the other shards, so adding
a shard or raising its weight only moves records into it, and removing one moves only its records.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.columns import apply_to_columns
from reelscore.operators.ranking import number_rows
from reelscore.sources.folders import Folder

# A hash of this many bits, plus 0.5, is still exactly representable as a double.
HASH_BITS = 52


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the zero-based shard id for a key. Expected shard size is proportional to weight.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening the column type does not change assignments. Null is treated as a regular key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("weights must be finite, not negative, and not all zero")
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - HASH_BITS)
        uniform = (bits + 0.5) / 2**HASH_BITS
        return F.struct(
            F.try_divide(F.ln(uniform), weight).alias("lot"), shard.alias("shard")
        )

    weights_array = F.expr(
        f"array({', '.join(f'{float(weight)!r}D' for weight in weights)})"
    )
    return F.array_max(F.transform(weights_array, score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    Slots are ordered by a hash of the key, giving each shard a deterministic pseudorandom order.
    They are assigned by a distributed sort, so no shard has to pass through a single task.

    Rows with the same key, including null, get the same shard and adjacent slots in unspecified
    order. Other columns pass through unchanged regardless of content, except that an existing
    ``shard`` or ``slot`` is replaced. Empty input returns an empty result.
    """

    def add_shard_and_slot(df: DataFrame) -> DataFrame:
        # Sorting on the input partition id lets even a single key's rows be split across tasks.
        sharded = df.withColumn("_from", F.spark_partition_id())
        sharded = sharded.withColumn("shard", shard_for_key(key, weights))
        sort_keys = "shard", F.xxhash64(F.col(key).cast("string")), key, "_from"
        numbered = number_rows(sharded, *sort_keys).rows
        shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("_first"))
        with_offsets = numbered.join(F.broadcast(shard_offsets), "shard")
        return with_offsets.select(
            *df.columns, "shard", F.expr("place - _first AS slot")
        )

    return apply_to_columns(records, [key], add_shard_and_slot)


def write_shards(sharded: DataFrame, folder: Folder) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet dataset partitioned by shard."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder.path)
