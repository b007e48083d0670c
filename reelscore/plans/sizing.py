"""Scale the partition count with the input size to bound memory use per task.

A rating takes about seven bytes on disk and over ten times that in a sort or a hash table. With a
fixed number of shuffle partitions, memory use per task would grow with the input until every sort
and aggregation spilled. For large inputs, the task count is therefore derived from the input size
in bytes. Settings that already produce smaller tasks are left unchanged.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelscore.sources.folders import Folder
from reelscore.sources.scratch import is_scan, materialize

# Target on-disk bytes per task, equivalent to two to three million ratings.
TASK_BYTES = 16 * 2**20
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def sized_to_input(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Scale a job's partition count to the size of its ratings, or of the splits in ``splits_dir``.

    Spark plans lazily, so results for large inputs are materialized while the settings still apply.
    """

    @wraps(job)
    def wrapper(
        spark: SparkSession, data_dir: str, *args: Any, **kwargs: Any
    ) -> DataFrame:
        source = Folder(
            spark, kwargs.get("splits_dir") or f"{data_dir}/ratings.parquet"
        )
        n_tasks = math.ceil(source.size() / TASK_BYTES)
        if n_tasks <= spark.sparkContext.defaultParallelism:
            return job(spark, data_dir, *args, **kwargs)
        with _bounded_tasks(spark, n_tasks):
            result = job(spark, data_dir, *args, **kwargs)
            return result if is_scan(result) else materialize(result)

    return wrapper


@contextmanager
def _bounded_tasks(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(parse_bytes(spark.conf.get(key)), TASK_BYTES) for key in TASK_SIZES
    }
    overrides[SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), n_tasks
    )
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
