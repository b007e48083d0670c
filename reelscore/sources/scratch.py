"""Intermediate tables stored in the cluster's shared checkpoint folder.

Materializing an intermediate result as Parquet truncates its lineage, protects it from executor
loss, and gives Spark accurate size statistics for planning the next join.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelscore.sources.buckets import Bucketing
from reelscore.sources.folders import Folder

# A small limit makes Parquet stop dictionary-encoding ids and sums early, which speeds up writes.
DICTIONARY_BYTES = 2**16
# For tables with one row per rating: Zstandard compresses their ids far better than the default.
ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``), required outside local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="reelscore-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a uniquely named subfolder of the shared folder."""
    folder = Folder(
        spark, f"{shared_folder(spark)}/reelscore-{purpose}-{uuid.uuid4().hex}"
    )
    folder.file_system.mkdirs(folder.hadoop_path)
    return folder


def new_temporary_folder(spark: SparkSession, purpose: str) -> Folder:
    """Like :func:`new_shared_folder`, but the folder is removed when the application ends."""
    folder = new_shared_folder(spark, purpose)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Drop tables materialized inside the block on exit, rather than at application shutdown."""
    folder = new_shared_folder(spark, "scratch")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each action inside the block completes.

    Otherwise they remain until driver garbage collection and accumulate in multi-step jobs.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and drop the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute())


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job in a scratch scope. Its result must read only inputs and published tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = new_temporary_folder(spark, "scratch").path
    return _application_folders[app_id]


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    bucketing: Bucketing | None = None,
    parquet_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of it, optionally in another session.

    With ``bucketing`` the table keeps its partitioning, so operations on that key avoid a shuffle.
    """
    spark = spark or rows.sparkSession
    path = f"{_scoped_folder.get() or _application_folder(spark)}/{uuid.uuid4().hex}"
    options = {
        "parquet.dictionary.page.size": DICTIONARY_BYTES,
        **(parquet_options or {}),
    }
    if bucketing:
        bucketing.write(rows, Folder(spark, path), **options)
        table = bucketing.read(Folder(spark, path), rows.schema)
    else:
        rows.write.options(**options).parquet(path)
        table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def materialize_with_totals(
    rows: DataFrame,
    parquet_options: Mapping[str, object] | None = None,
    bucketing: Bucketing | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    materialized = materialize(
        observed, bucketing=bucketing, parquet_options=parquet_options
    )
    return materialized, observation.get


def is_scan(rows: DataFrame) -> bool:
    """Return whether the physical plan of ``rows`` has no shuffle or broadcast exchange."""
    return "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        folder = Folder(table.sparkSession, _table_paths.pop(table))
        folder.file_system.delete(folder.hadoop_path, True)
