"""Spark session setup and concurrent action execution. Jobs also work with any other session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_ACTIONS = 6

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has a few hundred stages; caching their generated code avoids recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Values set on the cluster, on the command line or by the caller override these defaults.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Ratings compress to about five bytes per row, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, defaulting to the master set by ``spark-submit``."""
    builder = SparkSession.builder.appName("reelscore")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently, in the caller's job group and scratch scope."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
