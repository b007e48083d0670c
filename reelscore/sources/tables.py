"""Readers for the input tables at ``<data_dir>/<name>.parquet`` (a Parquet file or folder)."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.functions.numbers import is_present
from reelscore.sources.folders import Folder

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at bigint",
    "movies": "item_id bigint, title string, genres string",
    "probe_ratings": "user_id bigint, item_id bigint, rating double, rated_at bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at bigint, "
        "withdrawn boolean, received_at timestamp"
    ),
    "score_requests": "request_id bigint, user_id bigint, item_id bigint, requested_at bigint",
    "movie_changes": (
        "change_id bigint, item_id bigint, title string, genres string, removed boolean, "
        "changed_at timestamp"
    ),
    "rating_lines": "file_name string, raw_line string",
    "movie_lines": "file_name string, raw_line string",
}

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of at most this many files.
    "maxFilesPerTrigger": 1000,
    # By default Spark silently skips files more than a week older than the newest one.
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_rated(spark: SparkSession, data_dir: str, name: str = "ratings") -> DataFrame:
    """Read a ratings table, filtering out rows with a missing rating."""
    return read_table(spark, data_dir, name).where(is_present("rating"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(**FILE_STREAM_OPTIONS)
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    # The file stream source requires a directory or a glob, so match a single file with a glob.
    return reader.parquet(
        folder.path if folder.exists() else f"{data_dir}/{{{name}.parquet}}"
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
