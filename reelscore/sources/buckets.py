"""Parquet tables bucketed by the hash of a key, with the bucket spec exposed to Spark's planner.

Joins and aggregations on the bucket key read these tables without a shuffle.

Spark only gets bucketing metadata from its catalog, so each table is temporarily registered as a
uniquely named external table while it is written or opened. Dropping the catalog entry leaves the
data files intact, and any later session can read them again.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscore.sources.folders import Folder

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class Bucketing(NamedTuple):
    """A bucket spec: the column to hash and the number of buckets."""

    key: str
    n_buckets: int

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return rows.repartition(self.n_buckets, self.key)

    def write(self, rows: DataFrame, folder: Folder, **options: object) -> None:
        """Write to a new folder. Each task writes one sorted file per bucket it has rows for."""
        writer = rows.write.bucketBy(self.n_buckets, self.key).sortBy(self.key)
        with _temporary_catalog_table(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=folder.full_path(), **options
            )

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        """Read a bucketed table written by :meth:`write`."""
        with _temporary_catalog_table(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`) "
                f"INTO {self.n_buckets} BUCKETS LOCATION :path",
                {"path": folder.full_path()},
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelscore_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
