"""Versioned snapshots of job outputs.

Every run of a job adds a numbered snapshot to its output folder::

    holdout/000002/dev/part-*.parquet
    holdout/000002/validation/part-*.parquet
    holdout/000002/_manifest.json

The manifest is written last to commit the snapshot, and readers use the latest committed one. A
rerun therefore replaces all of a job's tables atomically, an interrupted run leaves the previous
snapshot readable, and nothing is ever deleted. Each folder supports only one writer at a time.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelscore.session import run_concurrently
from reelscore.sources.buckets import Bucketing
from reelscore.sources.folders import Folder
from reelscore.sources.scratch import new_shared_folder

logger = logging.getLogger(__name__)

MANIFEST = "_manifest.json"


class Partitioned(NamedTuple):
    """An output table partitioned by an integer column."""

    rows: DataFrame
    column: str


class Bucketed(NamedTuple):
    """An output table bucketed so that downstream joins on the bucket key do not shuffle it."""

    rows: DataFrame
    bucketing: Bucketing


Part = DataFrame | Partitioned | Bucketed | MLWritable


@dataclass(frozen=True)
class Snapshot:
    """A committed set of tables and the metadata (``notes``) published with them."""

    folder: Folder
    schemas: Mapping[str, Any]
    notes: Mapping[str, Any]
    bucketings: Mapping[str, Any] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.schemas[name])
        if name in self.bucketings:
            return Bucketing(**self.bucketings[name]).read(self.folder / name, schema)
        return self.folder.spark.read.schema(schema).parquet(self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of a table or saved MLlib model."""
        return f"{self.folder.path}/{name}"


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return a job's output folder, defaulting to a new subfolder of the shared folder."""
    return (
        Folder(spark, output_dir) if output_dir else new_shared_folder(spark, "output")
    )


def publish(folder: Folder, parts: Mapping[str, Part], **notes: Any) -> Snapshot:
    """Write tables and MLlib models as the next snapshot. ``notes`` must be JSON-serializable."""
    target = folder / f"{max(_list_versions(folder), default=0) + 1:06d}"

    def write_part(name: str) -> StructType | None:
        part, path = parts[name], f"{target.path}/{name}"
        if isinstance(part, Partitioned):
            # Rebalance to write one file per small partition and split large ones across tasks.
            part.rows.hint("rebalance", part.column).write.parquet(
                path, partitionBy=part.column
            )
            return part.rows.schema
        if isinstance(part, Bucketed):
            part.bucketing.write(part.bucketing.arrange(part.rows), target / name)
            return part.rows.schema
        if isinstance(part, DataFrame):
            part.write.parquet(path)
            return part.schema
        part.save(path)
        return None

    results = run_concurrently(
        folder.spark, {name: partial(write_part, name) for name in parts}
    )
    schemas = {name: schema.jsonValue() for name, schema in results.items() if schema}
    bucketings = {
        n: p.bucketing._asdict() for n, p in parts.items() if isinstance(p, Bucketed)
    }
    manifest = json.dumps(
        {"schemas": schemas, "notes": notes, "bucketings": bucketings}, indent=2
    )
    target.write_text(MANIFEST, manifest)
    logger.info("published %s in %s", ", ".join(parts), target.path)
    return Snapshot(target, **json.loads(manifest))


def iter_snapshots(folder: Folder) -> Iterator[Snapshot]:
    """Yield the folder's committed snapshots, newest first."""
    for version in sorted(_list_versions(folder), reverse=True):
        snapshot_folder = folder / f"{version:06d}"
        if manifest := snapshot_folder.read_text(MANIFEST):
            yield Snapshot(snapshot_folder, **json.loads(manifest))


def find_latest(folder: Folder) -> Snapshot | None:
    """Return the latest committed snapshot, or None if there is none."""
    return next(iter_snapshots(folder), None)


def get_latest(folder: Folder) -> Snapshot:
    """Return the latest committed snapshot, or raise FileNotFoundError if there is none."""
    snapshot = find_latest(folder)
    if snapshot is None:
        raise FileNotFoundError(f"nothing has been published in {folder.path}")
    return snapshot


def _list_versions(folder: Folder) -> list[int]:
    return [int(name) for name in folder.names() if name.isdecimal()]
