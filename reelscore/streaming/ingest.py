"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.sources.snapshots import output_folder
from reelscore.sources.text import stream_lines, validate_ratings
from reelscore.streaming.sinks import AppendedRows, catch_up


def stream_ingest_lines(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the valid lines of new text files under ``ratings/`` to a typed table, exactly once.

    Invalid lines go to a quarantine table with their rejection reason. Files must be fully written
    before they are moved into the folder.
    """
    output = output_folder(spark, output_dir)
    validated = validate_ratings(stream_lines(spark, f"{archive_dir}/ratings"))
    ratings_sink = AppendedRows(validated.accepted, output / "ingested_ratings")
    quarantine_sink = AppendedRows(validated.rejected, output / "quarantined_lines")
    catch_up(ratings_sink.writer, quarantine_sink.writer)
    return ratings_sink.read()
