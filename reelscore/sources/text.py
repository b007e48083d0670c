"""Readers for the ``::``-delimited text archive.

The parsers take lines as ``(file_name, raw_line)`` rows, from :func:`read_lines`,
:func:`stream_lines` or a table.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.lines import (
    SEPARATOR,
    parse_decimal_field,
    parse_integer_field,
    is_blank,
    rating_line_error,
)
from reelscore.operators.skew import lookup_join
from reelscore.sources.scratch import materialize
from reelscore.sources.tables import FILE_STREAM_OPTIONS

LINE_SCHEMA = "raw_line string"


class ValidationResult(NamedTuple):
    """Accepted typed rows, and rejected lines with their rejection ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of the headerless UTF-8 files at or under ``path``, compressed or not."""
    reader = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    return _with_file_name(reader.text(path))


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from the files under ``path`` as they arrive."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", True)
    return _with_file_name(reader.options(**FILE_STREAM_OPTIONS).text(path))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a typed row. Missing or malformed fields become null."""
    return _split_fields(lines.filter(~is_blank(F.col("raw_line")))).select(
        parse_integer_field(_field(0)).alias("user_id"),
        parse_integer_field(_field(1)).alias("item_id"),
        parse_decimal_field(_field(2)).alias("rating"),
        parse_integer_field(_field(3)).alias("rated_at"),
    )


def parse_movies(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each line into a row. Missing text fields are empty; extra ones stay in ``genres``."""
    return _split_fields(lines, limit=3).select(
        *passthrough_cols,
        parse_integer_field(_field(0)).alias("item_id"),
        F.coalesce(_field(1), F.lit("")).alias("title"),
        F.coalesce(_field(2), F.lit("")).alias("genres"),
    )


def validate_ratings(
    lines: DataFrame, materialize_fn: Callable[[DataFrame], DataFrame] | None = None
) -> ValidationResult:
    """Split batch or streaming rating lines into valid typed rows and rejected lines.

    Pass ``materialize_fn`` to store the parsed lines, so the text is read once for both outputs.
    """
    line = F.col("raw_line")
    is_valid = F.col("reason").isNull()
    dtypes = {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    }
    cols = (
        F.when(is_valid, _field(position).try_cast(dtype)).alias(name)
        for position, (name, dtype) in enumerate(dtypes.items())
    )
    parsed = _split_fields(lines).withColumn("reason", rating_line_error(line))
    parsed = parsed.select(
        "file_name", F.when(~is_valid, line).alias("raw_line"), "reason", *cols
    )
    parsed = materialize_fn(parsed) if materialize_fn else parsed
    accepted = parsed.filter(is_valid)
    rejected = parsed.filter(~is_valid)
    return ValidationResult(
        accepted.select("file_name", *dtypes), rejected.drop(*dtypes)
    )


def validate_movies(lines: DataFrame) -> ValidationResult:
    """Deduplicate by movie id, accepting the first line in code point order and rejecting the rest.

    Identical rejected lines within a file are grouped into one row, with the count in ``n_lines``.
    """
    line_counts = lines.groupBy("file_name", "raw_line").agg(
        F.count("*").alias("n_lines")
    )
    parsed = materialize(parse_movies(line_counts, *line_counts.columns))
    sort_key = F.struct("raw_line", "file_name")
    with_id = parsed.filter(F.col("item_id").isNotNull())
    deduped = materialize(
        with_id.groupBy("item_id").agg(F.min(sort_key).alias("winner"))
    )

    reason = (
        F.when(is_blank(F.col("raw_line")), "blank")
        .when(F.col("item_id").isNull(), "bad_id")
        .otherwise("repeated_id")
    )
    rejected = lookup_join(parsed, deduped, "item_id").select(
        "file_name",
        "raw_line",
        reason.alias("reason"),
        (F.col("n_lines") - sort_key.eqNullSafe(F.col("winner")).cast("int")).alias(
            "n_lines"
        ),
    )
    return ValidationResult(
        parse_movies(deduped.select("winner.raw_line")), rejected.filter("n_lines > 0")
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Return each rating line's file name, validation error (``fault``) if any, and movie id."""
    return _split_fields(lines).select(
        "file_name",
        rating_line_error(F.col("raw_line")).alias("fault"),
        _field(1).try_cast("bigint").alias("item_id"),
    )


def _with_file_name(lines: DataFrame) -> DataFrame:
    # Spark percent-encodes the file name but leaves "+" unescaped, which would decode to a space.
    encoded_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return lines.select(F.url_decode(encoded_name).alias("file_name"), "raw_line")


def _split_fields(lines: DataFrame, limit: int = -1) -> DataFrame:
    return lines.withColumn("fields", F.split("raw_line", SEPARATOR, limit))


def _field(position: int) -> Column:
    return F.get("fields", position)
