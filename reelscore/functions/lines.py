"""Parsing and validation expressions for the ``::``-delimited text archive.

Rating lines have the format ``user_id::item_id::rating::rated_at`` and movie lines
``item_id::title::genres``. There is no quoting, and spaces around a number are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "::"

# Up to 18 digits always fit in a 64-bit integer.
INTEGER = r"-?[0-9]{1,18}"
DECIMAL = INTEGER + r"(?:\.[0-9]+)?"
# Matches 0.5, 1, ..., 5 as text to avoid floating-point precision loss.
HALF_STEP = r"0{0,17}(?:[0-4]\.50*|[1-5](?:\.0+)?)"


def _matches_fields(text: Column, *patterns: str) -> Column:
    return text.rlike(
        r"\A" + SEPARATOR.join(f" *{pattern} *" for pattern in patterns) + r"\z"
    )


def parse_integer_field(field: Column) -> Column:
    """Parse a field as a bigint, returning null if it is malformed."""
    return F.when(_matches_fields(field, INTEGER), field.try_cast("bigint"))


def parse_decimal_field(field: Column) -> Column:
    """Parse a field as a double, returning null if it is malformed."""
    return F.when(_matches_fields(field, DECIMAL), field.try_cast("double"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def is_valid_rating_line(line: Column) -> Column:
    """Check whether a line has exactly four well-formed fields and a valid rating value."""
    return _matches_fields(line, INTEGER, INTEGER, HALF_STEP, INTEGER)


def rating_line_error(line: Column) -> Column:
    """Return the first validation error for a rating line, or null if it is valid."""
    return (
        F.when(is_valid_rating_line(line), None)
        .when(is_blank(line), "blank")
        .when(F.size(F.split(line, SEPARATOR)) != 4, "field_count")
        .when(~_matches_fields(line, INTEGER, INTEGER, DECIMAL, INTEGER), "bad_number")
        .otherwise("off_scale")
    )
