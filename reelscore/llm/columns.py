"""Helpers for sanitizing text and protecting passthrough columns from name collisions."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def apply_to_columns(
    df: DataFrame,
    input_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that uses ``input_cols``, avoiding name collisions with other columns.

    Other columns pass through under temporary aliases, and are replaced if the transform outputs a
    column with the same name.
    """
    aliases = [
        name if name in input_cols else f"_carried_{i}"
        for i, name in enumerate(df.columns)
    ]
    result = transform(df.toDF(*aliases))
    alias_to_name = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name not in input_cols
    }
    output_cols = {name.lower() for name in result.columns if name not in alias_to_name}
    result = result.drop(
        *(alias for alias, name in alias_to_name.items() if name.lower() in output_cols)
    )
    return result.toDF(*(alias_to_name.get(name, name) for name in result.columns))


def filter_rows(
    df: DataFrame,
    input_cols: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Like :func:`apply_to_columns`, but return exactly the columns of ``df``."""
    return apply_to_columns(
        df, input_cols, lambda aliased: transform(aliased).select(aliased.columns)
    )
