"""Column expressions for missing values, comparisons and prediction errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def is_present(col_name: str) -> Column:
    """Check whether a numeric column is neither null nor NaN."""
    return F.col(col_name).isNotNull() & ~F.isnan(col_name)


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(col_name), F.col(col_name))


def double_lit(value: float | None) -> Column:
    """Create a literal of type double, even when the value is None."""
    return F.lit(value).cast("double")


def round_for_comparison(score: Column | str) -> Column:
    """Round a score to nine decimals so that summation order does not affect tie-breaking."""
    return F.round(score, COMPARISON_DECIMALS)


def null_if_out_of_range(col_name: str, bounds: tuple[float, float]) -> Column:
    """Replace values outside the inclusive bounds with null."""
    return F.when(F.col(col_name).between(*bounds), F.col(col_name))


def clip(value: Column, bounds: tuple[float, float]) -> Column:
    """Clip a value to the inclusive bounds, filling nulls with the midpoint."""
    low, high = bounds
    return F.least(
        F.greatest(F.coalesce(value, F.lit((low + high) / 2)), F.lit(low)), F.lit(high)
    )


def rmse(error: Column) -> Column:
    """Aggregate errors into the root mean squared error (RMSE), ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def strict_rmse(error: Column) -> Column:
    """Aggregate errors into the RMSE, returning null if any error is null."""
    return F.when(F.count(error) == F.count("*"), rmse(error))
