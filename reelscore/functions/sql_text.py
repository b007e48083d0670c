"""Helpers for rendering literals as Spark SQL strings.

Expressions with one term per grid point are built as a single string, because the Column API would
require several JVM calls per term.
"""

from collections.abc import Iterable


def double_sql(value: float | None) -> str:
    """Render a double as SQL without precision loss. Supports infinite and missing values."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_sql(elements: Iterable[str | int]) -> str:
    """Render integers or SQL expressions as a SQL array."""
    return f"array({', '.join(map(str, elements))})"


def doubles_sql(values: Iterable[float | None]) -> str:
    """Render doubles as a SQL array without precision loss."""
    return f"CAST({array_sql(map(double_sql, values))} AS ARRAY<DOUBLE>)"
