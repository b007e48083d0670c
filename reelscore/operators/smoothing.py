"""LOESS: locally weighted quadratic regression (Cleveland and Devlin, 1988)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each local fit uses most of the series, so the input must be pre-aggregated, e.g. by year.
MAX_POINTS = 10_000
# With fewer neighbours, ties at the boundary can leave under the three points a quadratic needs.
MIN_NEIGHBOURS = 5


def loess(
    df: DataFrame, x_col: str, y_col: str, *, span: float = 0.75, steps: int = 80
) -> DataFrame:
    """Fit a LOESS curve and return ``point_no``, ``at``, ``trend`` and ``std_error``.

    Values of ``x_col`` must be distinct. The trend is evaluated at ``steps`` evenly spaced
    positions, each using a least-squares quadratic fit to the nearest ``span`` fraction of points
    with tricube weights. The result is empty if the series is too short to fit. Points with a
    missing coordinate are dropped.
    """
    if not 0 < span <= 1 or steps < 2:
        raise ValueError(
            "the span must be above 0 and at most 1, and there must be two steps"
        )
    fits = _solve_normal_equations(_weighted_neighbours(df, x_col, y_col, span, steps))

    # Estimate the residual variance from the fits at the observed points: the residual sum of
    # squares over the sum of squared entries of I - L, where row i of L holds fit i's coefficients.
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    residual_sum_squares = F.sum(F.expr("pow(observed - trend, 2)")).over(global_window)
    residual_dof = F.expr(
        "IF(observed IS NULL, 0, 1 - 2 * own_coefficient + squared_coefficients)"
    )
    residual_variance = F.try_divide(
        residual_sum_squares, F.sum(residual_dof).over(global_window)
    )
    std_error = F.sqrt(F.col("squared_coefficients") * residual_variance).alias(
        "std_error"
    )
    return fits.select("point_no", "at", "trend", std_error).filter(
        "point_no IS NOT NULL"
    )


def _weighted_neighbours(
    df: DataFrame, x_col: str, y_col: str, span: float, steps: int
) -> DataFrame:
    """Return one row per local fit and neighbour with nonzero weight, with x scaled per fit."""
    series = (
        df.select(
            F.col(x_col).cast("double").alias("x"),
            F.col(y_col).cast("double").alias("y"),
        )
        .dropna()
        .selectExpr(
            "collect_list(struct(x, y)) AS points",
            "min(x) AS first",
            "max(x) AS last",
            f"""IF(count(*) <= {MAX_POINTS}, int(floor(count(*) * {span})),
                   raise_error('aggregate the series before smoothing it')) AS n_near""",
        )
        .filter(F.col("n_near") >= MIN_NEIGHBOURS)
    )
    fits = series.selectExpr(
        "points",
        "n_near",
        f"""inline(concat(
            transform(sequence(1, {steps}), i -> named_struct(
                'point_no', i, 'at', first + (i - 1) * (last - first) / {steps - 1},
                'observed', double(NULL))),
            transform(points, p -> named_struct('point_no', int(NULL), 'at', p.x, 'observed', p.y))
        ))""",
    )
    bandwidth = F.expr(
        "element_at(sort_array(transform(points, p -> abs(p.x - at))), n_near)"
    )
    weighted_df = (
        fits.withColumn("reach", bandwidth)
        .select("point_no", "at", "observed", "reach", F.inline("points"))
        .filter("abs(x - at) < reach")
        .withColumn("w", F.expr("pow(1 - pow(abs(x - at) / reach, 3), 3)"))
    )
    # Centre x on its weighted mean to keep the equations well conditioned far from the data.
    fit_window = Window.partitionBy("point_no", "at")
    weighted_mean = F.sum(F.expr("w * x")).over(fit_window) / F.sum("w").over(
        fit_window
    )
    return weighted_df.withColumn("centre", weighted_mean).selectExpr(
        "*", "(x - centre) / reach AS u", "(at - centre) / reach AS u_at"
    )


def _solve_normal_equations(neighbours: DataFrame) -> DataFrame:
    """Solve each fit's normal equations by Cramer's rule and aggregate its coefficients."""
    fit_window = Window.partitionBy("point_no", "at")
    moments = {
        f"m{power}": F.sum(F.expr(f"w * pow(u, {power})")).over(fit_window)
        for power in range(5)
    }
    matrix = [[f"m{row + column}" for column in range(3)] for row in range(3)]
    rhs = ["1", "u_at", "(u_at * u_at)"]
    solution_exprs = [
        f"try_divide({_determinant([*matrix[:i], rhs, *matrix[i + 1 :]])}, "
        f"{_determinant(matrix)}) AS c{i}"
        for i in range(3)
    ]
    return (
        neighbours.withColumns(moments)
        .selectExpr("*", *solution_exprs)
        .withColumn("coefficient", F.expr("w * (c0 + c1 * u + c2 * u * u)"))
        .groupBy("point_no", "at", "observed")
        .agg(
            F.expr("sum(coefficient * y) AS trend"),
            F.expr("sum(coefficient * coefficient) AS squared_coefficients"),
            F.expr("sum(IF(x = at, coefficient, 0)) AS own_coefficient"),
        )
    )


def _determinant(matrix: Sequence[Sequence[str]]) -> str:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return (
        f"({a}*({e}*{i} - {f}*{h}) - {b}*({d}*{i} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"
    )
