"""Equal-width histograms with bins aligned for plotting."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.numbers import double_lit
from reelscore.sources.scratch import materialize_with_totals

# Values up to this fraction of a bin width above an edge are treated as equal to the edge.
EDGE_TOLERANCE = 1e-8


def histogram(
    rows: DataFrame,
    column: str,
    bins: int,
    *,
    log_scale: bool = False,
    weight: str | None = None,
    count_name: str = "n_rows",
) -> DataFrame:
    """Return ``bin_no``, ``lower_edge``, ``upper_edge`` and a count for each right-closed bin.

    Bins are ``(max - min) / (bins - 1)`` wide and centred on multiples of that width. Empty bins
    are kept. A constant column, or ``bins=1``, gives a single bin from minimum to maximum. With
    ``log_scale`` the bins have equal width in log10 space, and the edges are reported in the
    original units. Values that are null or non-finite on the chosen scale are skipped. For
    pre-aggregated input, ``weight`` names the count column.
    """
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    value = F.col("value")
    value_counts, bounds = materialize_with_totals(
        rows.groupBy(F.col(column).cast("double").alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("n"))
        .withColumn("x", F.log10(value) if log_scale else value)
        .filter(F.abs("x") < math.inf),
        low=F.min("x"),
        high=F.max("x"),
        least=F.min(value),
        most=F.max(value),
    )
    low, high = bounds["low"], bounds["high"]
    if low == high or bins == 1:
        return value_counts.groupBy(
            F.lit(1).alias("bin_no"),
            double_lit(bounds["least"]).alias("lower_edge"),
            double_lit(bounds["most"]).alias("upper_edge"),
        ).agg(F.sum("n").alias(count_name))

    width = (high - low) / (bins - 1)
    origin = width / 2 + math.floor((low - width / 2) / width) * width
    last_bin = max(1, math.ceil((high - origin) / width - EDGE_TOLERANCE))
    bin_no = F.greatest(
        F.lit(1), F.ceil((F.col("x") - origin) / width - EDGE_TOLERANCE)
    )
    empty_bins = rows.sparkSession.range(1, last_bin + 1, numPartitions=1).select(
        "id", F.lit(0)
    )

    edges = [origin + (F.col("bin_no") - 1) * width, origin + F.col("bin_no") * width]
    lower, upper = (F.pow(F.lit(10.0), edge) if log_scale else edge for edge in edges)
    return (
        value_counts.select(bin_no.alias("bin_no"), "n")
        .union(empty_bins)
        .groupBy(F.col("bin_no").cast("int").alias("bin_no"))
        .agg(F.sum("n").alias(count_name))
        .select(
            "bin_no", lower.alias("lower_edge"), upper.alias("upper_edge"), count_name
        )
    )
