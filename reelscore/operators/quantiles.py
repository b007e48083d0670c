"""Exact order statistics and quantiles, without sorting or shuffling the rows.

Each pass builds a histogram, and the next pass refines only the bins that contain a target rank.
A pass narrows the range by a factor of about 20,000, so a few scans suffice at any scale, and only
bin counts ever leave the executors.

With a quantile sketch, one scan is enough. The sketch brackets each quantile, the scan keeps the
distinct values inside the brackets and only counts the rest, and the passes run on that aggregate.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.sql_text import double_sql
from reelscore.sources.scratch import materialize_with_totals, drop_materialized

BINS = 20_000
# Non-empty bins never outnumber rows, so a range with few rows can use much finer bins.
SPARSE_BINS = 1_000_000
# A KLL sketch of this size has a 0.14% rank error at 99% confidence; brackets allow twice that.
SKETCH_SIZE = 2048
BRACKET_MARGIN = 0.0028


class Range(NamedTuple):
    """Estimated bounds on the target values, and the approximate row count within them.

    A wrong estimate costs an extra pass but never changes the result.
    """

    low: float
    high: float
    n_rows: float = math.inf


class OrderStatistic(NamedTuple):
    """A value with the counts of rows strictly below it and at or below it."""

    value: float
    n_below: int
    n_through: int


class Quantile(NamedTuple):
    """A quantile with the count of rows at or below it."""

    value: float
    n_through: int


class _Search(NamedTuple):
    group: int
    binned: Range
    n_below: int = 0
    is_guess: bool = False


def find_order_statistics(
    values: DataFrame,
    initial_ranges: Mapping[int, Range],
    get_ranks: Callable[[int], Iterable[int]],
) -> dict[int, dict[int, OrderStatistic]]:
    """Find values by their one-based rank within each group.

    ``values`` has an int ``group`` and a double ``value`` that is neither null nor NaN. An optional
    ``weight`` column gives each row's frequency. ``get_ranks`` maps a group's size to its target
    ranks. Empty groups are omitted from the result.
    """
    stats_by_group: dict[int, dict[int, OrderStatistic]] = defaultdict(dict)
    searches = {
        _Search(group, bounds, is_guess=True): []
        for group, bounds in initial_ranges.items()
    }
    while searches:
        next_searches = defaultdict(list)
        for search, bins in _count_bins(values, list(searches)).items():
            cum_counts = list(
                accumulate((b.n_rows for b in bins), initial=search.n_below)
            )
            for rank in (
                get_ranks(cum_counts[-1]) if search.is_guess else searches[search]
            ):
                index = bisect_left(cum_counts, rank) - 1
                target_bin = bins[index]
                if target_bin.low == target_bin.high:
                    stats_by_group[search.group][rank] = OrderStatistic(
                        target_bin.low, *cum_counts[index : index + 2]
                    )
                else:
                    next_searches[
                        _Search(search.group, target_bin, cum_counts[index])
                    ].append(rank)
        searches = next_searches
    return dict(stats_by_group)


def exact_quantiles(
    rows: DataFrame,
    initial_ranges: Mapping[str, Range],
    probabilities: Sequence[float],
    weight: str | None = None,
) -> dict[str, list[Quantile]]:
    """Compute linearly interpolated quantiles of the columns named in ``initial_ranges``.

    Nulls and NaNs are ignored, and columns with no remaining values are omitted from the result.
    ``weight`` names an optional column of row frequencies.
    """
    columns = list(initial_ranges)
    if not columns:
        return {}
    values = _unpivot_columns(rows, columns, weight)
    stats_by_group = find_order_statistics(
        values, dict(enumerate(initial_ranges.values())), _ranks_for(probabilities)
    )
    return {
        columns[group]: _interpolate_quantiles(order_stats, probabilities)
        for group, order_stats in stats_by_group.items()
    }


def sketch_brackets(sketch: Column, probabilities: Sequence[float]) -> Column:
    """Estimate ``low`` and ``high`` bounds for each quantile from a non-empty KLL sketch."""

    def approx_quantile(probability: float) -> Column:
        return F.kll_sketch_get_quantile_double(
            sketch, F.lit(min(max(probability, 0.0), 1.0))
        )

    bounds = (
        (approx_quantile(p - BRACKET_MARGIN), approx_quantile(p + BRACKET_MARGIN))
        for p in probabilities
    )
    return F.array(
        *(F.struct(low.alias("low"), high.alias("high")) for low, high in bounds)
    )


def bracketed_quantiles(
    rows: DataFrame,
    brackets: Mapping[str, Sequence[Range]],
    probabilities: Sequence[float],
) -> dict[str, list[float]]:
    """Compute the values of :func:`exact_quantiles` in one scan, given ascending brackets.

    A column whose brackets miss a quantile falls back to a full search, so results stay exact.
    """
    columns = list(brackets)
    if not columns:
        return {}
    aggregated, totals = materialize_with_totals(
        _aggregate_by_bracket(rows, brackets), n=F.count("*")
    )
    initial_ranges = [
        Range(ranges[0].low, ranges[-1].high, totals["n"])
        for ranges in brackets.values()
    ]
    # For a gap between brackets, the min and max are exact; only interior values are unknown.
    endpoints_sql = "stack(2, low, 1L, high, n - 1) AS (value, weight)"
    values = aggregated.selectExpr("`group`", endpoints_sql).filter("weight > 0")
    stats_by_group = find_order_statistics(
        values, dict(enumerate(initial_ranges)), _ranks_for(probabilities)
    )
    drop_materialized(aggregated)

    def is_exact(column: str, rank: int, statistic: OrderStatistic) -> bool:
        in_bracket = any(b.low <= statistic.value <= b.high for b in brackets[column])
        return in_bracket or rank == statistic.n_through

    quantiles, fallback_ranges = {}, {}
    for group, order_stats in stats_by_group.items():
        if all(is_exact(columns[group], *item) for item in order_stats.items()):
            quantiles[columns[group]] = _interpolate_quantiles(
                order_stats, probabilities
            )
        else:
            fallback_ranges[columns[group]] = initial_ranges[group]
    quantiles |= exact_quantiles(rows, fallback_ranges, probabilities)
    return {column: [q.value for q in results] for column, results in quantiles.items()}


def quantiles_from_counts(
    counts: Mapping[float, int], probabilities: Sequence[float]
) -> list[Quantile]:
    """Compute :func:`exact_quantiles` for one column from its value counts."""
    values = sorted(counts)
    cum_counts = list(accumulate((counts[value] for value in values), initial=0))
    positions = [1 + p * (cum_counts[-1] - 1) for p in probabilities]
    order_stats = {}
    for rank in (*map(math.floor, positions), *map(math.ceil, positions)):
        index = bisect_left(cum_counts, rank) - 1
        order_stats[rank] = OrderStatistic(
            values[index], *cum_counts[index : index + 2]
        )
    return [_interpolate(order_stats, position) for position in positions]


def _unpivot_columns(
    rows: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    values = F.array(*(F.col(column).cast("double") for column in columns))
    weight_cols = [F.col(weight).alias("weight")] if weight else []
    return rows.select(
        F.posexplode(values).alias("group", "value"), *weight_cols
    ).dropna()


def _aggregate_by_bracket(
    rows: DataFrame, brackets: Mapping[str, Sequence[Range]]
) -> DataFrame:
    """Compute ``low, high, n`` per distinct value inside the brackets and per gap outside them."""

    def build_gap_sql(ranges: Sequence[Range]) -> str:
        cases = (
            f"WHEN value < {double_sql(bracket.low)} THEN {gap} "
            f"WHEN value <= {double_sql(bracket.high)} THEN NULL"
            for gap, bracket in enumerate(ranges)
        )
        return f"CASE {' '.join(cases)} ELSE {len(ranges)} END"

    cases = (
        f"WHEN {group} THEN {build_gap_sql(ranges)}"
        for group, ranges in enumerate(brackets.values())
    )
    return (
        _unpivot_columns(rows, list(brackets))
        .selectExpr("*", f"CASE `group` {' '.join(cases)} END AS gap")
        .groupBy("group", "gap", F.expr("IF(gap IS NULL, value, NULL)"))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("n"),
        )
        .select("group", "low", "high", "n")
    )


def _ranks_for(probabilities: Sequence[float]) -> Callable[[int], set[int]]:
    """Build a function returning the ranks around each quantile, plus the last rank (the size)."""

    def get_ranks(size: int) -> set[int]:
        positions = [1 + p * (size - 1) for p in probabilities]
        return {size, *map(math.floor, positions), *map(math.ceil, positions)}

    return get_ranks


def _interpolate_quantiles(
    order_stats: Mapping[int, OrderStatistic], probabilities: Sequence[float]
) -> list[Quantile]:
    return [
        _interpolate(order_stats, 1 + p * (max(order_stats) - 1)) for p in probabilities
    ]


def _interpolate(
    order_stats: Mapping[int, OrderStatistic], position: float
) -> Quantile:
    lower = order_stats[math.floor(position)]
    upper = order_stats[math.ceil(position)]
    if lower.value == upper.value:
        return Quantile(lower.value, lower.n_through)
    return Quantile(
        lower.value + position % 1 * (upper.value - lower.value), lower.n_through
    )


def _count_bins(
    values: DataFrame, searches: Sequence[_Search]
) -> dict[_Search, list[Range]]:
    """Return each search's non-empty bins in ascending order, with their min, max and count."""
    cases = " ".join(
        f"WHEN {_range_predicate_sql(search)} THEN struct({search_idx} AS search, {_bin_sql(search)} AS bin)"
        for search_idx, search in enumerate(searches)
    )
    n_rows = F.sum("weight") if "weight" in values.columns else F.count("*")
    bin_counts = (
        values.selectExpr(f"CASE {cases} END AS slot", "*")
        .groupBy("slot.search", "slot.bin")
        .agg(
            F.min("value").alias("low"), F.max("value").alias("high"), n_rows.alias("n")
        )
        .select("search", "low", "high", "n")
        .toArrow()
    )
    bins_by_search = defaultdict(list)
    for search_idx, *bin_stats in zip(*bin_counts.to_pydict().values()):
        if search_idx is not None:
            bins_by_search[searches[search_idx]].append(Range(*bin_stats))
    return {search: sorted(bins) for search, bins in bins_by_search.items()}


def _range_predicate_sql(search: _Search) -> str:
    if search.is_guess:
        return f"`group` = {search.group}"
    low = double_sql(search.binned.low)
    high = double_sql(search.binned.high)
    return f"`group` = {search.group} AND value >= {low} AND value <= {high}"


def _bin_sql(search: _Search) -> str:
    low, high, n_rows = search.binned
    n_bins = SPARSE_BINS if n_rows <= BINS else BINS
    # Each endpoint gets its own bin, so every pass makes progress, even with infinite bounds.
    return (
        f"CASE WHEN value <= {double_sql(low)} THEN -1 "
        f"WHEN value >= {double_sql(high)} THEN {n_bins + 1} "
        f"ELSE floor(try_divide(value - {double_sql(low)}, {double_sql(high - low)}) * {n_bins}) END"
    )
