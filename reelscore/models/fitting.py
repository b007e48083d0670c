"""Fit the additive model for a grid of shrinkage values at the cost of a single fit.

Factors are fitted once, in order, each on the residuals of the earlier ones::

    effect(level) = sum(rating - mu - earlier effects) / (level row count + shrinkage)

No effect depends on a later one, so every shallower model is a prefix of the full model. Each level
stores one residual sum per shrinkage value, so one pass per factor covers the whole grid without
duplicating the training rows per value. Consecutive coarse factors share a single pass.

User effects quickly exceed the broadcast threshold. In that case the training rows are shuffled by
user once and bucketed, as are the effects, so later passes join the two without a shuffle. The
bucket count scales with the size of the training data in bytes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from reelscore.functions.catalog import genre_row_count
from reelscore.functions.numbers import is_present
from reelscore.functions.sql_text import array_sql, double_sql, doubles_sql
from reelscore.models.effects import ITEM, EffectModel, Factor, get_factor_keys
from reelscore.operators.enrich import movie_attributes, explode_genres
from reelscore.operators.routing import ROUTABLE_TYPES, Routing
from reelscore.operators.skew import (
    HotKeys,
    aggregate_after_shuffle,
    broadcast_threshold,
    estimate_bucket_count,
    fits_broadcast,
)
from reelscore.session import run_concurrently
from reelscore.sources.scratch import materialize, materialize_with_totals

# With at least this many shrinkage values, partial aggregates are larger than their input rows.
WIDE_GRID_THRESHOLD = 8

# One value for all factors, or one per factor. An infinite value disables a factor.
Shrinkage = float | Mapping[Factor, float]


@dataclass(frozen=True)
class FittedFactor:
    """A factor's fitted levels: keys, ``n_rows`` and a ``residual`` array, one slot per shrinkage.

    The first factor's ``residual`` does not depend on the shrinkage, so it is a scalar.
    """

    factor: Factor
    levels: DataFrame
    shrinkages: Sequence[float]
    is_first: bool = False

    def join(
        self, rows: DataFrame, hot_keys: HotKeys, routing: Routing | None = None
    ) -> DataFrame:
        """Add the columns :meth:`effect_sql` needs. ``routing`` is the bucketing of ``rows``."""
        if routing and self.factor.keys == (routing.key,):
            return routing.join(rows, self._renamed())
        return self.factor.join(rows, self._renamed(), hot_keys)

    def effect_sql(self, slot: int | str) -> str:
        """Return the SQL for a joined row's effect. ``slot`` is an index or a column name."""
        name = self.factor.name
        if isinstance(slot, int):
            shrinkage = double_sql(self.shrinkages[slot])
        else:
            shrinkage = f"{doubles_sql(self.shrinkages)}[{slot}]"
        residual = f"{name}_residual" if self.is_first else f"{name}_residual[{slot}]"
        return f"{residual} / ({name}_rows + {shrinkage})"

    def effects(self, **slots: int) -> DataFrame:
        """Return each level's ``n_rows`` and one effect column per ``column_name=slot`` pair."""
        return self._renamed().selectExpr(
            *self.factor.keys,
            f"{self.factor.name}_rows AS n_rows",
            *(f"{self.effect_sql(slot)} AS {name}" for name, slot in slots.items()),
        )

    def width(self) -> int:
        """Estimate how many numeric values a join adds to each row."""
        if "genre_pieces" in self.levels.columns:
            return WIDE_GRID_THRESHOLD
        return 1 if self.is_first else len(self.shrinkages)

    def _renamed(self) -> DataFrame:
        name = self.factor.name
        return self.levels.withColumnsRenamed(
            {"n_rows": f"{name}_rows", "residual": f"{name}_residual"}
        )


@dataclass(frozen=True)
class EffectGrid:
    """Fitted models for every depth and shrinkage. A slot is an index into ``shrinkages``."""

    mu: float | None
    n_rows: int
    shrinkages: Sequence[Shrinkage]
    fitted: Sequence[FittedFactor]

    def model(self, shrinkage: float) -> EffectModel:
        """Return the full-depth model for one of the grid's shrinkage values."""
        slot = self.shrinkages.index(shrinkage)
        tables = {fitted.factor: fitted.effects(effect=slot) for fitted in self.fitted}
        return EffectModel(self.mu, self.n_rows, shrinkage, tables)


def sort_for_join(fitted_factors: Sequence[FittedFactor]) -> list[FittedFactor]:
    """Return the factors in the join order that minimises shuffled bytes.

    Id factors come first: shuffle joins from narrowest to widest, then broadcast joins.
    The other factors follow, since their join keys may come from the item table.
    """
    id_factors = [fitted for fitted in fitted_factors if fitted.factor.is_id]
    id_factors.sort(key=lambda fitted: (fits_broadcast(fitted.levels), fitted.width()))
    return id_factors + [fitted for fitted in fitted_factors if not fitted.factor.is_id]


def fit(
    rows: DataFrame,
    factors: Sequence[Factor],
    shrinkage: float,
    movies: DataFrame | None = None,
) -> EffectModel:
    """Fit one model; see :func:`fit_grid`."""
    return fit_grid(rows, factors, [shrinkage], movies).model(shrinkage)


def fit_grid(
    rows: DataFrame,
    factors: Sequence[Factor],
    shrinkages: Sequence[Shrinkage],
    movies: DataFrame | None = None,
    hot_keys: HotKeys | None = None,
    stored_by: Routing | None = None,
) -> EffectGrid:
    """Fit ``factors`` in order to the ``rating`` column of ``rows``, skipping missing ratings.

    Passing ``movies`` is equivalent to fitting on ``explode_by_genre(rows, movies)``, but ratings
    are weighted by genre count instead of exploded, and the catalogue is joined to the per-movie
    aggregates instead of the ratings. The first factor must then be the item.

    If ``rows`` is already bucketed by the first factor's key, pass its routing as ``stored_by`` to
    join that factor's levels without reshuffling the rows.
    """
    first_factor, *later_factors = factors
    if movies is not None and first_factor != ITEM:
        raise ValueError(
            "expand the rows by genre first if the item is not the first factor"
        )
    factor_shrinkages = {
        factor: [_resolve_shrinkage(factor, s) for s in shrinkages]
        for factor in factors
    }

    first_keys = {*first_factor.keys, *([stored_by.route] if stored_by else [])}
    required_cols = [
        name
        for name in rows.columns
        if name in ("rating", *first_keys, *get_factor_keys(later_factors))
    ]
    rows = rows.filter(is_present("rating")).select(required_cols)
    hot_keys = hot_keys or HotKeys(rows)
    passes = [
        {factor: factor_shrinkages[factor] for factor in group}
        for _, group in groupby(
            later_factors, key=lambda factor: factor.coarse or factor
        )
    ]
    initial_jobs = {
        "levels": partial(_fit_first_factor, rows, first_factor, movies),
        "routing": partial(
            _choose_routing, rows, later_factors[:-1], len(shrinkages), hot_keys
        ),
    }
    (levels, mu, n_rows), routing = run_concurrently(
        rows.sparkSession, initial_jobs
    ).values()

    fitted_factors = [
        FittedFactor(
            first_factor, levels, factor_shrinkages[first_factor], is_first=True
        )
    ]
    if passes:
        rows = (
            fitted_factors[0]
            .join(rows, hot_keys, stored_by)
            .drop(*first_keys - set(get_factor_keys(later_factors)))
        )
    if routing:
        rows = routing.store(rows)
    elif len(passes) > 1 and not fits_broadcast(levels):
        # This join requires a shuffle, so materialize it once and reuse it in every pass.
        rows = materialize(rows)
    context = _TrainingContext(rows, hot_keys, routing, mu, len(shrinkages))
    for group in passes:
        fitted_factors += map(
            FittedFactor, group, context.fit(group, fitted_factors), group.values()
        )

    fitted_factors[0] = replace(
        fitted_factors[0],
        levels=levels.select(*first_factor.keys, "n_rows", "residual"),
    )
    return EffectGrid(mu, n_rows, list(shrinkages), fitted_factors)


def _resolve_shrinkage(factor: Factor, shrinkage: Shrinkage) -> float:
    value = shrinkage[factor] if isinstance(shrinkage, Mapping) else shrinkage
    if not value >= 0:
        raise ValueError(f"shrinkage cannot be {value}")
    return value


def _fit_first_factor(
    rows: DataFrame, factor: Factor, movies: DataFrame | None
) -> tuple[DataFrame, float | None, int]:
    """Return the first factor's levels, plus the global mean and row count from their totals."""
    levels = rows.groupBy(*factor.keys).agg(
        F.count("*").alias("n_rows"), F.sum("rating").alias("total")
    )
    if movies is not None:
        levels = levels.join(movie_attributes(movies), "item_id", "left").withColumns(
            {name: F.col(name) * genre_row_count() for name in ("n_rows", "total")}
        )
    levels, totals = materialize_with_totals(
        levels, n=F.sum("n_rows"), total=F.sum("total")
    )
    mu = totals["total"] / totals["n"] if totals["n"] else None
    residual = F.expr(f"total - n_rows * {double_sql(mu)}")
    return levels.withColumn("residual", residual).drop("total"), mu, totals["n"] or 0


def _choose_routing(
    rows: DataFrame, joined_again: Sequence[Factor], n_slots: int, hot_keys: HotKeys
) -> Routing | None:
    """Choose bucketing for the first id factor that a later pass joins but cannot broadcast.

    Cardinality is approximate; an inaccurate estimate does not affect correctness.
    """
    dtypes = dict(rows.dtypes)
    for key, *other_keys in (factor.keys for factor in joined_again if factor.is_id):
        if not other_keys and dtypes[key] in ROUTABLE_TYPES:
            n_levels = rows.agg(F.approx_count_distinct(key, rsd=0.2)).first()[0]
            if 8 * (n_slots + 2) * n_levels > broadcast_threshold(rows):
                is_hot = hot_keys.for_keys([key], rows).test([key])
                return Routing(key, estimate_bucket_count(rows), is_hot)
    return None


@dataclass(frozen=True)
class _TrainingContext:
    """The training rows joined to the first factor, plus the state shared by all passes."""

    rows: DataFrame
    hot_keys: HotKeys
    routing: Routing | None
    mu: float | None
    n_slots: int

    def fit(
        self,
        shrinkages: Mapping[Factor, Sequence[float]],
        fitted_factors: Sequence[FittedFactor],
    ) -> list[DataFrame]:
        """Fit one pass on the residuals of ``fitted_factors``; return the materialized levels."""
        rows = self.rows
        keys = get_factor_keys(shrinkages)
        for fitted in sort_for_join(fitted_factors[1:]):
            rows = fitted.join(
                _explode_genres_if_needed(fitted.factor.keys, rows),
                self.hot_keys,
                self.routing,
            )
        rows = _explode_genres_if_needed(keys, rows)
        weight = genre_row_count() if "genre_pieces" in rows.columns else F.lit(1)
        rows = rows.withColumn("weight", weight)

        def residual_sum_sql(slot: int) -> str:
            terms = [
                "rating",
                double_sql(self.mu),
                *(fitted.effect_sql(slot) for fitted in fitted_factors),
            ]
            return f"sum(weight * ({' - '.join(terms)}))"

        def sum_residuals(grouped: GroupedData) -> DataFrame:
            residual = F.expr(
                array_sql(map(residual_sum_sql, range(self.n_slots)))
            ).alias("residual")
            return grouped.agg(F.sum("weight").alias("n_rows"), residual)

        def aggregate(df: DataFrame) -> DataFrame:
            return sum_residuals(df.groupBy(keys))

        factor, *other_factors = shrinkages
        if other_factors:
            return fit_on_cells(aggregate(rows), shrinkages)
        if self.routing and self.routing.key in keys:
            return [self.routing.aggregate(rows, keys, sum_residuals)]
        if self.n_slots >= WIDE_GRID_THRESHOLD and not factor.coarse:
            return [
                materialize(
                    aggregate_after_shuffle(rows, keys, aggregate, self.hot_keys)
                )
            ]
        return [materialize(aggregate(rows))]


def _explode_genres_if_needed(keys: Sequence[str], rows: DataFrame) -> DataFrame:
    """Explode genres only when ``keys`` needs them, so the large joins run on unexploded rows."""
    return (
        explode_genres(rows)
        if "genre" in keys and "genre_pieces" in rows.columns
        else rows
    )


def fit_on_cells(
    cells: DataFrame, shrinkages: Mapping[Factor, Sequence[float]]
) -> list[DataFrame]:
    """Fit coarse factors sequentially on pre-aggregated cells and return each factor's levels.

    A cell holds the totals for one combination of levels. Each step splits it into a contribution
    to the current factor's level and a residual for the later factors, aggregated over the keys
    they do not use. No single task therefore processes all levels of the first factor, regardless
    of its cardinality.
    """
    factors = list(shrinkages)
    keys = get_factor_keys(shrinkages)

    def build_cell(
        factor_index: Column, group_keys: Sequence[str], slot_residual: Column
    ) -> Column:
        key_cols = (
            F.when(F.lit(key in group_keys), F.col(key)).alias(key) for key in keys
        )
        return F.struct(
            factor_index.alias("factor"), *key_cols, slot_residual.alias("rest")
        )

    rows = cells.selectExpr(
        "0 AS factor", *keys, "n_rows", "posexplode(residual) AS (slot, rest)"
    )
    factor_index = F.col("factor")
    slot_residual = F.col("rest")
    for step, factor in enumerate(factors[:-1]):
        is_current = factor_index == step
        fitted_keys = (
            F.when(~is_current, F.col(key)) for key in keys if key not in factor.keys
        )
        window = Window.partitionBy(factor_index, "slot", *factor.keys, *fitted_keys)
        divisor = F.sum("n_rows").over(window) + F.expr(
            f"{doubles_sql(shrinkages[factor])}[slot]"
        )
        rows = rows.withColumn(
            "left",
            slot_residual
            - F.col("n_rows") * F.sum(slot_residual).over(window) / divisor,
        )
        current_cell = build_cell(factor_index, factor.keys, slot_residual)
        next_cell = build_cell(
            factor_index + 1, get_factor_keys(factors[step + 1 :]), F.col("left")
        )
        unchanged = F.array(build_cell(factor_index, keys, slot_residual))
        output_cells = F.when(is_current, F.array(current_cell, next_cell)).otherwise(
            unchanged
        )
        rows = (
            rows.select("slot", "n_rows", F.inline(output_cells))
            .groupBy("factor", *keys, "slot")
            .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(rest) AS rest"))
        )
    residual = F.expr("sort_array(collect_list(struct(slot, rest))).rest AS residual")
    levels = materialize(rows.groupBy("factor", *keys, "n_rows").agg(residual))
    return [
        levels.filter(f"factor = {factor_index}").select(
            *factor.keys, "n_rows", "residual"
        )
        for factor_index, factor in enumerate(shrinkages)
    ]
