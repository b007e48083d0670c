"""The additive rating model: a global mean plus one effect per factor.

    prediction = mu + item effect + user effect + genre effect + release-year effect

:mod:`reelscore.models.fitting` estimates the effects. This module applies and persists them.
User and item effect tables are bucketed by id, so scoring never shuffles them.
"""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.numbers import double_lit
from reelscore.operators.enrich import movie_attributes, explode_genres
from reelscore.operators.routing import bucket_count
from reelscore.operators.skew import (
    HotKeys,
    lookup_join,
    lookup_join_many,
    prefilter_lookup_table,
    estimate_task_count,
)
from reelscore.sources.buckets import MAX_BUCKETS, Bucketing
from reelscore.sources.folders import Folder
from reelscore.sources.snapshots import Bucketed, Snapshot, publish
from reelscore.sources.tables import literal_table

ID_COLUMNS = ("user_id", "item_id")
# Keep effect buckets small: each bucket's task also processes the far more numerous rows to score.
BUCKET_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Factor:
    """A categorical feature. Each distinct value of its ``keys`` is a level with its own effect.

    A ``coarse`` factor has bounded cardinality: its number of levels does not grow with the data.
    """

    name: str
    keys: tuple[str, ...]
    coarse: bool = False

    @property
    def is_id(self) -> bool:
        """Whether all keys are user or item ids, which are present on every rating row."""
        return all(key in ID_COLUMNS for key in self.keys)

    def join(self, df: DataFrame, levels_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Join ``df`` to ``levels_df`` on the factor's keys. Null-safe except for id factors."""
        return lookup_join(
            df,
            levels_df,
            self.keys,
            match_nulls=not self.is_id,
            hot_keys=hot_keys,
            tiny=self.coarse,
            unsorted=True,
        )

    def for_storage(self, levels_df: DataFrame) -> DataFrame | Bucketed:
        """Bucket ``levels_df`` for :meth:`join` if it is keyed by a single id column."""
        key, *other_keys = self.keys
        if other_keys or not self.is_id:
            return levels_df
        n_buckets = max(
            bucket_count(levels_df, key) or 0,
            estimate_task_count(levels_df, BUCKET_BYTES),
        )
        return Bucketed(levels_df, Bucketing(key, min(n_buckets, MAX_BUCKETS)))


ITEM = Factor("item", ("item_id",))
USER = Factor("user", ("user_id",))
GENRE = Factor("genre", ("genre",), coarse=True)
RELEASE_YEAR = Factor("release_year", ("release_year",), coarse=True)
STANDARD_FACTORS = (ITEM, USER, GENRE, RELEASE_YEAR)


def get_factor_keys(factors: Iterable[Factor]) -> list[str]:
    """Return the factors' distinct key columns, in order of first appearance."""
    return list(dict.fromkeys(key for factor in factors for key in factor.keys))


@dataclass(frozen=True)
class EffectModel:
    """A fitted model. Each table holds a factor's keys, ``n_rows`` and ``effect``."""

    mu: float | None
    n_rows: int
    shrinkage: float
    tables: Mapping[Factor, DataFrame]

    def with_effects(
        self,
        df: DataFrame,
        hot_keys: HotKeys | None = None,
        movies: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``<factor>_effect`` and ``<factor>_rows``, both null where the level is unseen.

        Passing ``movies`` is equivalent to calling this on ``explode_by_genre(df, movies)``, but
        defers the explode until after the shuffles and joins item effects and genres in one shuffle.
        """
        hot_keys = hot_keys or HotKeys(df)
        tables = {
            f: table.withColumnsRenamed(
                {"effect": f"{f.name}_effect", "n_rows": f"{f.name}_rows"}
            )
            for f, table in self.tables.items()
        }
        if movies is not None:
            item_tables = [
                movie_attributes(movies),
                *([tables.pop(ITEM)] if ITEM in tables else []),
            ]
            for factor in [factor for factor in tables if factor.is_id]:
                df = factor.join(df, tables.pop(factor), hot_keys)
            df = explode_genres(lookup_join_many(df, item_tables, "item_id", hot_keys))
        for factor, table in tables.items():
            df = factor.join(df, table, hot_keys)
        return df

    def prediction(self, *, fall_back: bool = False) -> Column:
        """Return the unclipped prediction expression for the output of :meth:`with_effects`.

        An unseen level makes the prediction null, or contributes 0 if ``fall_back`` is set.
        """
        effects = [F.col(f"{factor.name}_effect") for factor in self.tables]
        return sum(
            map(F.zeroifnull, effects) if fall_back else effects, double_lit(self.mu)
        )

    def predict(
        self,
        df: DataFrame,
        movies: DataFrame | None = None,
        *,
        fall_back: bool = False,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Add ``prediction``. ``df`` must have all factor keys or be exploded via ``movies``."""
        prediction = self.prediction(fall_back=fall_back).alias("prediction")
        added_cols = [] if movies is None else get_factor_keys([GENRE, RELEASE_YEAR])
        return self.with_effects(df, hot_keys, movies).select(
            *df.columns, *added_cols, prediction
        )

    def answer(self, requests: DataFrame, movies: DataFrame) -> DataFrame:
        """Add ``prediction``, ``user_known`` and ``item_known`` to distinct requests.

        Unseen levels contribute 0, and the prediction is averaged over the movie's genres.
        """
        return (
            self.narrowed_to(requests)
            .with_effects(
                requests, movies=prefilter_lookup_table(movies, requests, ITEM.keys)
            )
            .groupBy(requests.columns)
            .agg(
                F.avg(self.prediction(fall_back=True)).alias("prediction"),
                (F.count("user_effect") > 0).alias("user_known"),
                (F.count("item_effect") > 0).alias("item_known"),
            )
        )

    def narrowed_to(self, batch: DataFrame) -> "EffectModel":
        """Prefilter the id tables for cheaper joins to a small batch, with the same predictions."""
        id_tables = {
            f: prefilter_lookup_table(table, batch, f.keys)
            for f, table in self.tables.items()
            if f.is_id
        }
        return replace(self, tables={**self.tables, **id_tables})

    def only(self, *factors: Factor) -> "EffectModel":
        """Return a copy of the model restricted to ``factors``, without refitting."""
        return replace(self, tables={factor: self.tables[factor] for factor in factors})

    def coefficients(self) -> DataFrame:
        """Return all effects in one table, with levels as strings and the mean as factor ``mu``."""
        mean_df = literal_table(
            self._spark,
            [("mu", None, self.n_rows, self.mu)],
            "factor string, factor_level string, n_rows bigint, effect double",
        )
        effect_dfs = (
            table.select(F.lit(factor.name), _level_to_json(factor), "n_rows", "effect")
            for factor, table in self.tables.items()
        )
        return reduce(DataFrame.union, effect_dfs, mean_df)

    def save(self, folder: Folder, **metadata: Any) -> "EffectModel":
        """Publish the model and return the stored copy."""
        return EffectModel.load(
            publish(folder, self.named_tables(), **self.header(), **metadata)
        )

    def named_tables(self) -> dict[str, DataFrame | Bucketed]:
        """Return the effect tables in their storage layout, keyed by factor name."""
        return {
            factor.name: factor.for_storage(table)
            for factor, table in self.tables.items()
        }

    def header(self) -> dict[str, Any]:
        """Return the metadata stored alongside the tables, including the factor order."""
        factors = [asdict(factor) for factor in self.tables]
        return dict(
            mu=self.mu, n_rows=self.n_rows, shrinkage=self.shrinkage, factors=factors
        )

    @staticmethod
    def load(snapshot: Snapshot) -> "EffectModel":
        """Load a model from a snapshot published by :meth:`save`."""
        metadata = snapshot.notes
        factors = [
            Factor(f["name"], tuple(f["keys"]), f["coarse"])
            for f in metadata["factors"]
        ]
        tables = {factor: snapshot[factor.name] for factor in factors}
        return EffectModel(
            metadata["mu"], metadata["n_rows"], metadata["shrinkage"], tables
        )

    @property
    def _spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession


def _level_to_json(factor: Factor) -> Column:
    if len(factor.keys) == 1:
        return F.col(factor.keys[0]).cast("string")
    return F.to_json(F.struct(*factor.keys))
