"""The standard experiment setup shared by the splitting, tuning and assessment jobs.

::

    ratings -+- 90% dev -- explode by genre -+- 80% train   model fitting
             |                               +- 20% test    model comparison and shrinkage tuning
             +- 10% validation                              one-time evaluation of the final model
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore import settings
from reelscore.models.effects import STANDARD_FACTORS, EffectModel
from reelscore.models.evaluation import error_summary, grid_errors, mark_best
from reelscore.models.fitting import EffectGrid, fit, fit_grid
from reelscore.operators.enrich import explode_by_genre
from reelscore.operators.rating_stats import RatingStats
from reelscore.operators.routing import Routing
from reelscore.operators.skew import HotKeys, estimate_bucket_count, fits_broadcast
from reelscore.operators.splits import (
    Split,
    rating_digest,
    split_sample,
    stratified_sample,
)
from reelscore.session import run_concurrently
from reelscore.sources.buckets import Bucketing
from reelscore.sources.folders import Folder
from reelscore.sources.snapshots import find_latest, get_latest
from reelscore.sources.tables import literal_table, read_table, read_tables

# Results table rows that follow the target row: (method, evaluation set, depth, shrinkage).
METHODS = (
    ("Global mean", "test", 0, 0.0),
    ("Movie", "test", 1, 0.0),
    ("Movie, shrunken", "test", 1, settings.ITEM_SHRINKAGE),
    ("Movie + user", "test", 2, 0.0),
    ("Movie + user, shrunken", "test", 2, settings.USER_SHRINKAGE),
    ("Movie + user + genre", "test", 3, 0.0),
    ("Movie + user + genre, shrunken", "test", 3, settings.GENRE_SHRINKAGE),
    ("Movie + user + genre + year", "test", 4, 0.0),
    ("Movie + user + genre + year, shrunken", "test", 4, settings.FINAL_SHRINKAGE),
    ("Final model on the validation rows", "validation", 4, settings.FINAL_SHRINKAGE),
)


class Study:
    """The splits of a rating table, each computed on first access."""

    def __init__(
        self, ratings: DataFrame, movies: DataFrame, seed: int = settings.SEED
    ):
        self.ratings = ratings
        self.movies = movies
        self.seed = seed
        self.hot_keys = HotKeys(ratings)
        self._grids: list[EffectGrid] = []

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        seed: int = settings.SEED,
        splits_dir: str = "",
    ) -> "Study":
        """Load a study from ``ratings`` and ``movies``, or from the splits in ``splits_dir``."""
        movies = read_table(spark, data_dir, "movies")
        if splits_dir:
            return StoredStudy(Folder(spark, splits_dir), movies, seed)
        return cls(read_table(spark, data_dir, "ratings"), movies, seed)

    @cached_property
    def holdout(self) -> Split:
        """The development and validation ratings."""
        return split_for_validation(self.ratings, self.seed)

    @cached_property
    def tuning(self) -> Split:
        """The train and test rows, exploded by genre."""
        columns = *self.ratings.columns, "genre", "release_year", "held"
        return split_sample(self._tuning_sample.select(*columns), return_unseen=False)

    @cached_property
    def train(self) -> DataFrame:
        """The training rows, available without computing the test set."""
        return self._tuning_sample.filter("NOT held")

    @cached_property
    def validation(self) -> DataFrame:
        """The validation rows, exploded by genre."""
        return self.expand(self.holdout.held)

    def expand(self, ratings: DataFrame) -> DataFrame:
        """Explode a subset of the study's ratings by genre."""
        return explode_by_genre(ratings, self.movies, hot_keys=self.hot_keys)

    def fit_final(self, shrinkage: float = settings.FINAL_SHRINKAGE) -> EffectModel:
        """Fit the four-effect model on the training set, reusing an earlier fit if available."""
        matching_grids = (grid for grid in self._grids if shrinkage in grid.shrinkages)
        return (next(matching_grids, None) or self._fit(self.train, [shrinkage])).model(
            shrinkage
        )

    def errors(
        self, shrinkages: Sequence[float], *, validate: bool = False
    ) -> DataFrame:
        """Fit the model grid and return its errors on ``test`` and, optionally, ``validation``."""
        train, hot_keys = self.train, self.hot_keys
        results = run_concurrently(
            train.sparkSession,
            {
                "grid": lambda: self._fit(train, shrinkages),
                "test": lambda: self.tuning.held,
                **({"validation": lambda: self.validation} if validate else {}),
            },
        )
        return grid_errors(results.pop("grid"), results, hot_keys=hot_keys)

    def validate(self, model: EffectModel) -> DataFrame:
        """Return one row of validation metrics: ``n_rows``, ``n_scored`` and ``rmse``."""
        predictions = model.predict(
            self.holdout.held, self.movies, hot_keys=self.hot_keys
        )
        return error_summary(predictions).drop("strict_rmse")

    def _fit(self, train: DataFrame, shrinkages: Sequence[float]) -> EffectGrid:
        layout_options = dict(hot_keys=self.hot_keys, stored_by=self._by_movie)
        self._grids.append(
            fit_grid(train, STANDARD_FACTORS, shrinkages, **layout_options)
        )
        return self._grids[-1]

    @cached_property
    def _by_movie(self) -> Routing | None:
        """The ``item_id`` partitioning to reuse if the catalogue join requires a shuffle."""
        if fits_broadcast(self.movies):
            return None
        return Routing(
            "item_id",
            estimate_bucket_count(self.ratings),
            self.hot_keys.test(["item_id"]),
        )

    @cached_property
    def _tuning_sample(self) -> DataFrame:
        dev, routing = self.holdout.kept, self._by_movie
        exploded = explode_by_genre(
            dev, self.movies, hot_keys=self.hot_keys, routing=routing
        )
        return _sample_test_rows(
            exploded, self.seed, "genre", bucketing=routing and routing.buckets
        )


class StoredStudy(Study):
    """A study loaded from published splits. The tuning split is computed if it is missing."""

    def __init__(self, folder: Folder, movies: DataFrame, seed: int):
        holdout = get_latest(folder / "holdout")
        self.holdout = Split(
            *(holdout[name].drop("title", "genres") for name in holdout.schemas)
        )
        super().__init__(self.holdout.kept.union(self.holdout.held), movies, seed)
        if tuning := find_latest(folder / "tuning"):
            self.tuning = Split(
                *(tuning[name].drop("title") for name in tuning.schemas)
            )
            self.train = self.tuning.kept
            self._by_movie = None


def load_model(spark: SparkSession, model_dir: str) -> EffectModel:
    """Load the latest additive model published in ``model_dir``."""
    return EffectModel.load(get_latest(Folder(spark, model_dir)))


def load_or_fit_model(
    spark: SparkSession, data_dir: str, shrinkage: float, model_dir: str = ""
) -> EffectModel:
    """Load the model from ``model_dir`` if given, otherwise fit one on all ratings."""
    if model_dir:
        return load_model(spark, model_dir)
    return fit_history_model(
        *read_tables(spark, data_dir, "ratings", "movies"), shrinkage
    )


def load_stats(
    spark: SparkSession, data_dir: str, table: str = "ratings"
) -> RatingStats:
    """Return statistics for a rating table joined to the catalogue."""
    return RatingStats.of(*read_tables(spark, data_dir, table, "movies"))


def fit_history_model(
    ratings: DataFrame, movies: DataFrame, shrinkage: float = settings.FINAL_SHRINKAGE
) -> EffectModel:
    """Fit the four-effect model on all ratings, exploded by genre."""
    return fit(ratings, STANDARD_FACTORS, shrinkage, movies)


def split_for_validation(ratings: DataFrame, seed: int) -> Split:
    """Hold out 10% of the ratings, moving those with an unseen user or movie back to dev."""
    sample = stratified_sample(
        ratings, settings.VALIDATION_SHARE, rating_digest("holdout", seed)
    )
    return split_sample(sample, return_unseen=True)


def split_for_tuning(dev: DataFrame, movies: DataFrame, seed: int) -> Split:
    """Hold out 20% of the genre-exploded rows, dropping those with an unseen user or movie.

    Rows from one rating can leak across train and test, which makes the test error optimistic.
    Year-stripped titles are joined along with the genres to avoid shuffling the exploded rows.
    """
    sample = _sample_test_rows(
        explode_by_genre(dev, movies, titles=True), seed, "genre"
    )
    split = split_sample(sample, return_unseen=False)
    return Split(
        *(df.select(*dev.columns, "title", "genre", "release_year") for df in split)
    )


def split_before_exploding(dev: DataFrame, seed: int) -> Split:
    """Split like :func:`split_for_tuning`, but before exploding by genre to prevent leakage."""
    return split_sample(_sample_test_rows(dev, seed), return_unseen=False)


def error_curves(errors: DataFrame) -> DataFrame:
    """Return a grid's errors for depths 1 to 4, flagging the best shrinkage at each depth."""
    curves = errors.filter("depth > 0").select(
        "depth", "lam", "n_scored", "rmse", "strict_rmse"
    )
    return mark_best(curves, ["lam"], within=["depth"])


def results_table(errors: DataFrame) -> DataFrame:
    """List the target RMSE and each method's errors, joined on test set, depth and shrinkage."""
    steps = literal_table(
        errors.sparkSession,
        [
            (0, "Target", None, None, None),
            *((n, *row) for n, row in enumerate(METHODS, start=1)),
        ],
        "step int, method string, test_set string, depth int, lam double",
    )
    metric_cols = (
        F.when(F.col("step") == 0, settings.TARGET_RMSE)
        .otherwise(F.col(name))
        .alias(name)
        for name in ("rmse", "strict_rmse")
    )
    joined = steps.join(F.broadcast(errors), ["test_set", "depth", "lam"], "left")
    return (
        joined.select("step", "method", *metric_cols)
        .coalesce(1)
        .sortWithinPartitions("step")
    )


def _sample_test_rows(
    dev: DataFrame, seed: int, *extra_hash_cols: str, bucketing: Bucketing | None = None
) -> DataFrame:
    digest = rating_digest("tune", seed, *extra_hash_cols)
    return stratified_sample(dev, settings.TEST_SHARE, digest, bucketing=bucketing)
