"""Jobs that process a delivered text archive, including a resumable end-to-end analysis.

An archive is a folder with rating files under ``ratings/`` and catalogue files under ``movies/``.
"""

import logging
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore.models.effects import STANDARD_FACTORS, EffectModel
from reelscore.models.evaluation import error_summary, grid_errors
from reelscore.models.fitting import EffectGrid, fit_grid
from reelscore.operators.enrich import explode_by_genre, with_movies
from reelscore.operators.skew import lookup_join
from reelscore.operators.splits import Split
from reelscore.plans import study
from reelscore.plans.exploration import report_tables
from reelscore.session import run_concurrently
from reelscore.settings import FINAL_SHRINKAGE, SEED, SHRINKAGE_GRID
from reelscore.sources import text
from reelscore.sources.folders import Folder
from reelscore.sources.scratch import materialize, releases_scratch
from reelscore.sources.snapshots import Snapshot, find_latest, output_folder, publish
from reelscore.sources.tables import read_tables

logger = logging.getLogger(__name__)

RATING_COLUMNS = ["user_id", "item_id", "rating", "rated_at"]

Tables = dict[str, DataFrame]


def scan_ratings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the rating files into four typed columns; unparseable fields become null."""
    return text.parse_ratings(text.read_lines(spark, f"{archive_dir}/ratings"))


def scan_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the catalogue files into id, title and genres; extra text stays in the last field."""
    return text.parse_movies(text.read_lines(spark, f"{archive_dir}/movies"))


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid and invalid lines in each delivered rating file, by error type."""
    return summarize_delivery_quality(
        *read_tables(spark, data_dir, "rating_lines", "movie_lines")
    )


def summarize_delivery_quality(
    rating_lines: DataFrame, movie_lines: DataFrame
) -> DataFrame:
    """Count lines by ``file_name`` and ``outcome``, with each count's share of the file."""
    known_movies = (
        text.parse_movies(movie_lines)
        .selectExpr("item_id", "'ok' AS listed")
        .distinct()
    )
    outcome = F.coalesce("fault", "listed", F.lit("unknown_movie")).alias("outcome")
    file_line_count = F.sum("n_lines").over(Window.partitionBy("file_name"))
    return (
        lookup_join(text.classify_rating_lines(rating_lines), known_movies, "item_id")
        .groupBy("file_name", outcome)
        .agg(F.count("*").alias("n_lines"))
        .withColumn("share", F.col("n_lines") / file_line_count)
    )


@releases_scratch
def ingest_archive(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an archive into one validated, typed table of ratings with titles and genres.

    Also publishes the accepted catalogue and the rejected lines with their rejection reasons.
    """
    folder = output_folder(spark, output_dir) / "ingest"
    return publish(folder, _ingest(Folder(spark, archive_dir)))["ratings"]


@releases_scratch
def archive_to_leaderboard(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analysis end to end, from an archive's text files to the results table.

    Every stage publishes its tables, and downstream stages read only those. A rerun with the same
    ``output_dir`` reuses completed stages unless the archive has changed.
    """
    return _AnalysisRun(
        Folder(spark, archive_dir), output_folder(spark, output_dir)
    ).run()


def _ingest(archive: Folder) -> Tables:
    rating_lines = text.read_lines(archive.spark, f"{archive.path}/ratings")
    ratings = text.validate_ratings(rating_lines, materialize)
    movies = text.validate_movies(
        text.read_lines(archive.spark, f"{archive.path}/movies")
    )
    return {
        "ratings": with_movies(
            ratings.accepted.select(RATING_COLUMNS), movies.accepted
        ),
        "movies": movies.accepted,
        "rejected_ratings": ratings.rejected,
        "rejected_movies": movies.rejected,
    }


class _AnalysisRun:
    """A resumable run. A stage is complete when its snapshot matches the archive's fingerprint."""

    def __init__(self, archive: Folder, output: Folder):
        self._archive, self._output = archive, output
        self._source = [
            (archive / subdir).fingerprint() for subdir in ("ratings", "movies")
        ]

    def run(self) -> DataFrame:
        """Run all incomplete stages and return the results table."""
        self._stage("ingest", lambda: _ingest(self._archive))
        self._stage("holdout", self._hold_out)
        run_concurrently(
            self._output.spark, {"explore": self._explore, "model": self._model}
        )
        return self._finished("leaderboard")["results"]

    def _explore(self) -> None:
        self._stage("exploration", lambda: report_tables(self._holdout, self._movies))

    def _model(self) -> None:
        self._stage("tuning", self._split_for_tuning)
        self._stage("sweeps", self._sweep)
        if not self._finished("final_model"):
            model = self._grid.model(FINAL_SHRINKAGE)
            model.save(self._output / "final_model", source=self._source)
        self._stage("leaderboard", self._results)

    def _hold_out(self) -> Tables:
        ratings = self._finished("ingest")["ratings"].select(RATING_COLUMNS)
        splits = study.split_for_validation(ratings, SEED)
        dev, validation = (with_movies(split_df, self._movies) for split_df in splits)
        return {"dev": dev, "validation": validation}

    def _split_for_tuning(self) -> Tables:
        train, test = study.split_for_tuning(self._holdout.kept, self._movies, SEED)
        return {"train": train, "test": test}

    def _sweep(self) -> Tables:
        errors = materialize(
            grid_errors(self._grid, {"test": self._finished("tuning")["test"]})
        )
        return {"errors": errors, "curves": study.error_curves(errors)}

    def _results(self) -> Tables:
        model = EffectModel.load(self._finished("final_model"))
        predictions = model.predict(explode_by_genre(self._holdout.held, self._movies))
        validation_errors = error_summary(predictions).select(
            "*",
            F.lit("validation").alias("test_set"),
            F.lit(len(model.tables)).alias("depth"),
            F.lit(model.shrinkage).alias("lam"),
        )
        errors = (
            self._finished("sweeps")["errors"]
            .drop("slot")
            .unionByName(validation_errors)
        )
        return {"results": study.results_table(errors)}

    @cached_property
    def _grid(self) -> EffectGrid:
        return fit_grid(
            self._finished("tuning")["train"], STANDARD_FACTORS, SHRINKAGE_GRID
        )

    @cached_property
    def _movies(self) -> DataFrame:
        return self._finished("ingest")["movies"]

    @cached_property
    def _holdout(self) -> Split:
        snapshot = self._finished("holdout")
        return Split(
            *(snapshot[name].select(RATING_COLUMNS) for name in ("dev", "validation"))
        )

    def _stage(self, name: str, tables: Callable[[], Tables]) -> None:
        if self._finished(name):
            logger.info("reusing the finished stage %s", name)
        else:
            publish(self._output / name, tables(), source=self._source)

    def _finished(self, name: str) -> Snapshot | None:
        snapshot = find_latest(self._output / name)
        return (
            snapshot
            if snapshot and snapshot.notes.get("source") == self._source
            else None
        )
