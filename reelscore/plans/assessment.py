"""Evaluation and error analysis jobs for the additive models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore import settings
from reelscore.functions.numbers import rmse
from reelscore.functions.times import rating_date
from reelscore.models.effects import ITEM, STANDARD_FACTORS, USER
from reelscore.models.evaluation import (
    bootstrap_rmse,
    errors_by_overlap,
    grid_errors,
    ndcg,
    paired_gains,
)
from reelscore.models.fitting import fit, fit_grid
from reelscore.models.walk_forward import walk_forward
from reelscore.operators.enrich import explode_by_genre
from reelscore.operators.skew import HotKeys, apply_bloom_filter
from reelscore.plans.sizing import sized_to_input
from reelscore.plans.study import (
    METHODS,
    Study,
    fit_history_model,
    load_model,
    results_table,
)
from reelscore.sources.scratch import releases_scratch
from reelscore.sources.snapshots import output_folder, publish
from reelscore.sources.tables import read_rated, read_table, read_tables


@sized_to_input
@releases_scratch
def leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = settings.SEED,
    splits_dir: str = "",
) -> DataFrame:
    """Publish the test RMSE of nine models, along with the target and final validation RMSE."""
    shrinkages = sorted({shrinkage for *_, shrinkage in METHODS})
    errors = Study.load(spark, data_dir, seed, splits_dir).errors(
        shrinkages, validate=True
    )
    folder = output_folder(spark, output_dir) / "leaderboard"
    return publish(folder, {"results": results_table(errors)})["results"]


@sized_to_input
def validation_rmse(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = settings.FINAL_SHRINKAGE,
    seed: int = settings.SEED,
    splits_dir: str = "",
    model_dir: str = "",
) -> DataFrame:
    """Evaluate the final model on the held-out validation set against the target RMSE."""
    study = Study.load(spark, data_dir, seed, splits_dir)
    model = load_model(spark, model_dir) if model_dir else study.fit_final(shrinkage)
    return study.validate(model).withColumn(
        "target_met", F.col("rmse") < settings.TARGET_RMSE
    )


@sized_to_input
def split_leakage_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = settings.FINAL_SHRINKAGE,
    seed: int = settings.SEED,
    splits_dir: str = "",
) -> DataFrame:
    """Compare RMSE for test rows with and without a genre-exploded copy in the training set."""
    study = Study.load(spark, data_dir, seed, splits_dir)
    train, test = study.tuning
    join_keys = study.ratings.columns
    predictions = study.fit_final(shrinkage).predict(test, hot_keys=study.hot_keys)
    return errors_by_overlap(
        predictions, apply_bloom_filter(train, test, join_keys), join_keys, "leaked"
    )


def probe_rmse(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.FINAL_SHRINKAGE
) -> DataFrame:
    """Fit the models of depth 0 to 4 on the full history and evaluate them on the probe set."""
    ratings, movies, probe = read_tables(
        spark, data_dir, "ratings", "movies", "probe_ratings"
    )
    grid = fit_grid(ratings, STANDARD_FACTORS, [shrinkage], movies)
    errors = grid_errors(
        grid, {"probe": explode_by_genre(probe, movies)}, hot_keys=HotKeys(probe)
    )
    return errors.select("depth", "n_rows", "n_scored", "rmse", "strict_rmse")


def factor_ablation(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.FINAL_SHRINKAGE
) -> DataFrame:
    """Measure each factor's contribution by refitting the final model without it.

    Dropping a factor is equivalent to infinite shrinkage, so the five fits run as a single grid.
    """
    ratings, movies, probe = read_tables(
        spark, data_dir, "ratings", "movies", "probe_ratings"
    )
    baseline = dict.fromkeys(STANDARD_FACTORS, shrinkage)
    variants = {
        "none": baseline,
        **{factor.name: {**baseline, factor: math.inf} for factor in baseline},
    }
    grid = fit_grid(ratings, STANDARD_FACTORS, list(variants.values()), movies)
    test_sets = {"probe": explode_by_genre(probe, movies)}
    errors = grid_errors(grid, test_sets, fall_back=True, hot_keys=HotKeys(probe))
    ablated_factor = F.lit(list(variants))[F.col("slot")].alias("left_out")
    return errors.filter(F.col("depth") == len(baseline)).select(ablated_factor, "rmse")


def factor_gains(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.FINAL_SHRINKAGE
) -> DataFrame:
    """Compute the reduction in probe RMSE from each added factor, with its standard error.

    The models' errors are highly correlated, so a paired gain is far more precise than either RMSE.
    """
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    model = fit_history_model(ratings, movies, shrinkage)
    errors = {
        name: model.only(*STANDARD_FACTORS[:depth]).prediction(fall_back=True)
        - F.col("rating")
        for depth, name in enumerate(
            ["mu", *(factor.name for factor in STANDARD_FACTORS)]
        )
    }
    probe = read_rated(spark, data_dir, "probe_ratings")
    probe_with_effects = model.with_effects(probe, movies=movies)
    return paired_gains(probe_with_effects, errors, "user_id").withColumnRenamed(
        "model", "added_factor"
    )


def temporal_backtest(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.USER_SHRINKAGE
) -> DataFrame:
    """Evaluate the movie and user model on each year after training it on all earlier years."""
    ratings = read_table(spark, data_dir, "ratings").withColumn(
        "period", F.year(rating_date())
    )
    return walk_forward(ratings, shrinkage).withColumnRenamed("period", "test_year")


@sized_to_input
def error_by_support(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.USER_SHRINKAGE
) -> DataFrame:
    """Break down the probe error by the number of training rows for the user and the movie.

    A band is the number of digits in the training row count, or 0 if there are no rows.
    """
    bands = [
        F.zeroifnull(F.length(F.col(f"{entity}_rows").cast("string"))).alias(
            f"{entity}_band"
        )
        for entity in ("user", "item")
    ]
    return (
        _scored_probe(spark, data_dir, shrinkage)
        .groupBy(*bands)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("error").alias("mean_error"),
            rmse(F.col("error")).alias("rmse"),
        )
    )


@sized_to_input
def prediction_calibration(
    spark: SparkSession, data_dir: str, *, shrinkage: float = settings.USER_SHRINKAGE
) -> DataFrame:
    """Compare predicted and actual ratings, binning predictions to the nearest half star."""
    return (
        _scored_probe(spark, data_dir, shrinkage)
        .groupBy(F.expr("floor(2 * prediction + 0.5) / 2 AS stars"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("rating").alias("mean_rating"),
            rmse(F.col("error")).alias("rmse"),
        )
    )


@sized_to_input
def rmse_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = settings.USER_SHRINKAGE,
    resamples: int = 200,
    seed: int = settings.SEED,
) -> DataFrame:
    """Estimate probe RMSE uncertainty by bootstrapping users, to distinguish gains from noise."""
    errors = _scored_probe(spark, data_dir, shrinkage)
    return bootstrap_rmse(errors, F.col("error"), "user_id", resamples, seed)


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    shrinkage: float = settings.ITEM_SHRINKAGE,
    places: int = 10,
) -> DataFrame:
    """Compute per-user NDCG for probe movies ranked by their regularized movie effects."""
    model = fit(read_table(spark, data_dir, "ratings"), [ITEM], shrinkage)
    scored_pairs = (
        model.with_effects(read_rated(spark, data_dir, "probe_ratings"))
        .groupBy("user_id", "item_id")
        .agg(
            F.avg("rating").alias("gain"),
            F.zeroifnull(F.max("item_effect")).alias("score"),
        )
    )
    return ndcg(scored_pairs, places)


def _scored_probe(spark: SparkSession, data_dir: str, shrinkage: float) -> DataFrame:
    """Add the movie and user model's effects, ``prediction`` and ``error`` to the probe set."""
    model = fit(read_table(spark, data_dir, "ratings"), [ITEM, USER], shrinkage)
    return (
        model.with_effects(read_rated(spark, data_dir, "probe_ratings"))
        .withColumn("prediction", model.prediction(fall_back=True))
        .withColumn("error", F.expr("prediction - rating"))
    )
