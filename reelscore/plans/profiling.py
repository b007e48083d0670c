"""Jobs that profile the size, completeness and data quality of the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.catalog import genre_labels, split_genres, release_year
from reelscore.operators.enrich import explode_by_genre
from reelscore.operators.sketches import (
    approximate_quartiles,
    approximate_distinct_counts,
    frequent_values,
)
from reelscore.operators.skew import lookup_join
from reelscore.plans.study import load_stats
from reelscore.sources.tables import read_table, read_tables


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six ratings by user, movie, rating and time, with titles and genres."""
    return load_stats(spark, data_dir).preview()


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, column names and column types of the joined rating table."""
    return load_stats(spark, data_dir).shape()


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every column of the joined rating table, with exact quartiles."""
    return load_stats(spark, data_dir).column_summary()


def missing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history and probe rows with missing values after joining the catalogue."""
    history, probe = (
        load_stats(spark, data_dir, table)
        .incomplete_rows()
        .withColumn("table_name", F.lit(table))
        for table in ("ratings", "probe_ratings")
    )
    return history.union(probe).selectExpr(
        "table_name", "n_incomplete > 0 AS any_missing", "n_incomplete"
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, distinct movies and users, and the global mean rating."""
    return load_stats(spark, data_dir).overall()


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalogue issues that distort genre and year effects, with affected rating counts.

    A movie can be ``unlisted`` or ``unrated``, have ``no_year`` or ``no_genre``, have an empty or
    duplicate genre alongside valid ones (``extra_piece``), or have a ``shared_title``.
    """
    stats = load_stats(spark, data_dir)
    duplicate_titles = (
        stats.movies.filter("title != ''").groupBy("title").count().filter("count > 1")
    )
    movie_checks = lookup_join(stats.movies, duplicate_titles, "title").select(
        "item_id",
        F.isnull(release_year()).alias("no_year"),
        F.array_size(genre_labels()).alias("n_labels"),
        F.array_size(split_genres()).alias("n_pieces"),
        F.isnotnull("count").alias("shared_title"),
    )
    rules = {
        "unlisted": "n_labels IS NULL",
        "unrated": "n_ratings IS NULL",
        "no_year": "no_year",
        "no_genre": "n_labels = 0",
        "extra_piece": "n_labels > 0 AND n_pieces > n_labels",
        "shared_title": "shared_title",
    }
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in rules.items())
    )
    return movie_checks.join(stats.items, "item_id", "full").select(
        "item_id",
        F.explode(F.array_compact(violations)).alias("problem"),
        F.zeroifnull("n_ratings").alias("n_ratings"),
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and movie counts per genre, with about 1% relative error."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    exploded = explode_by_genre(ratings.select("user_id", "item_id"), movies).drop(
        "release_year"
    )
    genre_counts = approximate_distinct_counts(exploded, "genre")
    return genre_counts.toDF("genre", "n_ratings", "approx_users", "approx_items")


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric rating columns in a single pass, with approximate quartiles."""
    return approximate_quartiles(read_table(spark, data_dir, "ratings"))


def approx_frequent_items(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Return approximate counts for movies and users with more than ``share`` of all ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    frequent = frequent_values(ratings, {"item": "item_id", "user": "user_id"}, share)
    return frequent.toDF("factor", "entity_id", "approx_ratings", "n_total")
