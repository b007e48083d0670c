"""Exploratory analysis jobs for the ratings: counts, rankings, histograms and trends."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore import settings
from reelscore.functions.catalog import release_year
from reelscore.functions.times import rating_date
from reelscore.operators.profile import combine_scalar_results
from reelscore.operators.ranking import number_rows
from reelscore.operators.rating_stats import RatingStats
from reelscore.operators.splits import Split
from reelscore.plans.study import Study, load_stats
from reelscore.session import run_concurrently
from reelscore.sources.scratch import releases_scratch
from reelscore.sources.snapshots import output_folder, publish
from reelscore.sources.tables import read_rated, read_table


def ratings_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and title of each rated movie."""
    return load_stats(spark, data_dir).per_item()


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by rating count."""
    return load_stats(spark, data_dir).per_user()


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each rating value, most frequent first."""
    return load_stats(spark, data_dir).rating_distribution()


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating."""
    return load_stats(spark, data_dir).user_means()


def heavy_users(
    spark: SparkSession, data_dir: str, *, threshold: int = settings.HEAVY_USER_RATINGS
) -> DataFrame:
    """List the users with more than ``threshold`` ratings."""
    return load_stats(spark, data_dir).users_above(threshold)


def light_users(
    spark: SparkSession, data_dir: str, *, threshold: int = settings.LIGHT_USER_RATINGS
) -> DataFrame:
    """List the users with fewer than ``threshold`` ratings."""
    return load_stats(spark, data_dir).users_below(threshold)


def top_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most rated movies and the most active users, including all ties."""
    return load_stats(spark, data_dir).extremes(largest=True)


def bottom_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the least rated movies and the least active users, including all ties."""
    return load_stats(spark, data_dir).extremes(largest=False)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by rating count, with each genre's mean rating rounded to two decimals."""
    return load_stats(spark, data_dir).genre_counts()


def genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating, and null out means outside the chart range."""
    return load_stats(spark, data_dir).genre_means(settings.GENRE_CHART_RANGE)


def year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and average the genre-exploded ratings per release year."""
    return load_stats(spark, data_dir).year_means(settings.YEAR_CHART_RANGE)


def year_trend_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a LOESS curve to the mean rating per release year, with its standard error."""
    return load_stats(spark, data_dir).year_trend(settings.YEAR_CHART_RANGE)


def hist_rating(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of all ratings."""
    return load_stats(spark, data_dir).rating_histogram(bins)


def hist_user_mean(spark: SparkSession, data_dir: str, *, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of mean ratings per user."""
    return load_stats(spark, data_dir).user_mean_histogram(bins)


def hist_item_count_log(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a log-scale histogram of rating counts per movie."""
    return load_stats(spark, data_dir).item_count_histogram(bins)


def hist_user_count_log(
    spark: SparkSession, data_dir: str, *, bins: int = 10
) -> DataFrame:
    """Compute a log-scale histogram of rating counts per user."""
    return load_stats(spark, data_dir).user_count_histogram(bins)


def movie_age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the ratings by the movie's age in years at the time of rating."""
    release_years = read_table(spark, data_dir, "movies").withColumn(
        "released", release_year()
    )
    return (
        read_rated(spark, data_dir)
        .groupBy("item_id", F.year(rating_date()).alias("rated_in"))
        .agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
        .join(release_years, "item_id", "left")
        .groupBy(F.expr("rated_in - released AS age_years"))
        .agg(
            F.sum("n").alias("n_rated"),
            F.count_distinct("item_id").alias("n_items"),
            F.expr("sum(total) / sum(n) AS mean_rating"),
        )
    )


def popularity_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating and cumulative share of ratings per movie popularity decile."""
    items = load_stats(spark, data_dir).items.select("item_id", "n_rated", "total")
    ranked, n_items = number_rows(
        items.filter("n_rated > 0"), F.desc("n_rated"), "item_id"
    )
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_rated").over(cumulative_window) / F.sum("n_rated").over(
        total_window
    )
    return (
        ranked.groupBy(
            F.expr(f"int(10 * (place - 1) div {max(n_items, 1)}) + 1 AS decile")
        )
        .agg(
            F.count("*").alias("n_items"),
            F.sum("n_rated").alias("n_rated"),
            F.expr("sum(total) / sum(n_rated) AS mean_rating"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


@releases_scratch
def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = settings.SEED,
    splits_dir: str = "",
) -> DataFrame:
    """Publish the exploration report for the development set and return its headline metrics."""
    study = Study.load(spark, data_dir, seed, splits_dir)
    tables = report_tables(study.holdout, study.movies)
    return publish(output_folder(spark, output_dir) / "exploration", tables)["headline"]


def report_tables(holdout: Split, movies: DataFrame) -> dict[str, DataFrame]:
    """Build the exploration report tables, keyed by name, from one shared set of aggregates."""
    dev = RatingStats.of(holdout.kept, movies).materialized()
    tables = run_concurrently(
        movies.sparkSession,
        {
            "column_summary": dev.column_summary,
            "shape": dev.shape,
            "preview": dev.preview,
            "most_rated": lambda: dev.extremes(largest=True),
            "least_rated": lambda: dev.extremes(largest=False),
            "heavy_users": lambda: dev.users_above(settings.HEAVY_USER_RATINGS),
            "light_users": lambda: dev.users_below(settings.LIGHT_USER_RATINGS),
            "rating_distribution": dev.rating_distribution,
            "rating_histogram": dev.rating_histogram,
            "user_mean_histogram": dev.user_mean_histogram,
            "item_count_histogram": dev.item_count_histogram,
            "user_count_histogram": dev.user_count_histogram,
            "genre_counts": dev.genre_counts,
            "genre_means": lambda: dev.genre_means(settings.GENRE_CHART_RANGE),
            "year_means": lambda: dev.year_means(settings.YEAR_CHART_RANGE),
            "year_trend": lambda: dev.year_trend(settings.YEAR_CHART_RANGE),
        },
    )
    return {
        "headline": _headline_metrics(
            dev, RatingStats.of(holdout.held, movies), tables
        ),
        **tables,
    }


def _headline_metrics(
    dev: RatingStats, validation: RatingStats, tables: dict[str, DataFrame]
) -> DataFrame:
    def get_most_frequent(table: str, column: str, alias: str) -> DataFrame:
        mode = F.min(F.struct(-F.col("n_ratings"), column))[column]
        return tables[table].filter(F.isnotnull(column)).agg(mode.alias(alias))

    n_ratings = F.col("n_ratings")
    return combine_scalar_results(
        dev.incomplete_rows().selectExpr(
            "n_rows AS n_dev", "n_incomplete > 0 AS dev_missing"
        ),
        validation.incomplete_rows().selectExpr(
            "n_rows AS n_validation", "n_incomplete > 0 AS validation_missing"
        ),
        dev.items.agg(
            F.expr("sum(total) / sum(n_rated) AS mean_rating"),
            F.count("*").alias("n_items"),
            F.count_if(n_ratings == 1).alias("n_single_items"),
        ),
        dev.users.agg(
            F.count("*").alias("n_users"),
            F.count_if(n_ratings > settings.HEAVY_USER_RATINGS).alias("n_heavy_users"),
            F.count_if(n_ratings < settings.LIGHT_USER_RATINGS).alias("n_light_users"),
        ),
        get_most_frequent("rating_distribution", "rating", "top_rating"),
        get_most_frequent("genre_counts", "genre", "top_genre"),
        get_most_frequent("year_means", "release_year", "top_year"),
    ).select(
        *("n_dev", "n_validation", "dev_missing", "validation_missing", "mean_rating"),
        *("n_items", "n_users", "n_single_items", "n_heavy_users", "n_light_users"),
        *("top_rating", "top_genre", "top_year"),
    )
