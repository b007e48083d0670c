"""Descriptive statistics for a ratings table."""

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.functions.catalog import split_genres, genre_row_count, release_year
from reelscore.functions.numbers import null_if_out_of_range, nan_to_null
from reelscore.operators import profile
from reelscore.operators.histogram import histogram
from reelscore.operators.ranking import top_k_by_count, number_rows
from reelscore.operators.smoothing import loess
from reelscore.session import run_concurrently
from reelscore.sources.scratch import materialize


@dataclass(frozen=True)
class RatingStats:
    """Statistics for ratings joined to the movie catalogue.

    Ratings are pre-aggregated per movie and per user into a row count (``n_ratings``), a count of
    non-missing ratings (``n_rated``) and their sum (``total``), and are also counted per rating
    value. The catalogue is joined to these aggregates rather than the raw ratings, so popular
    movies do not skew the join.
    """

    ratings: DataFrame
    movies: DataFrame
    items: DataFrame
    users: DataFrame
    values: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, movies: DataFrame) -> "RatingStats":
        """Build the statistics for ``ratings``; ``movies`` must have one row per ``item_id``."""
        rating = nan_to_null("rating")
        agg_exprs = [
            F.count("*").alias("n_ratings"),
            F.count(rating).alias("n_rated"),
            F.sum(rating).alias("total"),
        ]
        n_incomplete = F.count_if(profile.is_incomplete(ratings)).alias("n_incomplete")
        items = ratings.groupBy("item_id").agg(*agg_exprs, n_incomplete)
        users = ratings.groupBy("user_id").agg(*agg_exprs)
        value_counts = ratings.groupBy(rating.alias("rating")).agg(
            F.count("*").alias("n_ratings")
        )
        return cls(ratings, movies, items, users, value_counts)

    def materialized(self) -> "RatingStats":
        """Return a copy with the aggregates materialized for reuse across multiple statistics."""
        aggregates = {"items": self.items, "users": self.users, "values": self.values}
        write_jobs = {name: partial(materialize, df) for name, df in aggregates.items()}
        return replace(self, **run_concurrently(self.ratings.sparkSession, write_jobs))

    def shape(self) -> DataFrame:
        """Return the dimensions, column names and column types of the joined table."""
        return profile.shape(self.ratings, self._joined(self.ratings).schema)

    def preview(self) -> DataFrame:
        """Return the first six rows of the joined table."""
        preview_df = materialize(profile.preview(self.ratings))
        matched_movies = self.movies.join(
            F.broadcast(preview_df), "item_id", "left_semi"
        )
        return replace(self, movies=F.broadcast(matched_movies))._joined(preview_df)

    def column_summary(self) -> DataFrame:
        """Return the missing count, range, mean and exact quartiles of each joined column."""
        item_counts = self.items.select("item_id", F.col("n_ratings").alias("count"))
        return profile.summarize(self.ratings, self._joined(item_counts))

    def incomplete_rows(self) -> DataFrame:
        """Count all joined rows (``n_rows``) and those with a missing value (``n_incomplete``)."""
        movie_is_incomplete = profile.is_incomplete(self.movies, self._movie_columns)
        n_incomplete = F.when(movie_is_incomplete, F.col("n_ratings")).otherwise(
            F.col("n_incomplete")
        )
        return self._joined(self.items).agg(
            F.zeroifnull(F.sum("n_ratings")).alias("n_rows"),
            F.zeroifnull(F.sum(n_incomplete)).alias("n_incomplete"),
        )

    def overall(self) -> DataFrame:
        """Return a single row with the rating, item and user counts and the mean rating."""
        item_summary = self.items.agg(
            F.zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            F.count("*").alias("n_items"),
            _mean_rating(),
        )
        summary = profile.combine_scalar_results(
            item_summary, self.users.agg(F.count("*").alias("n_users"))
        )
        return summary.select("n_ratings", "n_items", "n_users", "mean_rating")

    def per_item(self) -> DataFrame:
        """Return the title and rating count of each rated movie."""
        return self._joined(self.items).select("item_id", "title", "n_ratings")

    def per_user(self) -> DataFrame:
        """Return each user's rating count and rank, most active first."""
        user_counts = self.users.select("user_id", "n_ratings")
        return number_rows(user_counts, F.desc("n_ratings"), "user_id").rows

    def user_means(self) -> DataFrame:
        """Return each user's mean rating."""
        mean = F.try_divide("total", "n_rated").alias("mean_rating")
        return self.users.select("user_id", "n_rated", mean)

    def users_above(self, threshold: int) -> DataFrame:
        """Return users with strictly more than ``threshold`` ratings."""
        return self.users.filter(F.col("n_ratings") > threshold).select(
            "user_id", "n_ratings"
        )

    def users_below(self, threshold: int) -> DataFrame:
        """Return users with strictly fewer than ``threshold`` ratings."""
        return self.users.filter(F.col("n_ratings") < threshold).select(
            "user_id", "n_ratings"
        )

    def extremes(self, *, largest: bool, n_items=5, n_titled=3, n_users=3) -> DataFrame:
        """Return top or bottom movies (with and without titles) and users by count, keeping ties."""

        def rank_entities(
            list_name: str, agg_df: DataFrame, id_col: str, k: int
        ) -> DataFrame:
            counts = agg_df.select(F.col(id_col).alias("entity_id"), "n_ratings")
            ranked_df = top_k_by_count(counts, "n_ratings", k, largest=largest)
            return ranked_df.withColumn("list_name", F.lit(list_name))

        titles = self.movies.select(F.col("item_id").alias("entity_id"), "title")
        return (
            rank_entities("titled_items", self.items, "item_id", n_titled)
            .join(titles, "entity_id", "left")
            .unionByName(
                rank_entities("items", self.items, "item_id", n_items),
                allowMissingColumns=True,
            )
            .unionByName(
                rank_entities("users", self.users, "user_id", n_users),
                allowMissingColumns=True,
            )
            .select("list_name", "entity_id", "title", "n_ratings", "place")
        )

    def rating_distribution(self) -> DataFrame:
        """Rank rating values by descending frequency; missing ratings are grouped in one row."""
        return _with_rank(self.values, F.desc("n_ratings"), F.asc_nulls_last("rating"))

    def rating_histogram(self, bins: int = 10) -> DataFrame:
        """Return a histogram of the ratings."""
        return histogram(
            self.values, "rating", bins, weight="n_ratings", count_name="n_ratings"
        )

    def user_mean_histogram(self, bins: int = 10) -> DataFrame:
        """Return a histogram of the mean rating per user."""
        return histogram(self.user_means(), "mean_rating", bins, count_name="n_users")

    def item_count_histogram(self, bins: int = 30) -> DataFrame:
        """Return a log-scale histogram of the rating count per movie."""
        return histogram(
            self.items, "n_ratings", bins, log_scale=True, count_name="n_items"
        )

    def user_count_histogram(self, bins: int = 10) -> DataFrame:
        """Return a log-scale histogram of the rating count per user."""
        return histogram(
            self.users, "n_ratings", bins, log_scale=True, count_name="n_users"
        )

    def genre_counts(self) -> DataFrame:
        """Rank genres by rating count, with mean ratings rounded half-even to two decimals."""
        genres = self._per_genre().withColumn("mean_rating", F.bround("mean_rating", 2))
        return _with_rank(genres, F.desc("n_ratings"), F.asc_nulls_last("genre"))

    def genre_means(self, chart_range: tuple[float, float]) -> DataFrame:
        """Rank genres by mean rating; ``shown_mean`` is null outside ``chart_range``."""
        genres = self._per_genre().withColumn(
            "shown_mean", null_if_out_of_range("mean_rating", chart_range)
        )
        return _with_rank(
            genres, F.desc_nulls_last("mean_rating"), F.asc_nulls_last("genre")
        )

    def year_means(self, chart_range: tuple[float, float]) -> DataFrame:
        """Return the rating count and mean per release year, counting each rating once per genre."""
        return (
            self._joined(self.items)
            .withColumn("copies", genre_row_count(split_genres()))
            .withColumns(
                {
                    c: F.col(c) * F.col("copies")
                    for c in ("n_ratings", "n_rated", "total")
                }
            )
            .groupBy(release_year().alias("release_year"))
            .agg(F.sum("n_ratings").alias("n_ratings"), _mean_rating())
            .withColumn("shown_mean", null_if_out_of_range("mean_rating", chart_range))
        )

    def year_trend(self, chart_range: tuple[float, float]) -> DataFrame:
        """Fit a LOESS curve to the yearly means that fall within ``chart_range``."""
        curve = loess(self.year_means(chart_range), "release_year", "shown_mean")
        return curve.withColumnRenamed("at", "at_year")

    def _per_genre(self) -> DataFrame:
        return (
            self._joined(self.items)
            .withColumn("genre", F.explode_outer(split_genres()))
            .groupBy("genre")
            .agg(F.sum("n_ratings").alias("n_ratings"), _mean_rating())
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        return df.join(self.movies, "item_id", "left").select(
            *df.columns, *self._movie_columns
        )

    @property
    def _movie_columns(self) -> list[str]:
        return [name for name in self.movies.columns if name != "item_id"]


def _mean_rating() -> Column:
    return F.try_divide(F.sum("total"), F.sum("n_rated")).alias("mean_rating")


def _with_rank(df: DataFrame, *order_by: Column) -> DataFrame:
    """Add an int rank, ``place``. Uses a distributed sort: free-text genres can number millions."""
    return number_rows(df, *order_by).rows.withColumn(
        "place", F.col("place").cast("int")
    )
