"""Streaming jobs that maintain running totals of the live ratings.

The tables store counts and sums, which can be merged in any order. Means, effects and errors are
derived at read time, so the totals can incorporate arbitrarily late events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscore import settings
from reelscore.functions.numbers import double_lit
from reelscore.functions.times import epoch_seconds, utc_date
from reelscore.models.effects import ITEM, USER, EffectModel
from reelscore.models.fitting import fit
from reelscore.operators.enrich import explode_by_genre
from reelscore.operators.merge import MergedTable, summing
from reelscore.operators.skew import prefilter_lookup_table
from reelscore.sources.daily import DailyTable
from reelscore.sources.snapshots import find_latest, get_latest, output_folder
from reelscore.sources.tables import SCHEMAS, literal_table, read_rated, read_table
from reelscore.streaming.feed import follow_ratings, is_late, received_day

# A longer gap between a user's consecutive ratings ends the session.
SESSION_GAP_SECONDS = 1800


def stream_item_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    shrinkage: float = settings.ITEM_SHRINKAGE,
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and regularized effect."""

    def summarize(ratings: DataFrame) -> DataFrame:
        return ratings.selectExpr("item_id", "1L AS n_rated", "rating AS total")

    table = MergedTable(
        output_folder(spark, output_dir) / "live_item_totals", summing(["item_id"])
    )
    table.create(summarize(read_rated(spark, data_dir)))

    item_totals = _maintain_running_totals(data_dir, table, summarize)
    global_mean = double_lit(
        item_totals.selectExpr("sum(total) / sum(n_rated)").first()[0]
    )
    total, n_rated = F.col("total"), F.col("n_rated")
    effect = (total - n_rated * global_mean) / (n_rated + shrinkage)
    return item_totals.select(
        "item_id",
        "n_rated",
        (total / n_rated).alias("mean_rating"),
        effect.alias("effect"),
    )


def stream_genre_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and average live ratings by day and genre; store those over a day late separately."""
    movies = read_table(spark, data_dir, "movies")

    def summarize(ratings: DataFrame) -> DataFrame:
        on_time = ratings.filter(~is_late())
        per_movie = on_time.groupBy(
            utc_date(F.col("rated_at")).alias("rated_on"), "item_id"
        ).agg(F.count("*").alias("n_rated"), F.sum("rating").alias("total"))
        per_genre = explode_by_genre(
            per_movie, prefilter_lookup_table(movies, ratings, ITEM.keys)
        )
        return per_genre.select("rated_on", "genre", "n_rated", "total")

    output = output_folder(spark, output_dir)
    table = MergedTable(output / "live_genre_totals", summing(["rated_on", "genre"]))
    late_ratings = DailyTable(output / "late_ratings", SCHEMAS["rating_feed"])
    daily_totals = _maintain_running_totals(data_dir, table, summarize, late_ratings)
    return daily_totals.selectExpr(
        "rated_on", "genre", "n_rated", "total / n_rated AS mean_rating"
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target: float = settings.TARGET_RMSE,
) -> DataFrame:
    """Score live ratings with a saved model and flag the days whose RMSE misses the target.

    The movie and user effects model is fitted on historical ratings during the first run only.
    """
    output = output_folder(spark, output_dir)
    if not find_latest(output / "monitored_model"):
        history = read_table(spark, data_dir, "ratings")
        fit(history, [ITEM, USER], settings.USER_SHRINKAGE).save(
            output / "monitored_model"
        )
    model = EffectModel.load(get_latest(output / "monitored_model"))

    def summarize(ratings: DataFrame) -> DataFrame:
        predictions = model.narrowed_to(ratings).predict(ratings)
        return predictions.select(
            utc_date(epoch_seconds("received_at")).alias("received_on"),
            F.expr("1L AS n_events"),
            F.isnotnull("prediction").cast("bigint").alias("n_scored"),
            F.expr("pow(rating - prediction, 2) AS squares"),
        )

    table = MergedTable(output / "live_error_totals", summing(["received_on"]))
    return (
        _maintain_running_totals(data_dir, table, summarize)
        .withColumn("rmse", F.sqrt(F.try_divide("squares", "n_scored")))
        .withColumn("target_met", F.col("rmse") < target)
        .drop("squares")
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's live ratings. A late event can extend a session or merge two.

    Ratings are pre-aggregated per user and 30-minute tumbling window, since no gap within a window
    can end a session. Even the most active user thus has at most 48 rows per day to sessionize.
    """

    def summarize(ratings: DataFrame) -> DataFrame:
        return ratings.selectExpr(
            "user_id",
            f"floor(rated_at / {SESSION_GAP_SECONDS}) AS stretch",
            "rated_at AS first_at",
            "rated_at AS last_at",
            "1L AS n_rated",
            "rating AS total",
        )

    merge_rule = summing(["user_id", "stretch"], first_at=F.min, last_at=F.max)
    table = MergedTable(
        output_folder(spark, output_dir) / "live_session_totals", merge_rule
    )
    half_hour_totals = _maintain_running_totals(data_dir, table, summarize)

    user_window = Window.partitionBy("user_id").orderBy("first_at")
    gap_seconds = F.col("first_at") - F.lag("last_at").over(user_window)
    sessions = (
        half_hour_totals.withColumn("starts_session", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("stretch", F.count_if("starts_session").over(user_window))
        .drop("starts_session")
    )
    return merge_rule.combine(sessions).selectExpr(
        "user_id", "first_at", "last_at", "n_rated", "total / n_rated AS mean_rating"
    )


def _maintain_running_totals(
    data_dir: str,
    table: MergedTable,
    summarize: Callable[[DataFrame], DataFrame],
    late_ratings: DailyTable | None = None,
) -> DataFrame:
    """Merge a summary of each micro-batch of new ratings into ``table`` and return all totals."""

    def process_batch(ratings: DataFrame, batch_id: int) -> None:
        table.merge(summarize(ratings), batch_id)
        if late_ratings:
            late_ratings.append(ratings.filter(is_late()), received_day(), batch_id)

    follow_ratings(data_dir, table.folder, process_batch)
    if table.exists():
        return table.read()
    return summarize(literal_table(table.folder.spark, [], SCHEMAS["rating_feed"]))
