"""Stream-stream join of prediction requests with the ratings that follow them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.functions.times import day_number
from reelscore.operators.skew import apply_bloom_filter
from reelscore.session import run_concurrently
from reelscore.sources.daily import DailyTable, days_in
from reelscore.sources.folders import Folder
from reelscore.sources.scratch import materialize
from reelscore.sources.snapshots import output_folder
from reelscore.sources.tables import SCHEMAS, stream_table
from reelscore.streaming.feed import is_late, is_rating
from reelscore.streaming.sinks import catch_up, for_each_batch, interleave, strand

MATCH_WINDOW_SECONDS = 3600
JOIN_KEYS = ("user_id", "item_id")
RATING_SCHEMA = (
    "event_id bigint, user_id bigint, item_id bigint, rating double, rated_at bigint"
)
OUTCOME_SCHEMA = (
    "request_id bigint, event_id bigint, rating double, delay_seconds bigint"
)


def stream_request_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each prediction request to the user's ratings of that movie within the next hour.

    Read the stored result with :class:`RequestOutcomes`. Each unmatched request has one row with a
    null outcome, which is replaced once a match arrives in any later batch.
    """
    folder = output_folder(spark, output_dir) / "request_outcomes"
    outcomes = RequestOutcomes(folder)
    combined_stream = interleave(
        request=stream_table(spark, data_dir, "score_requests"),
        event=stream_table(spark, data_dir, "rating_feed").filter(
            is_rating() & ~is_late()
        ),
    )
    catch_up(for_each_batch(combined_stream, folder, outcomes.resolve))
    return outcomes.read()


class RequestOutcomes:
    """Requests, ratings and an outcome log, each partitioned by day. The stream is stateless.

    Each match is logged once, by the batch containing whichever side arrives last. A batch scans
    stored rows within an hour of its own, and joins and writes only those for its users and movies.
    """

    def __init__(self, folder: Folder):
        self._log = DailyTable(folder / "log", f"{OUTCOME_SCHEMA}, came_later boolean")
        self._requests = DailyTable(folder / "requests", SCHEMAS["score_requests"])
        self._ratings = DailyTable(folder / "ratings", RATING_SCHEMA)

    def read(self) -> DataFrame:
        """Return the outcomes as of the last completed batch."""
        log = self._log.read()
        is_match = F.isnotnull("event_id")
        unmatched = log.filter(~is_match).join(
            log.filter("came_later"), "request_id", "left_anti"
        )
        return log.filter(is_match).union(unmatched).drop("came_later")

    def resolve(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and its new outcomes. A retry performs only the missing writes."""
        batch_keys = batch.selectExpr(
            *(f"coalesce(request.{key}, event.{key}) AS {key}" for key in JOIN_KEYS),
            "coalesce(request.requested_at, event.rated_at) AS at",
        )
        start = F.col("at") - MATCH_WINDOW_SECONDS
        end = F.col("at") + MATCH_WINDOW_SECONDS
        days = days_in(
            batch_keys, F.explode(F.array(day_number(start), day_number(end)))
        )
        bounds = batch_keys.agg(F.min(start), F.max(end)).first()

        def read_candidates(table: DailyTable, time_col: str) -> DataFrame:
            df = table.read_days(days, before_batch=batch_id)
            return apply_bloom_filter(
                df.filter(F.col(time_col).between(*bounds)), batch_keys, JOIN_KEYS
            )

        requests = strand(batch, "request")
        old_ratings = read_candidates(self._ratings, "rated_at")
        ratings = strand(batch, "event").select(old_ratings.columns).distinct()
        ratings = materialize(ratings.join(old_ratings, "event_id", "left_anti"))
        initial = _join_requests_to_ratings(
            requests, ratings.union(old_ratings), "left"
        )
        updates = _join_requests_to_ratings(
            read_candidates(self._requests, "requested_at"), ratings, "inner"
        )
        outcomes = initial.withColumn("came_later", F.lit(False)).union(
            updates.select("*", F.lit(True))
        )

        request_day = day_number(F.col("requested_at"))
        rating_day = day_number(F.col("rated_at"))
        append_tasks = {
            "log": partial(self._log.append, outcomes, request_day, batch_id),
            "requests": partial(self._requests.append, requests, request_day, batch_id),
            "ratings": partial(self._ratings.append, ratings, rating_day, batch_id),
        }
        run_concurrently(batch.sparkSession, append_tasks)


def _join_requests_to_ratings(
    requests: DataFrame, ratings: DataFrame, how: str
) -> DataFrame:
    # Including the hour in the join key spreads a hot (user, movie) key across tasks, and limits
    # each rating's comparisons to requests from the same or the previous hour.
    left = requests.withColumn(
        "hour", F.floor(F.col("requested_at") / MATCH_WINDOW_SECONDS)
    )
    hour = F.floor(F.col("rated_at") / MATCH_WINDOW_SECONDS)
    right = ratings.withColumn("hour", F.explode(F.array(hour - 1, hour)))
    delay = F.col("rated_at") - F.col("requested_at")
    key_conditions = [left[key] == right[key] for key in (*JOIN_KEYS, "hour")]
    joined = left.join(
        right, [*key_conditions, delay.between(0, MATCH_WINDOW_SECONDS)], how
    )
    outcome_cols = "request_id", "event_id", "rating", delay.alias("delay_seconds")
    return joined.select(*outcome_cols, "requested_at")
