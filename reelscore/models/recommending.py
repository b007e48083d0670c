"""Top-k recommendations of unrated movies for each user under the additive model.

An additive model ranks movies identically for all users, so nearly everyone is served from a short
head (the top ``head_items``) of the global ranking. For users who have seen almost all of the head,
the ranking is scanned only as deep as needed. This avoids a cross join of users and movies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.numbers import round_for_comparison, double_lit
from reelscore.models.effects import USER, EffectModel
from reelscore.operators.enrich import movie_attributes
from reelscore.operators.ranking import explode_sequence, number_rows, top_per_group
from reelscore.operators.skew import lookup_join
from reelscore.sources.scratch import materialize, materialize_with_totals
from reelscore.sources.tables import literal_table

HEAD_ITEMS = 256


def recommend_by_effects(
    model: EffectModel,
    movies: DataFrame,
    seen: DataFrame,
    k: int,
    head_items: int = HEAD_ITEMS,
) -> DataFrame:
    """Recommend the top ``k`` catalogue movies not in ``seen`` for each user in the model.

    Returns ``user_id``, ``place``, ``item_id`` and the unclipped ``prediction``.
    """
    recs = recommend_by_item_score(
        model.tables[USER], _compute_item_scores(model, movies), seen, k, head_items
    )
    prediction = double_lit(model.mu) + F.col("effect") + F.col("merit")
    return recs.select("user_id", "place", "item_id", prediction.alias("prediction"))


def recommend_by_item_score(
    users: DataFrame,
    item_scores: DataFrame,
    seen: DataFrame,
    k: int,
    head_items: int = HEAD_ITEMS,
) -> DataFrame:
    """Join users to their top ``k`` unseen items, adding ``place``, ``item_id`` and ``merit``."""
    seen = seen.select("user_id", "item_id")
    output_cols = [*users.columns, "place", "item_id", "merit"]
    sort_cols = [round_for_comparison("merit").desc(), "item_id"]
    top_items = item_scores.orderBy(*sort_cols).limit(head_items).collect()
    head = literal_table(
        seen.sparkSession,
        ((rank, *row) for rank, row in enumerate(top_items, start=1)),
        "rank int, item_id bigint, merit double",
    )

    exceeds_head = (F.array_max("ranks") > head_items) & F.lit(
        len(top_items) == head_items
    )
    users, totals = materialize_with_totals(
        _first_unseen_ranks(users, head, seen, k),
        n_run_out=F.count(F.when(exceeds_head, 1)),
    )
    recs = (
        users.filter(~exceeds_head)
        .select("*", F.posexplode("ranks").alias("position", "rank"))
        .withColumn("place", F.col("position") + 1)
        .join(F.broadcast(head), "rank")
        .select(output_cols)
    )
    if totals["n_run_out"]:
        ranking = number_rows(item_scores, *sort_cols).rows.withColumnRenamed(
            "place", "rank"
        )
        fallback_users = materialize(users.filter(exceeds_head).drop("ranks"))
        recs = recs.union(
            _scan_beyond_head(fallback_users, ranking, seen, k).select(output_cols)
        )
    return recs


def _compute_item_scores(model: EffectModel, movies: DataFrame) -> DataFrame:
    """Score each movie as the sum of its non-user effects, averaged over its genres."""
    item_model = model.only(*(factor for factor in model.tables if factor != USER))
    movie_genres = movie_attributes(movies).withColumn(
        "genre", F.explode_outer("genre_pieces")
    )
    score = sum(F.zeroifnull(f"{factor.name}_effect") for factor in item_model.tables)
    return (
        item_model.with_effects(movie_genres)
        .groupBy("item_id")
        .agg(F.avg(score).alias("merit"))
    )


def _first_unseen_ranks(
    users: DataFrame, head: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Add each user's first ``k`` unseen ``ranks``, treating ranks beyond the head as unseen."""
    seen_ranks = (
        seen.join(F.broadcast(head), "item_id")
        .groupBy("user_id")
        .agg(F.collect_set("rank").alias("seen"))
    )
    unseen_ranks = F.expr(
        f"slice(array_except(sequence(1, size(seen) + {k}), seen), 1, {k})"
    )
    return (
        users.join(seen_ranks, "user_id", "left")
        .withColumn("seen", F.coalesce("seen", F.array()))
        .select(*users.columns, unseen_ranks.alias("ranks"))
    )


def _scan_beyond_head(
    users: DataFrame, ranking: DataFrame, seen: DataFrame, k: int
) -> DataFrame:
    """Return each user's top ``k`` unseen movies from the full ranking.

    For a user who has seen ``n`` movies, only the first ``n + k`` ranks need to be scanned.
    """
    seen = materialize(lookup_join(seen, users, "user_id", "left_semi").distinct())
    seen_counts = users.join(seen.groupBy("user_id").count(), "user_id", "left")
    candidate_ranks = explode_sequence(seen_counts, F.zeroifnull("count") + k, "rank")
    unseen = lookup_join(candidate_ranks, ranking, "rank", "inner").join(
        seen, ["user_id", "item_id"], "left_anti"
    )
    return top_per_group(unseen, ["user_id"], ["rank"], k)
