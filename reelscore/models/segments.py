"""User segmentation by genre preference, using k-means.

Genres are free text with unbounded cardinality, so vectors and centroids are stored in sparse long
format, with one row per non-zero entry.
"""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.catalog import genre_labels
from reelscore.functions.numbers import is_present
from reelscore.functions.sql_text import array_sql
from reelscore.operators.skew import (
    HotKeys,
    aggregate_after_shuffle,
    estimate_bucket_count,
    lookup_join,
)
from reelscore.sources.buckets import Bucketing
from reelscore.sources.scratch import materialize, materialize_with_totals

MAX_ITERATIONS = 100
# Clustering has converged when at most this fraction of users is closer to another centroid.
CONVERGENCE_FRACTION = 0.01
# Vectors whose squared distance is below this differ only by floating-point error.
SAME_VECTOR_TOLERANCE = 1e-24
# The initial k-means runs on a random projection with one dimension per bit of the genre hash.
PROJECTION_WIDTH = 64


class Segments(NamedTuple):
    """Each user's ``segment`` and centroid ``distance``, and each centroid's ``liking`` by genre."""

    members: DataFrame
    centres: DataFrame


def build_preference_vectors(
    ratings: DataFrame, movies: DataFrame, shrinkage: float, min_ratings: int
) -> DataFrame:
    """Compute ``liking`` per user and ``genre``: the shrunk deviation from the user's mean rating.

    Users with fewer than ``min_ratings`` ratings are dropped. The rest also get the empty genre,
    with a ``liking`` of 0, so each has at least one row. Ratings are exploded by genre only after
    the shuffle by user.
    """
    valid_ratings = ratings.filter(is_present("rating")).select(
        "user_id", "item_id", "rating"
    )
    labels = F.array_join(F.array_append(genre_labels(), ""), "|")
    movie_labels = movies.select("item_id", labels.alias("labels"))

    def get_user_stat(col_name: str) -> Column:
        return F.max(F.when(F.col("genre") == "", F.col(col_name))).over(
            Window.partitionBy("user_id")
        )

    preference = (
        F.col("n") * (F.col("mean") - get_user_stat("mean")) / (F.col("n") + shrinkage)
    )

    def aggregate_by_genre(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                "genre", F.explode(F.split(F.coalesce("labels", F.lit("")), r"\|"))
            )
            .groupBy("user_id", "genre")
            .agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
            .select(
                "user_id",
                "genre",
                preference.alias("liking"),
                get_user_stat("n").alias("n_rated"),
            )
            .filter(F.col("n_rated") >= min_ratings)
            .drop("n_rated")
        )

    hot_keys = HotKeys(valid_ratings)
    labelled_ratings = lookup_join(
        valid_ratings, movie_labels, "item_id", hot_keys=hot_keys, unsorted=True
    )
    return aggregate_after_shuffle(
        labelled_ratings, ["user_id"], aggregate_by_genre, hot_keys
    )


def find_segments(vectors: DataFrame, k: int, seed: int) -> Segments:
    """Cluster users into ``k`` segments, or one per distinct vector if there are fewer than ``k``.

    MLlib computes the initial assignments on a fixed-width projection. Later iterations use the
    full vectors: they recompute each centroid as the exact mean of its members, and seed a missing
    segment with the user farthest from their nearest centroid. The vectors are bucketed by user,
    so no iteration shuffles them.
    """
    vectors, totals = materialize_with_totals(vectors, n=F.count("*"))
    if not totals["n"]:
        empty_assignments = vectors.selectExpr(
            "user_id", "0 AS segment", "0D AS distance"
        )
        return Segments(
            empty_assignments, vectors.selectExpr("0 AS segment", "genre", "liking")
        )

    assignments = _cluster_projection(vectors, k, seed)
    hot_keys = HotKeys(vectors)
    buckets = Bucketing("user_id", estimate_bucket_count(vectors))
    vectors = materialize(buckets.arrange(vectors), bucketing=buckets)
    nearest = F.expr("int(array_position(squared, array_min(squared))) - 1")
    for _ in range(MAX_ITERATIONS):
        sizes = dict(sorted(assignments.groupBy("segment").count().collect()))
        contiguous_id = F.expr(f"int(array_position({array_sql(sizes)}, segment)) - 1")
        assigned_vectors = vectors.join(
            assignments.withColumn("segment", contiguous_id), "user_id"
        )
        centroids, distances = _compute_centroids_and_distances(
            assigned_vectors, list(sizes.values()), hot_keys
        )
        distances, totals = materialize_with_totals(
            distances,
            unsettled=F.avg((nearest != F.col("segment")).cast("int")),
            farthest=F.max(F.array_min("squared")),
            outlier=F.max_by("user_id", F.struct(F.array_min("squared"), "user_id")),
        )
        segment = nearest
        if len(sizes) < k and totals["farthest"] > SAME_VECTOR_TOLERANCE:
            segment = F.when(
                F.col("user_id") == totals["outlier"], len(sizes)
            ).otherwise(nearest)
        elif totals["unsettled"] <= CONVERGENCE_FRACTION:
            return Segments(
                distances.selectExpr(
                    "user_id", "segment", "sqrt(squared[segment]) AS distance"
                ),
                centroids.filter("genre != ''")
                .selectExpr("genre", "posexplode(centre) AS (segment, liking)")
                .select("segment", "genre", "liking"),
            )
        assignments = distances.select("user_id", segment.alias("segment"))
    raise RuntimeError(f"the segments did not settle within {MAX_ITERATIONS} passes")


def _cluster_projection(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    signs = (f"(2 * getbit(signs, {bit}) - 1)" for bit in range(PROJECTION_WIDTH))
    projection_sql = array_sql(
        f"sum(liking * {sign}) / sqrt({PROJECTION_WIDTH})" for sign in signs
    )
    projected = materialize(
        vectors.withColumn("signs", F.xxhash64("genre", F.lit(seed)))
        .groupBy("user_id")
        .agg(F.expr(projection_sql).alias("features"))
    ).withColumn("features", array_to_vector("features"))
    model = KMeans(k=k, seed=seed, maxIter=30, tol=0.002, predictionCol="segment").fit(
        projected
    )
    return materialize(model.transform(projected).select("user_id", "segment"))


def _compute_centroids_and_distances(
    assigned_vectors: DataFrame, sizes: list[int], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the centroids (``centre`` per genre) and each user's ``squared`` distances to them."""
    segments = range(len(sizes))
    means_sql = array_sql(
        f"sum(IF(segment = {s}, liking, 0)) / {sizes[s]}" for s in segments
    )
    squared_norms = [f"sum(centre[{s}] * centre[{s}])" for s in segments]
    nonzero_counts = [f"count_if(centre[{s}] != 0)" for s in segments]
    centroids, totals = materialize_with_totals(
        assigned_vectors.groupBy("genre").agg(F.expr(means_sql).alias("centre")),
        **{f"squares_{s}": F.expr(squared_norms[s]) for s in segments},
        **{f"filled_{s}": F.expr(nonzero_counts[s]) for s in segments},
    )

    def squared_distance(s: int) -> Column:
        # Any genres missing from the user's vector add the rest of the centroid's squared norm.
        has_missing_genres = F.expr(nonzero_counts[s]) < totals[f"filled_{s}"]
        remainder = F.greatest(
            totals[f"squares_{s}"] - F.expr(squared_norms[s]), F.lit(0.0)
        )
        return F.expr(f"sum(pow(liking - centre[{s}], 2))") + F.when(
            has_missing_genres, remainder
        ).otherwise(0)

    joined = lookup_join(
        assigned_vectors, centroids, "genre", hot_keys=hot_keys, tiny=True
    )
    squared_distances = F.array(*map(squared_distance, segments)).alias("squared")
    return centroids, joined.groupBy("user_id", "segment").agg(squared_distances)
