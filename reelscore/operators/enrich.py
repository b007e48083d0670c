"""Joins that enrich ratings with movie metadata or filter them against other ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.functions.catalog import split_genres, release_year, strip_title_year
from reelscore.operators.routing import Routing
from reelscore.operators.skew import HotKeys, lookup_join, apply_bloom_filter


def with_movies(
    ratings: DataFrame, movies: DataFrame, *, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``title`` and ``genres`` to each rating; both are null if no movie matches."""
    return lookup_join(ratings, movies, "item_id", hot_keys=hot_keys)


def movie_attributes(movies: DataFrame, *, titles: bool = False) -> DataFrame:
    """Parse ``genre_pieces``, ``release_year`` and, optionally, the title without its year."""
    return movies.select(
        "item_id",
        *([strip_title_year().alias("title")] if titles else []),
        split_genres().alias("genre_pieces"),
        release_year().alias("release_year"),
    )


def explode_by_genre(
    rows: DataFrame,
    movies: DataFrame,
    *,
    titles: bool = False,
    hot_keys: HotKeys | None = None,
    routing: Routing | None = None,
) -> DataFrame:
    """Explode each row by its movie's genres, adding ``genre`` and ``release_year``.

    A row with no matching movie or no genre list is kept once with a null genre. Titles and genre
    lists are parsed once per movie, not once per rating. If a ``routing`` of the movie IDs is
    given, the result includes its route column and is partitioned into its buckets.
    """
    attributes = movie_attributes(movies, titles=titles)
    if routing:
        bucketed = routing.buckets.arrange(routing.with_route(rows))
        return explode_genres(routing.join(bucketed, attributes))
    return explode_genres(lookup_join(rows, attributes, "item_id", hot_keys=hot_keys))


def explode_genres(rows: DataFrame) -> DataFrame:
    """Explode ``genre_pieces`` into ``genre``, which is null for a null or empty array."""
    genre = F.explode_outer("genre_pieces").alias("genre")
    return rows.select(
        [genre if name == "genre_pieces" else name for name in rows.columns]
    )


def filter_known_keys(
    rows: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key values all occur in ``history``, checking each key independently."""
    hot_keys = HotKeys(rows)
    for key in keys:
        known_keys = history.select(key).distinct()
        rows = lookup_join(
            rows, known_keys, key, "left_semi", match_nulls=True, hot_keys=hot_keys
        )
    return rows


def drop_existing_rows(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Drop rows already in ``history``, using a null-safe anti join on the shared columns."""
    join_keys = [column for column in rows.columns if column in history.columns]
    existing = apply_bloom_filter(history, rows, join_keys).select(join_keys).distinct()
    return lookup_join(rows, existing, join_keys, "left_anti", match_nulls=True)
