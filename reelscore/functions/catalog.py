"""Column expressions for parsing movie titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A release year is exactly four ASCII digits in parentheses; genres are pipe-delimited.
YEAR_PATTERN = r"\(([0-9]{4})\)"
GENRE_SEPARATOR_PATTERN = r"\|"


def release_year(title: Column | str = "title") -> Column:
    """Extract the first parenthesised year from a title, or null if there is none."""
    return F.regexp_extract(title, YEAR_PATTERN, 1).try_cast("int")


def strip_title_year(title: Column | str = "title") -> Column:
    """Remove the first occurrence of " (YYYY)" from a title, including the leading space."""
    return F.array_join(F.split(title, " " + YEAR_PATTERN, 2), "")


def split_genres(genres: Column | str = "genres") -> Column:
    """Split a genre list, keeping empty and duplicate entries. Null input returns null."""
    return F.split(genres, GENRE_SEPARATOR_PATTERN)


def genre_row_count(genre_array: Column | str = "genre_pieces") -> Column:
    """Count the rows a rating produces when exploded by genre; 1 if the genre list is null."""
    return F.coalesce(F.array_size(genre_array), F.lit(1))


def genre_labels(genres: Column | str = "genres") -> Column:
    """Return the distinct, non-empty genres, or an empty array if the genre list is null."""
    return F.array_distinct(
        F.array_remove(split_genres(F.coalesce(genres, F.lit(""))), "")
    )
