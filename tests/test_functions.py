import datetime
import math

from pyspark.sql import functions as F

from reelscore.functions import catalog, numbers
from reelscore.functions.sql_text import doubles_sql


def test_year_extraction_and_stripping_use_different_patterns(table):
    cases = {
        "2001 Nights (1968)": (1968, "2001 Nights"),
        "Vie (La Vie) (2003)": (2003, "Vie (La Vie)"),
        "Echo (1984) (1956)": (1984, "Echo (1956)"),
        "Tight(1999)": (1999, "Tight(1999)"),
        "Glued(1970) spaced (1980) ": (1970, "Glued(1970) spaced "),
        "No-break (1999)": (1999, "No-break (1999)"),
        "Two\nlines (1961)": (1961, "Two\nlines"),
        "Wide (１９９９)": (None, "Wide (１９９９)"),
        "Span (1990-1995) (19999)": (None, "Span (1990-1995) (19999)"),
        " (0007)": (7, ""),
        "": (None, ""),
        None: (None, None),
    }
    titles_df = table([(title,) for title in cases], "title string")
    actual = titles_df.select(
        "title", catalog.release_year(), catalog.strip_title_year()
    ).collect()
    assert {
        title: (year, stripped_title) for title, year, stripped_title in actual
    } == cases


def test_split_genres_keeps_raw_values_and_genre_labels_deduplicates(table):
    genres_df = table([("a||b|a",), ("",), (None,)], "genres string")
    result_df = genres_df.select(
        catalog.split_genres(),
        catalog.genre_row_count(catalog.split_genres()),
        catalog.genre_labels(),
    )
    assert result_df.collect() == [
        (["a", "", "b", "a"], 4, ["a", "b"]),
        ([""], 1, []),
        (None, 1, []),
    ]


def test_rmse_skips_nulls_and_strict_rmse_propagates_them(table):
    errors_df = table([(1.0,), (None,)], "error double")
    result_df = errors_df.agg(
        numbers.rmse(F.col("error")), numbers.strict_rmse(F.col("error"))
    )
    assert result_df.first() == (1.0, None)


def test_out_of_range_values_are_nulled_or_clipped(table):
    values_df = table([(0.5,), (1.0,), (3.0,), (3.5,), (None,)], "x double")
    result_df = values_df.select(
        numbers.null_if_out_of_range("x", (1, 3)), numbers.clip(F.col("x"), (1, 3))
    )
    assert result_df.collect() == [(None, 1), (1, 1), (3, 3), (None, 3), (None, 2)]


def test_doubles_round_trip_through_sql_literals(spark):
    values = [0.1 + 0.2, -1e-300, math.inf, None]
    assert spark.range(1).selectExpr(doubles_sql(values)).first()[0] == values
