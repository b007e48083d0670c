"""Tests for the text archive pipeline. All input lines, valid or malformed, are synthetic."""

import gzip
from collections import Counter

import pytest

from reelscore.plans import archive
from reelscore.plans.assessment_sql import LEADERBOARD
from reelscore.plans.exploration_sql import (
    BOTTOM_WITH_TIES,
    GENRE_MEANS,
    HIST_USER_MEAN,
)
from reelscore.plans.profiling_sql import COLUMN_SUMMARY, PREVIEW_ROWS
from reelscore.plans.tuning_sql import LAMBDA_SWEEP
from reelscore.sources.snapshots import find_latest, iter_snapshots, get_latest
from reelscore.sources.text import read_lines, validate_ratings
from tests import awkward
from tests.support import (
    assert_same_table,
    to_multiset,
    run_sql,
    write_lines,
    write_tables,
)

TABLES = awkward.tables()


@pytest.fixture
def archive_dir(tmp_path):
    for subdir, table in (("ratings", "rating_lines"), ("movies", "movie_lines")):
        for file_name in dict(TABLES[table]):
            lines = (line for name, line in TABLES[table] if name == file_name)
            write_lines(tmp_path / "archive" / subdir / file_name, lines)
    return tmp_path / "archive"


def test_read_lines_preserves_file_names_across_formats(spark, tmp_path):
    write_lines(tmp_path / "week 1+2 (100%).dat", ["a", "", "é"], ending="\r\n")
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "b.dat.gz").write_bytes(gzip.compress(b"b"))
    expected = [("week 1+2 (100%).dat", line) for line in ("a", "", "é")] + [
        ("b.dat.gz", "b")
    ]
    assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(expected)


def test_scan_ratings_parses_malformed_fields_as_null(spark, tmp_path):
    cases = {
        " 1 :: -02 :: 7.25 :: 4 ::surplus": (1, -2, 7.25, 4),
        '"1"::２::3.::4.0': (None, None, None, None),
        f"{'9' * 18}::{'9' * 19}::NaN": (10**18 - 1, None, None, None),
        "1:::2::3\t::4 ": (1, None, None, None),
        "\t": (None, None, None, None),
    }
    write_lines(tmp_path / "ratings" / "r.dat", ["", "  ", *cases])
    assert to_multiset(archive.scan_ratings(spark, str(tmp_path))) == to_multiset(
        cases.values()
    )


def test_scan_items_keeps_extra_fields_and_pads_missing_fields(spark, tmp_path):
    cases = {
        '1::"Quoted" Tale, The (1995)::A': (1, '"Quoted" Tale, The (1995)', "A"),
        " 2 :: Short ": (2, " Short ", ""),
        "3::A::B::C": (3, "A", "B::C"),
        "x:::Part: Two::": (None, ":Part: Two", ""),
        "": (None, "", ""),
    }
    write_lines(tmp_path / "movies" / "m.dat", cases)
    assert to_multiset(archive.scan_items(spark, str(tmp_path))) == to_multiset(
        cases.values()
    )


def test_rejected_ratings_report_first_validation_error(table):
    expected_reasons = {
        "  ": "blank",
        "1::2::9": "field_count",
        "1::2::9::x": "bad_number",
        "1::2::5.5::4": "off_scale",
        "1::2::0.0::4": "off_scale",
        "1::2::3.5000000000000000000001::4": "off_scale",
    }
    lines = [
        ("f", line) for line in (*expected_reasons, "1::2::00.50::4", " 1 ::2::5.0::-4")
    ]
    valid_df, rejected_df = validate_ratings(
        table(lines, "file_name string, raw_line string")
    )
    assert dict(rejected_df.select("raw_line", "reason").collect()) == expected_reasons
    assert valid_df.collect() == [("f", 1, 2, 0.5, 4), ("f", 1, 2, 5.0, -4)]


def test_ingest_reconciles_line_counts_and_is_idempotent(spark, archive_dir, folder):
    first_run_df, rerun_df = (
        archive.ingest_archive(spark, str(archive_dir), folder.path) for _ in range(2)
    )
    assert to_multiset(first_run_df) == to_multiset(rerun_df)

    snapshot = get_latest(folder / "ingest")
    assert rerun_df.count() + snapshot["rejected_ratings"].count() == len(
        TABLES["rating_lines"]
    )
    reason_counts = dict(
        snapshot["rejected_movies"].groupBy("reason").sum("n_lines").collect()
    )
    assert snapshot["movies"].count() + sum(reason_counts.values()) == len(
        TABLES["movie_lines"]
    )
    assert (reason_counts["blank"], reason_counts["bad_id"]) == (4, 4)
    titles = dict(rerun_df.select("item_id", "title").distinct().collect())
    assert (titles[1], titles[awkward.UNLISTED_ITEM_ID]) == ("Zero first", None)


def test_interrupted_pipeline_resumes_with_correct_results(
    spark, archive_dir, folder, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive, "fit_grid", interrupt)
        archive.archive_to_leaderboard(spark, str(archive_dir), folder.path)
    assert find_latest(folder / "tuning") and not find_latest(folder / "sweeps")

    leaderboard_df = archive.archive_to_leaderboard(
        spark, str(archive_dir), folder.path
    )
    snapshot_counts = Counter(
        name for name in folder.names() for _ in iter_snapshots(folder / name)
    )
    stages = (
        "ingest",
        "holdout",
        "exploration",
        "tuning",
        "sweeps",
        "final_model",
        "leaderboard",
    )
    assert snapshot_counts == Counter(stages)

    def write_input_tables(name, ratings_df):
        movies = get_latest(folder / "ingest")["movies"].collect()
        return write_tables(
            tmp_path / name, ratings=ratings_df.collect(), movies=movies
        )

    ingested_dir = write_input_tables(
        "ingested", get_latest(folder / "ingest")["ratings"]
    )
    assert_same_table(leaderboard_df.toArrow(), run_sql(LEADERBOARD, ingested_dir))
    curves_df = get_latest(folder / "sweeps")["curves"]
    assert_same_table(curves_df.toArrow(), run_sql(LAMBDA_SWEEP, ingested_dir))

    dev_dir = write_input_tables("dev", get_latest(folder / "holdout")["dev"])
    report = get_latest(folder / "exploration")
    for name, query in {
        "column_summary": COLUMN_SUMMARY,
        "preview": PREVIEW_ROWS,
        "least_rated": BOTTOM_WITH_TIES,
        "genre_means": GENRE_MEANS,
        "user_mean_histogram": HIST_USER_MEAN,
    }.items():
        assert_same_table(report[name].toArrow(), run_sql(query, dev_dir))

    write_lines(archive_dir / "ratings" / "new.dat", ["1::2::3::4"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive.text, "validate_ratings", interrupt)
        archive.archive_to_leaderboard(spark, str(archive_dir), folder.path)


def test_modified_file_with_same_size_is_reingested(
    spark, tmp_path, folder, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def ingest_line(line):
        write_lines(tmp_path / "archive" / "ratings" / "r.dat", [line])
        with pytest.raises(InterruptedError):
            archive.archive_to_leaderboard(
                spark, str(tmp_path / "archive"), folder.path
            )
        return get_latest(folder / "ingest")["ratings"].collect()

    write_lines(tmp_path / "archive" / "movies" / "m.dat", ["2::Two::Saga"])
    monkeypatch.setattr(archive.study, "split_for_validation", interrupt)
    assert ingest_line("1::2::3::4") == [(1, 2, 3.0, 4, "Two", "Saga")]
    assert ingest_line("1::2::5::4") == [(1, 2, 5.0, 4, "Two", "Saga")]
