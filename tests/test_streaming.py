"""Tests for streaming jobs with out-of-order input, restarts and replay of uncommitted batches."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from reelscore.streaming import outcomes, outcomes_sql, totals, totals_sql
from reelscore.streaming.ingest import stream_ingest_lines
from tests import awkward
from tests.awkward import DAY, MICROS, START_TIMESTAMP
from tests.support import (
    assert_same_table,
    delete_last_commit,
    to_multiset,
    run_sql,
    session_settings,
    write_lines,
    write_rows,
    write_tables,
)

TABLES = awkward.tables()
STREAMS = {
    totals.stream_item_effects: totals_sql.STREAM_ITEM_EFFECTS,
    totals.stream_genre_daily: totals_sql.STREAM_GENRE_DAILY,
    totals.stream_error_monitor: totals_sql.STREAM_ERROR_MONITOR,
    totals.stream_rating_sessions: totals_sql.STREAM_RATING_SESSIONS,
    outcomes.stream_request_outcomes: outcomes_sql.STREAM_REQUEST_OUTCOMES,
}


def make_event(event_id, rated_at, rating=4.0):
    return (event_id, 1, 1, rating, rated_at, False, rated_at * MICROS)


@pytest.fixture
def site(tmp_path):
    return Path(
        write_tables(
            tmp_path / "site", ratings=TABLES["ratings"], movies=TABLES["movies"]
        )
    )


@pytest.mark.parametrize("job", STREAMS)
def test_results_are_independent_of_batch_order_and_restarts(
    spark, site, awkward_dir, folder, job
):
    for batch_index in range(2):
        for name in ("rating_feed", "score_requests"):
            write_rows(
                site / f"{name}.parquet" / f"{batch_index}",
                name,
                TABLES[name][batch_index::2],
            )
        actual = job(spark, str(site), folder.path).toArrow()
        delete_last_commit(folder.path)
    assert_same_table(actual, run_sql(STREAMS[job], awkward_dir))


def test_small_batch_is_scored_correctly_against_large_model(spark, tmp_path):
    history = [(user, user % 9000, user % 7 / 2 + 1, 1) for user in range(30_000)]
    data_dir = write_tables(
        tmp_path, ratings=history, rating_feed=[make_event(1, START_TIMESTAMP)]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        actual = totals.stream_error_monitor(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(totals_sql.STREAM_ERROR_MONITOR, data_dir))


def test_late_event_merges_two_sessions(spark, site, folder):
    def process_batch(batch_name, events):
        write_rows(site / "rating_feed.parquet" / batch_name, "rating_feed", events)
        return sorted(
            totals.stream_rating_sessions(spark, str(site), folder.path).collect()
        )

    initial_sessions = process_batch(
        "first", [make_event(1, 100), make_event(2, 3700), make_event(3, 5501)]
    )
    assert [row.first_at for row in initial_sessions] == [100, 3700, 5501]
    merged_sessions = process_batch("second", [make_event(4, 1900, 1.0)])
    assert merged_sessions == [(1, 100, 3700, 3, 3.0), (1, 5501, 5501, 1, 4.0)]


def test_stored_outcomes_update_when_matching_rating_arrives_after_midnight(
    spark, site, folder
):
    def process_batch(batch_name, requests, events):
        write_rows(
            site / "score_requests.parquet" / batch_name, "score_requests", requests
        )
        write_rows(site / "rating_feed.parquet" / batch_name, "rating_feed", events)
        result_df = outcomes.stream_request_outcomes(spark, str(site), folder.path)
        delete_last_commit(folder.path)
        stored_rows = sorted(
            outcomes.RequestOutcomes(folder / "request_outcomes").read().collect()
        )
        assert stored_rows == sorted(result_df.collect())
        return stored_rows

    requests = [(1, 1, 1, START_TIMESTAMP - 600), (2, 1, 1, START_TIMESTAMP - 3600)]
    assert process_batch("a", requests, []) == [
        (1, None, None, None),
        (2, None, None, None),
    ]
    assert process_batch("b", [], [make_event(7, START_TIMESTAMP + 1)]) == [
        (1, 7, 4.0, 601),
        (2, None, None, None),
    ]


def count_written_rows(folder):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder.path).rglob("*.parquet")
    )


def test_input_lines_are_ingested_or_quarantined_exactly_once(spark, tmp_path, folder):
    # These lines are synthetic test data.
    lines_by_file = {
        "b.dat": ["1::2::3::4"] * 2 + [""],
        "a.dat": ["5::6::0.5::8", "5::6::7::8"],
    }
    # The second file arrives with a modification time one year earlier than the first.
    for mtime, (name, lines) in zip(
        (START_TIMESTAMP, START_TIMESTAMP - 365 * DAY), lines_by_file.items()
    ):
        write_lines(tmp_path / "ratings" / name, lines)
        os.utime(tmp_path / "ratings" / name, (mtime, mtime))
        accepted_rows = to_multiset(
            stream_ingest_lines(spark, str(tmp_path), folder.path)
        )
        delete_last_commit(folder.path)

    assert accepted_rows == to_multiset(
        [("b.dat", 1, 2, 3.0, 4)] * 2 + [("a.dat", 5, 6, 0.5, 8)]
    )
    quarantined_df = spark.read.parquet(f"{folder.path}/quarantined_lines/rows")
    expected = [("b.dat", "", "blank"), ("a.dat", "5::6::7::8", "off_scale")]
    assert to_multiset(quarantined_df) == to_multiset(expected)
