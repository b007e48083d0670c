"""Tests for partition sizing when the input is large relative to the session's parallelism."""

import re

import pytest

from reelscore.plans import assessment, assessment_sql, sizing, study
from reelscore.sources.folders import Folder
from reelscore.sources.tables import read_tables
from tests.support import assert_same_table, executed_plans, get_physical_plan, run_sql

N_TASKS = 11


@pytest.fixture
def count_as_large(spark, awkward_dir, monkeypatch):
    """Return a callable that lowers TASK_BYTES so the ratings need more tasks than cores."""
    n_tasks = max(N_TASKS, spark.sparkContext.defaultParallelism + 1)
    input_bytes = Folder(spark, f"{awkward_dir}/ratings.parquet").size()
    return (
        lambda: monkeypatch.setattr(sizing, "TASK_BYTES", input_bytes // n_tasks + 1)
        or n_tasks
    )


def test_large_input_raises_parallelism_only_during_job(
    spark, awkward_dir, count_as_large
):
    def get_settings():
        return [
            spark.conf.get(key)
            for key in (sizing.SHUFFLE_PARTITIONS_KEY, *sizing.TASK_SIZES)
        ]

    @sizing.sized_to_input
    def job(spark, data_dir):
        observed_settings.append(get_settings())
        return spark.range(10).selectExpr("id % 3 AS key").distinct()

    observed_settings = []
    original_settings = get_settings()
    job(spark, awkward_dir)
    n_tasks = count_as_large()
    assert len(job(spark, awkward_dir).inputFiles()) > 0
    assert observed_settings == [
        original_settings,
        [str(n_tasks), *[str(sizing.TASK_BYTES)] * 2],
    ]
    assert get_settings() == original_settings


def test_leakage_audit_shuffles_on_full_rating_key_once(
    spark, awkward_dir, no_broadcast
):
    audit_df = assessment.split_leakage_audit(spark, awkward_dir)
    shuffles = [
        line
        for line in get_physical_plan(audit_df).splitlines()
        if "Exchange hash" in line
    ]
    assert sum("rated_at" in line for line in shuffles) == 1
    assert_same_table(
        audit_df.toArrow(), run_sql(assessment_sql.SPLIT_LEAKAGE_AUDIT, awkward_dir)
    )


def assert_shuffle_partitions_scale(spark, data_dir, monkeypatch, job, reference_sql):
    """Assert that shuffle partitions scale with input size and results match the reference SQL."""
    n_tasks = max(N_TASKS, spark.sparkContext.defaultParallelism + 1)
    input_bytes = Folder(spark, f"{data_dir}/ratings.parquet").size()
    monkeypatch.setattr(sizing, "TASK_BYTES", input_bytes // n_tasks + 1)
    monkeypatch.setattr(sizing, "TASK_SIZES", ())
    with executed_plans(spark) as plans:
        actual = job(spark, data_dir).toArrow()
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", "".join(plans)
    )
    assert set(partition_counts) == {str(n_tasks)}
    assert_same_table(actual, run_sql(reference_sql, data_dir))


def test_validation_rmse_partitions_scale_with_input(spark, awkward_dir, monkeypatch):
    job = assessment.validation_rmse
    reference_sql = assessment_sql.VALIDATION_RMSE
    assert_shuffle_partitions_scale(spark, awkward_dir, monkeypatch, job, reference_sql)


def test_tuning_splits_include_titles_without_sort_merge_join(
    spark, awkward_dir, no_broadcast
):
    ratings, movies = read_tables(spark, awkward_dir, "ratings", "movies")
    for split_df in study.split_for_tuning(ratings, movies, 1):
        assert "title" in split_df.columns and "SortMergeJoin" not in get_physical_plan(
            split_df
        )


def test_error_by_support_partitions_scale_with_input(spark, awkward_dir, monkeypatch):
    job = assessment.error_by_support
    reference_sql = assessment_sql.ERROR_BY_SUPPORT
    assert_shuffle_partitions_scale(spark, awkward_dir, monkeypatch, job, reference_sql)
