"""Tests for physical plan properties that affect scalability."""

import re

import pytest

from reelscore.plans import assessment, exploration, network, profiling
from tests.support import assert_same_table, executed_plans, get_physical_plan


def collect_job_plans(spark, job, data_dir) -> str:
    with executed_plans(spark) as plans:
        plans.append(get_physical_plan(job(spark, data_dir)))
    return "".join(plans)


def get_scanned_columns(plans: str) -> set[str]:
    scans = re.findall(r"FileScan parquet \[([^]]*)\](?!.*reelscore-scratch)", plans)
    return set(re.findall(r"(\w+)#", " ".join(scans)))


@pytest.mark.parametrize(
    "job, needed",
    [
        (profiling.table_shape, set()),
        (exploration.heavy_users, {"user_id"}),
        (exploration.rating_distribution, {"rating"}),
        (exploration.ratings_per_item, {"item_id", "title"}),
        (exploration.genre_counts, {"item_id", "rating", "genres"}),
        (profiling.approx_genre_audience, {"user_id", "item_id", "genres"}),
    ],
)
def test_jobs_scan_only_required_columns(spark, sample_dir, job, needed):
    assert get_scanned_columns(collect_job_plans(spark, job, sample_dir)) == needed


def test_ratings_are_aggregated_before_joining_movies(spark, sample_dir, no_broadcast):
    plan = collect_job_plans(spark, exploration.genre_means, sample_dir)
    below_join = plan[plan.index("SortMergeJoin") :]
    assert "partial_sum" in below_join and "Generate" not in below_join


@pytest.mark.parametrize("job", [assessment.error_by_support])
def test_unbounded_tables_do_not_require_broadcast(
    spark, sample_dir, no_broadcast, job
):
    assert "Broadcast" not in get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize("job", [exploration.ratings_per_user, network.rating_core])
def test_results_survive_loss_of_shuffle_outputs_and_cached_blocks(
    spark, sample_dir, job
):
    result_df = job(spark, sample_dir)
    expected = result_df.toArrow()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
    assert_same_table(result_df.toArrow(), expected)


def test_approximate_quartiles_preserve_scan_parallelism(spark, sample_dir):
    assert "Coalesce " not in get_physical_plan(
        profiling.approx_column_quartiles(spark, sample_dir)
    )


@pytest.mark.parametrize("job", [assessment.error_by_support])
def test_effect_lookups_use_shuffled_hash_join(spark, awkward_dir, no_broadcast, job):
    lookup_lines = [
        line
        for line in collect_job_plans(spark, job, awkward_dir).splitlines()
        if "_table_" in line
    ]
    assert any("ShuffledHashJoin" in line for line in lookup_lines)
    assert not any("SortMergeJoin" in line for line in lookup_lines)
