import pytest
from pyspark.sql import functions as F

from reelscore.operators import skew
from reelscore.operators.skew import (
    HotKeys,
    aggregate_after_shuffle,
    lookup_join,
    prefilter_lookup_table,
    apply_bloom_filter,
)
from reelscore.sources.scratch import materialize
from tests.support import to_multiset, get_physical_plan, session_settings

N_ROWS = 30_000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows are identical and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 > 1 THEN id % 1000 END AS key"
    return materialize(
        spark.range(0, N_ROWS, 1, 16).selectExpr(key_expr, "sign(id % 3) * id AS x")
    )


@pytest.fixture(scope="module")
def labels(spark):
    return materialize(
        spark.range(-1, 500).selectExpr("nullif(id, -1) AS key", "id AS label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_unsalted_join(
    rows, labels, no_broadcast, how, match_nulls
):
    result_df = lookup_join(rows, labels, "key", how, match_nulls=match_nulls)
    lookup_df = labels.withColumnRenamed("key", "other")
    expected_df = rows.join(
        lookup_df, F.expr("key <=> other" if match_nulls else "key = other"), how
    )
    assert "_salt" in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(expected_df.drop("other"))


def test_salting_distributes_duplicates_across_partitions(
    spark, rows, labels, no_broadcast
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            lookup_join(rows, labels, "key")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(count for _, count in partition_sizes) < N_ROWS / 4


def test_lookup_is_broadcast_only_if_under_threshold_or_marked_tiny(
    spark, rows, labels
):
    assert "Broadcast" in get_physical_plan(lookup_join(rows, labels, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_physical_plan(lookup_join(rows, labels, "key"))
        assert "Broadcast" in get_physical_plan(
            lookup_join(rows, labels, "key", tiny=True)
        )


def test_large_lookup_table_is_prefiltered_to_batch_keys(spark):
    lookup_df, batch_df = (materialize(spark.range(0, n, 1, 1)) for n in (N_ROWS, 3))
    assert prefilter_lookup_table(lookup_df, batch_df, ["id"]) is lookup_df
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert to_multiset(
            prefilter_lookup_table(lookup_df, batch_df, ["id"])
        ) == to_multiset(batch_df)


def test_uniform_distribution_has_no_hot_keys(spark):
    assert HotKeys(spark.range(N_ROWS)).test(["id"]) is None


def test_aggregate_after_shuffle_matches_direct_aggregation(rows):
    def sum_by_key(df):
        return df.groupBy("key").sum("x")

    result_df = aggregate_after_shuffle(rows, ["key"], sum_by_key, HotKeys(rows))
    assert "Union" in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(sum_by_key(rows))


def test_lookup_rejects_join_types_incompatible_with_salting(rows, labels):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, labels, "key", "full")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    large_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "id % 7 AS other"
    )
    small_df = large_df.filter("key IS NULL OR key % 10 = 0")
    filtered_df = apply_bloom_filter(large_df, small_df, ["key", "other"])
    assert small_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 10_100


def test_hash_join_falls_back_to_sort_merge_for_large_lookup_table(
    rows, labels, no_broadcast, monkeypatch
):
    hash_join_df = lookup_join(rows, labels, "key", unsorted=True)
    assert "ShuffledHashJoin" in get_physical_plan(
        hash_join_df
    ) and "Sort" not in get_physical_plan(hash_join_df)
    monkeypatch.setattr(skew, "HASHED_TASK_BYTES", 1)
    sort_merge_df = lookup_join(rows, labels, "key", unsorted=True)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert to_multiset(hash_join_df) == to_multiset(sort_merge_df)
