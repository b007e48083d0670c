import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from reelscore.llm.reports import decontaminated_shards, shard_assignment
from reelscore.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_pandas


def select_shard(key, weights):
    key_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key), 42)
    seed = xxhash.xxh64_intdigest(struct.pack("<Q", key_hash), 42)

    def score(shard):
        bits = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12
        return -weights[shard] / math.log((bits + 0.5) / 2**52)

    return max(range(len(weights)), key=score)


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_assignment_matches_rendezvous_hashing(spark, sample_dir):
    docs = read_pandas(sample_dir, "documents")
    result_df = shard_assignment(spark, sample_dir)
    expected = [
        (
            n,
            len(text) + 16,
            zlib.crc32(text),
            "key",
            select_shard(n, [1] * 40),
            select_shard(n, [1] * 41),
        )
        for n, text in zip(docs.doc_id, docs.text.str.encode("utf-8"))
    ]
    assert to_multiset(result_df.drop("slot")) == to_multiset(expected)
    assert_contiguous_positions(result_df.collect())


def test_shard_sizes_match_weights_and_resharding_moves_minimal_records(spark):
    scenarios = {"before": [1, 2, 5], "grown": [1, 2, 5, 2], "retired": [1, 0, 5]}
    shards_df = spark.range(20_000).select(
        *(shard_for_key("id", scenarios[n]).alias(n) for n in scenarios)
    )
    assert not uses_python_udf(shards_df)
    rows = shards_df.collect()
    for name, weights in scenarios.items():
        sizes = Counter(row[name] for row in rows)
        fractions = [sizes[shard] / len(rows) for shard in range(len(weights))]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert all(row.grown in (row.before, 3) for row in rows)
    assert all((row.retired == row.before) == (row.before != 1) for row in rows)


def test_hot_keys_and_edge_case_rows_are_assigned_and_written(spark, table, folder):
    rows = [(5, "copy")] * 300 + [(None, text) for text in EDGE_CASE_TEXTS]
    rows += [(n, "") for n in range(100)] + [(2**63 - 1, random_text(1, 100_000))]
    docs_df = with_conflicting_columns(table(rows, DOCS_SCHEMA)).selectExpr(
        "*", "0 AS _id", "0 AS _from"
    )
    result_df = assign_shards(docs_df.selectExpr("*", "'old' AS slot"), [1, 1, 2])
    assert result_df.columns == [*docs_df.columns, "shard", "slot"]
    assert to_multiset(result_df.drop("shard", "slot")) == to_multiset(docs_df)

    write_shards(result_df, folder)
    stored_rows = spark.read.parquet(folder.path).collect()
    assert len(stored_rows) == len(rows)
    assert all(row.shard == select_shard(row.doc_id, [1, 1, 2]) for row in stored_rows)
    assert_contiguous_positions(stored_rows)


def test_exported_shards_keep_all_documents_and_remove_contamination(
    spark, table, tmp_path, folder
):
    benchmark_text = random_text(2, 12)
    clean_texts = {1: "Before: after.", 2: None, 3: "", None: "é"}
    docs_df = table(
        [
            *(
                clean_texts
                | {1: f"Before: {benchmark_text.upper()}, after.", 3: benchmark_text}
            ).items()
        ],
        DOCS_SCHEMA,
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    table([(7, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    shard_stats = decontaminated_shards(
        spark, str(tmp_path), folder.path, n_shards=3
    ).collect()
    stored_df = spark.read.parquet((folder / "shards").path)
    assert to_multiset(stored_df.select("doc_id", "text")) == to_multiset(
        clean_texts.items()
    )
    assert {row.shard: row.n_docs for row in shard_stats} == Counter(
        select_shard(n, [1] * 3) for n in clean_texts
    )
    assert sum(row.n_bytes for row in shard_stats) == 16


def test_empty_input_returns_no_rows(table):
    assert assign_shards(table([], DOCS_SCHEMA), [1, 1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [math.nan]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", weights)
