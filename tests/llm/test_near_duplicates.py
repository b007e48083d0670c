import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscore.llm import near_duplicates
from reelscore.llm.kernels.minmax import SimilarityConfig
from reelscore.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from reelscore.llm.reports import near_duplicate_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    to_string_array,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, read_pandas


def shingles(text, width):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def alike(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def reference_clusters(docs, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        if alike(shingle_sets[left], shingle_sets[right]):
            low, high = sorted((labels[left], labels[right]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in shingle_sets]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


@given(
    st.lists(st.text("abAÉé \n\x1f", max_size=24), min_size=1, max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None, database=None)
def test_hashed_set_sizes_and_similarity_match_exact_shingles(texts, width):
    config = SimilarityConfig(width)
    shingle_sets = [shingles(text, width) for text in texts]
    assert [
        len(hashes) for hashes in config.hashed_sets(to_string_array(texts))
    ] == list(map(len, shingle_sets))
    is_similar = config.are_alike(
        to_string_array(texts), to_string_array(texts[::-1])
    ).to_pylist()
    assert is_similar == list(map(alike, shingle_sets, shingle_sets[::-1]))


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(0)
    config = SimilarityConfig()
    estimates = []
    for _ in range(3000):
        union = rng.integers(0, 2**64, 3, np.uint64)
        left, right = config.signatures([union[:2], union[1:]])
        estimates.append(np.mean(left == right))
    minhash_variance = (1 / 3) * (2 / 3) / left.size
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.003)
    assert np.var(estimates) < 0.6 * minhash_variance


def test_pairs_at_exactly_the_threshold_share_a_bucket():
    config = SimilarityConfig(1)
    for seed in range(500):
        words = [f"{seed}x{n}" for n in range(10 * (1 + seed % 20))]
        tenth = len(words) // 10
        pair = to_string_array([" ".join(words[tenth:]), " ".join(words[:-tenth])])
        left, right = config.fingerprints(pair).field("buckets").to_pylist()
        assert set(left) & set(right)


def test_sketches_prune_most_false_positives_without_false_negatives():
    rng = random.Random(1)
    config = SimilarityConfig(2)
    # Text lengths straddle the threshold at which the sketch size doubles.
    texts = [
        apply_random_edits(
            random_text(0, rng.randint(230, 289)), rng.randrange(25), rng
        )
        for _ in range(80)
    ]
    shingle_sets = [shingles(text, 2) for text in texts]
    ids = list(range(len(texts)))
    sketch_columns = pa.RecordBatch.from_struct_array(
        config.sketches(to_string_array(texts))
    ).to_pydict()
    tile = pa.record_batch(
        {"doc_id": ids, "component": ids, "block": [0] * 80, **sketch_columns}
    )
    candidates = config.plausible_pairs(tile.to_struct_array(), quota=80)
    candidate_pairs = {
        tuple(sorted((doc_id, other)))
        for doc_id, others, _ in candidates
        for other in others
    }
    true_pairs = {
        pair for pair in combinations(ids, 2) if alike(*(shingle_sets[n] for n in pair))
    }
    assert len(true_pairs) > 50
    assert true_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        true_pairs
    )


def test_clusters_match_all_pairs_reference_on_sample(spark, sample_dir):
    docs = read_pandas(sample_dir, "documents")
    expected = reference_clusters(zip(docs.doc_id, docs.text), 2)
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_handles_transitive_matches_near_misses_and_edge_cases(table, no_broadcast):
    rng = random.Random(2)
    long_text = random_text(1, 60_000)
    words = random_text(2, 200).split()
    texts = [
        *(" ".join(words[start : start + 100]) for start in range(0, 100, 9)),
        *(
            apply_random_edits(random_text(3, 60), rng.randrange(1, 6), rng)
            for _ in range(60)
        ),
        *["a b c d e", "A b  c\nd e f", "a b c d e f g h", "É x", "é x"],
        *[long_text, long_text + " end", long_text[: len(long_text) // 2]],
        *EDGE_CASE_TEXTS * 2,
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    actual_df = find_near_duplicates(
        table(docs, DOCS_SCHEMA), SimilarityConfig(2), block_size=8
    )
    assert to_multiset(actual_df) == to_multiset(reference_clusters(docs, 2))


def test_tiled_comparison_finds_duplicates_when_bucket_hub_is_dissimilar(
    table, monkeypatch
):
    def assign_single_bucket(fingerprints_df):
        return fingerprints_df.selectExpr("doc_id", "0L AS bucket", "0L AS hub")

    monkeypatch.setattr(near_duplicates, "_shared_buckets", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "QUOTA", 2)
    rng = random.Random(3)
    texts = [
        "hub",
        *(
            apply_random_edits(random_text(n % 3, 80), rng.randrange(1, 5), rng)
            for n in range(45)
        ),
    ]
    docs = list(enumerate(texts))
    expected = reference_clusters(docs, 2)
    assert sum(is_kept for *_, is_kept in expected) < 20
    actual_df = find_near_duplicates(
        table(docs, DOCS_SCHEMA), SimilarityConfig(2), block_size=16
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_pruning_large_buckets_preserves_all_matches(table, monkeypatch):
    def assign_single_bucket(fingerprints_df):
        return fingerprints_df.selectExpr("doc_id", "0L AS bucket", "0L AS hub")

    monkeypatch.setattr(near_duplicates, "_shared_buckets", assign_single_bucket)
    monkeypatch.setattr(near_duplicates, "CROWD", 6)
    rng = random.Random(5)
    texts = ["hub"]
    texts += [
        apply_random_edits(random_text(n % 9, rng.randint(30, 40)), n % 4, rng)
        for n in range(90)
    ]
    # Add pairs exactly at the threshold, alternating between subset pairs and equal-sized sets.
    for n in range(1, 9):
        words = [f"{n}x{k}" for k in range(10 * n)]
        pair = (words, words[2 * n :]) if n % 2 else (words[n:], words[:-n])
        texts += map(" ".join, pair)
    docs = list(enumerate(texts))
    actual_df = find_near_duplicates(table(docs, DOCS_SCHEMA), SimilarityConfig(1))
    assert to_multiset(actual_df) == to_multiset(reference_clusters(docs, 1))


def test_templated_texts_avoid_quadratic_comparisons(table, monkeypatch):
    n_pairs = []
    original_name_partners = near_duplicates._name_partners

    def name_partners_spy(tiles_df, *args):
        n_pairs[-1] += tiles_df.selectExpr(
            "coalesce(sum(pow(size(members), 2)), 0) / 2"
        ).first()[0]
        return original_name_partners(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_name_partners", name_partners_spy)
    for n_texts in (2000, 8000):
        n_pairs.append(0)
        texts = [
            f"{random_text(-1, 150)} {random_text(n + 2, 50)}" for n in range(n_texts)
        ]
        duplicate_of = {n_texts + n: n for n in range(0, n_texts, 20)}
        docs = [
            *enumerate(texts),
            *(
                (n, texts[source_id] + " and so on")
                for n, source_id in duplicate_of.items()
            ),
        ]
        duplicates_df = find_near_duplicates(
            table(docs, DOCS_SCHEMA), SimilarityConfig(2)
        ).where("NOT kept")
        assert (
            dict(duplicates_df.select("doc_id", "component_id").collect())
            == duplicate_of
        )
    assert n_pairs[1] <= 5 * n_pairs[0] and n_pairs[1] < 0.01 * 8000**2 / 2


def test_keeps_one_row_per_cluster_and_preserves_columns(table):
    text = random_text(1, 200)
    other_text = random_text(2, 200)
    retained_rows = [
        (1, text),
        (4, other_text),
        (5, None),
        (6, None),
        (None, text),
        (None, text),
        (7, "a"),
    ]
    duplicate_rows = [
        (1, text),
        (2, text),
        (3, text + " more"),
        (3, text + " more"),
        (7, "b"),
    ]
    actual_df = drop_near_duplicates(
        with_conflicting_columns(table(duplicate_rows + retained_rows, DOCS_SCHEMA))
    )
    expected_df = with_conflicting_columns(table(retained_rows, DOCS_SCHEMA))
    assert actual_df.columns == expected_df.columns
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_empty_input_returns_no_rows(table):
    assert find_near_duplicates(table([], DOCS_SCHEMA)).collect() == []
