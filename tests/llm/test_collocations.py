import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelscore.llm import reports, reports_sql
from reelscore.llm.collocations import (
    count_phrases,
    score_collocations,
    top_collocations,
)
from reelscore.llm.kernels import ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import assert_same_table, executed_plans, to_multiset

DOCS_SCHEMA = "lang string, text string"


def split_segments(text):
    segments = re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text))
    return [
        words for segment in segments if (words := re.findall(r"[^\x20\x09]+", segment))
    ]


def reference_ngram_counts(docs, max_words=3):
    return Counter(
        ("und" if lang is None else lang, " ".join(words[start : start + length]))
        for lang, text in docs
        for words in split_segments(text)
        for length in range(1, max_words + 1)
        for start in range(len(words) - length + 1)
    )


def reference_ranking(docs, per_language, min_count, max_words=3):
    counts = reference_ngram_counts(docs, max_words)
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: n
            for (phrase_lang, phrase), n in counts.items()
            if phrase_lang == lang
        }
        n_words = sum(n for phrase, n in freqs.items() if " " not in phrase)
        candidates = {
            phrase: n for phrase, n in freqs.items() if " " in phrase and n >= min_count
        }
        scored = []
        for phrase, count in candidates.items():
            enclosing_counts = (
                n
                for p, n in candidates.items()
                if p != phrase and f" {phrase} " in f" {p} "
            )
            if 2 * max(enclosing_counts, default=0) < count:
                split_points = [match.start() for match in re.finditer(" ", phrase)]
                split_counts = [
                    (freqs[phrase[:pos]], freqs[phrase[pos + 1 :]])
                    for pos in split_points
                ]
                score, _, left, right = min(
                    (10**6 * count * count // (x * y), k, x, y)
                    for k, (x, y) in enumerate(split_counts)
                )
                scored.append((lang, phrase, count, left, right, score))
        scored.sort(key=lambda row: (-row[5], -row[2], row[1].encode()))
        yield from (
            (*row, rank, n_words)
            for rank, row in enumerate(scored[:per_language], start=1)
        )


def generate_docs():
    """Generate documents from a small vocabulary and varied separators so phrases repeat, overlap and tie."""
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "b",
        "New York",
        "É",
        "é",
        "￿",
        "😀",
        "x y",
        "ad hoc rule",
        "\x00",
    ]
    separators = [" "] * 8 + ["  ", "\t", ". ", " ,", "\n", "\x0b", "\r\n", "?!"]

    def generate_text(n_words):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(n_words)
        ).rstrip(" ")

    docs = [
        (rng.choice(["en", "en", "", "und", None]), generate_text(n % 40))
        for n in range(150)
    ]
    return (
        docs
        + docs[:9]
        + [("en", "la " * 3000), ("mute", " ."), *(("en", t) for t in EDGE_CASE_TEXTS)]
    )


@given(st.lists(st.text("aB é\t.?\n\x0c\x1f", max_size=12), max_size=4))
def test_normalize_emits_one_line_per_segment(texts):
    expected = "".join(
        " ".join(words) + "\n" for text in texts for words in split_segments(text)
    )
    assert (
        ngrams.normalize(to_string_array(["skipped", *texts])[1:]).tobytes().decode()
        == expected
    )


def test_phrases_are_unique_per_block_with_consistent_fingerprints():
    def get_fingerprints(text):
        block = ngrams.Block(pa.py_buffer(text))
        *_, bigrams = block.entries("en", len(text.split()), 2, ngrams.FINGERPRINT_BITS)
        phrases = block.phrases(bigrams.packed & ngrams.POINTER_MASK, 2).to_pylist()
        assert len(set(phrases)) == len(phrases)
        return dict(zip(phrases, bigrams.packed >> ngrams.POINTER_BITS))

    first = get_fingerprints(b"a b a b a b\n")
    second = get_fingerprints(b"c\nd d a b\n")
    assert first["a b"] == second["a b"] != first["b a"]
    assert set(second) == {"d d", "d a", "a b"}


@pytest.mark.parametrize("slice_words, slice_bytes", [(1, 3), (2, 1), (97, 50)])
def test_block_entries_are_independent_of_slice_size(
    monkeypatch, slice_words, slice_bytes
):
    data = ngrams.normalize(
        to_string_array([text for _, text in generate_docs()[:30]] + ["la " * 300])
    )

    def collect_entries():
        [(n_words, text)] = ngrams.split_into_blocks(data, ngrams.BLOCK_WORDS, 2)
        batches = ngrams.Block(pa.py_buffer(text)).entries(
            "en", n_words, 3, ngrams.FINGERPRINT_BITS
        )
        return [
            (batch.length, *entry)
            for batch in batches
            for entry in zip(batch.packed, batch.counts)
        ]

    single_slice_entries = collect_entries()
    monkeypatch.setattr(ngrams, "SLICE_WORDS", slice_words)
    monkeypatch.setattr(ngrams, "SLICE_BYTES", slice_bytes)
    assert collect_entries() == single_slice_entries


@pytest.mark.parametrize(
    "block_words, bits", [(2**21, 43), (2**21, 2), (7, 43), (50, 6)]
)
def test_counts_are_exact_across_blocks_and_despite_collisions(
    table, block_words, bits
):
    docs = generate_docs()
    phrases_df, _ = count_phrases(
        table(docs, DOCS_SCHEMA).repartition(3), 4, 3, block_words, bits
    )
    expected = [(*key, n) for key, n in reference_ngram_counts(docs).items() if n >= 4]
    assert to_multiset(phrases_df) == to_multiset(expected)


@pytest.mark.parametrize("per_language, max_words", [(2000, 3), (25, 4)])
def test_top_collocations_match_reference(table, monkeypatch, per_language, max_words):
    monkeypatch.setattr("reelscore.llm.collocations.BUCKET_ENTRIES", 1000)
    docs = generate_docs()
    docs_df = with_conflicting_columns(table(docs, DOCS_SCHEMA)).selectExpr(
        "*", "0 AS phrase", "0 AS block"
    )
    actual_df = top_collocations(docs_df, per_language, 3, max_words)
    assert to_multiset(actual_df) == to_multiset(
        reference_ranking(docs, per_language, 3, max_words)
    )


def test_scores_are_exact_beyond_64_bits(table):
    phrase_count = 3 * 10**14 + 1
    left_count = 9 * 10**14 + 3
    right_count = 10**15 + 7
    counts = [
        ("en", "x y", phrase_count),
        ("en", "x", left_count),
        ("en", "y", right_count),
    ]
    actual = score_collocations(
        table(counts, "lang string, phrase string, count bigint")
    ).first()
    assert (
        actual.score
        == 10**6 * phrase_count * phrase_count // (left_count * right_count)
        == 99_999
    )


@pytest.mark.parametrize(
    "docs", [[], [(None, None), ("en", "")], [("en", "too rare")]], ids=len
)
def test_returns_no_rows_without_frequent_phrases(table, docs):
    assert top_collocations(table(docs, DOCS_SCHEMA), 5).collect() == []


def test_text_is_never_shuffled(spark, table):
    with executed_plans(spark) as plans:
        count_phrases(table(generate_docs(), DOCS_SCHEMA))
    assert "Exchange" not in plans[0]
    blocks_plan = plans[-1].split("FlatMapCoGroupsInArrow")[1].split("FileScan")[0]
    assert "Exchange" not in blocks_plan


def test_collocations_report_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
        expected = conn.sql(reports_sql.COLLOCATIONS).to_arrow_table()
    assert len(expected) > 100
    assert_same_table(reports.collocations(spark, sample_dir).toArrow(), expected)
