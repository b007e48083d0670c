"""Tests for quality filtering. All hosts and URLs are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelscore.llm.kernels.measures import measure_texts
from reelscore.llm.quality import (
    drop_low_quality,
    estimate_prior,
    extract_host,
    with_quality_metrics,
    with_quality_flags,
)
from reelscore.llm.reports import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    to_string_array,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, read_pandas

PAGES_SCHEMA = "doc_id bigint, text string, source string"
FRAGMENTS = [
    "a b c d ",
    "a a a a ",
    "A",
    "é#",
    "<|>",
    " ",
    "\n",
    "\r\n",
    "\u00a0",
    "\x0b",
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join)


def measured(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
    }


@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
@settings(deadline=None, database=None, max_examples=300)
def test_text_metrics_match_reference(texts):
    assert measure_texts(to_string_array(texts * 2)).to_pylist() == list(
        map(measured, texts * 2)
    )


def test_quality_verdicts_match_reference_on_sample(spark, sample_dir):
    texts = read_pandas(sample_dir, "documents").set_index("doc_id").text
    rows = quality_verdicts(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts.index)
    for row in rows:
        *counts, _ = measured(texts[row.doc_id]).values()
        fails_rules = counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]
        assert row[1:8] == (*counts, fails_rules, not fails_rules)


def test_estimate_prior_recovers_beta_distribution_from_noisy_rates():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 20_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = estimate_prior(rates.mean(), rates.var(), np.mean(1 / sizes))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_host_filter_drops_low_quality_host_but_keeps_small_host(table, no_broadcast):
    host_counts = {"spam.example": (5, 95), "tiny.example": (1, 3), None: (5, 95)}
    host_counts |= {f"fine{n}.example": (45, 5) for n in range(8)} | {
        "huge.example": (2900, 100)
    }
    rows = [
        (
            n,
            random_text(n, 30) if n < n_good else "short",
            host and f"https://www.{host}/{n}",
        )
        for host, (n_good, n_bad) in host_counts.items()
        for n in range(n_good + n_bad)
    ]
    actual = with_quality_flags(
        with_quality_metrics(table(rows, PAGES_SCHEMA))
    ).collect()
    assert len(actual) == len(rows)
    expected_counts = {
        host: n_good
        for host, (n_good, _) in host_counts.items()
        if host != "spam.example"
    }
    assert Counter(row.host for row in actual if row.kept) == expected_counts

    del host_counts[None]
    mean = np.mean([n_bad / (n_good + n_bad) for n_good, n_bad in host_counts.values()])
    smoothed_rates = {
        host: (bad + 2 * mean) / (good + bad + 2)
        for host, (good, bad) in host_counts.items()
    }
    assert {
        row.host: row.host_failure_rate for row in actual if row.host
    } == pytest.approx(smoothed_rates)


def test_quality_thresholds_and_edge_cases(table):
    def make_repetitive_text(n_filler_words):
        return f"{random_text(1, 15)} {random_text(2, n_filler_words)} {random_text(1, 15)}"

    valid_rows = [
        (1, random_text(1, 20), "a"),
        (2, make_repetitive_text(70), ""),
        (None, random_text(3, 200_000), None),
    ] * 2
    invalid_rows = [
        (1, random_text(1, 19), "a"),
        (2, make_repetitive_text(69), "b"),
    ] + [(3, text, "a") for text in EDGE_CASE_TEXTS]
    actual_df = drop_low_quality(
        with_conflicting_columns(table(valid_rows + invalid_rows, PAGES_SCHEMA))
    )
    expected_df = with_conflicting_columns(table(valid_rows, PAGES_SCHEMA))
    assert actual_df.columns == expected_df.columns
    assert to_multiset(actual_df) == to_multiset(expected_df)
    assert drop_low_quality(table([], PAGES_SCHEMA)).collect() == []


def test_extracts_host_from_source_names_and_urls(table):
    expected_hosts = {
        "HTTPS://me@WWW.Example.org:8080/a?b#c": "example.org",
        " blog.example.org/x@y ": "blog.example.org",
        "http://[::1]:80/": "[::1]",
        "src7": "src7",
        "": None,
        None: None,
    }
    sources_df = table([(source,) for source in expected_hosts], "source string")
    assert (
        dict(sources_df.select("source", extract_host("source")).collect())
        == expected_hosts
    )
