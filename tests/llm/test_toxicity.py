import math
import random
import re
import string
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
import xxhash

from reelscore.llm import toxicity
from reelscore.llm.kernels import compression
from reelscore.llm.reports import toxicity_classifier, toxicity_scores
from reelscore.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from reelscore.sources.tables import literal_table
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import to_multiset, read_pandas

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up words used as placeholders for insults.
TOXIC_WORDS = ["grumbok", "snarf", "blörgel", "zit"]


def make_toxic_text(seed, n_words=120):
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    for position in rng.sample(range(n_words), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def coded(text):
    words = re.findall(
        rf"[^\s{re.escape(string.punctuation)}]+", text.lower(), re.ASCII
    )
    return b"".join(xxhash.xxh3_64_digest(word.encode())[::-1] for word in words)


TRAINING_DOCS = [
    (n, make_toxic_text(n) if n % 5 == 0 else random_text(n, 120)) for n in range(300)
]
TRAINING_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_docs = list(enumerate(EDGE_CASE_TEXTS, start=300))
    labels = (
        TRAINING_LABELS * 2
        + [(n, n % 2) for n, _ in edge_case_docs]
        + [(None, 1), (1, None), (2, 7), (999, 1)]
    )
    docs = literal_table(
        spark, TRAINING_DOCS * 2 + edge_case_docs + [(None, "x")], DOCS_SCHEMA
    )
    return fit_toxicity(
        with_conflicting_columns(docs), literal_table(spark, labels, LABELS_SCHEMA)
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scores = toxicity_scores(spark, data_dir).toArrow().to_pandas()
    assert len(scores) == len(read_pandas(data_dir, "documents"))
    held_out = scores[scores.held_out].merge(read_pandas(data_dir, "labels"))
    assert (held_out.predicted == held_out.toxic).mean() >= 0.985
    # Some low-quality documents are labelled toxic but contain no toxic words, so measure recall on prose only.
    assert held_out.query("toxic == 1 and quality == 1").predicted.mean() >= 0.98
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.01


def test_scores_unseen_texts_in_full_ignoring_case(table, classifier):
    long_text = random_text(1000, 100_000)
    toxic_texts = [
        make_toxic_text(1001),
        make_toxic_text(1002).upper().replace(" ", "!, "),
    ]
    texts = [
        *toxic_texts,
        long_text + " " + make_toxic_text(1003),
        long_text,
        random_text(1004, 50),
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        with_toxicity(table(list(enumerate(texts)), DOCS_SCHEMA), classifier)
        .sort("doc_id")
        .collect()
    )
    toxic_score, uppercase_score, long_toxic_score, *clean_scores = (
        row.score for row in rows
    )
    assert min(toxic_score, uppercase_score) > 0.9
    assert long_toxic_score > 0.5 > clean_scores[0]
    assert all(0 <= score < 0.1 for score in clean_scores[1:])
    assert clean_scores[2:5] == [0, 0, 0]


def test_drop_toxic_preserves_columns_and_duplicates_of_clean_rows(table, classifier):
    clean = [
        (1, random_text(1005, 80)),
        (1, random_text(1005, 80)),
        (2, None),
        (None, ""),
    ]
    docs = with_conflicting_columns(
        table(
            clean + [(1, make_toxic_text(1006)), (None, make_toxic_text(7))],
            DOCS_SCHEMA,
        )
    )
    actual = drop_toxic(docs, classifier)
    expected = with_conflicting_columns(table(clean, DOCS_SCHEMA))
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected)
    assert drop_toxic(table([], DOCS_SCHEMA), classifier).collect() == []


def test_harmless_words_from_toxic_near_duplicates_are_not_flagged(table):
    harmless_text = " ".join(f"rare{n}" for n in range(60))
    near_duplicates = [(n, f"{harmless_text} grumbok w{n}") for n in range(1000, 1100)]
    labels = table(
        TRAINING_LABELS + [(n, 1) for n, _ in near_duplicates], LABELS_SCHEMA
    )
    classifier = fit_toxicity(
        table(TRAINING_DOCS + near_duplicates, DOCS_SCHEMA), labels
    )
    assert (
        with_toxicity(table([(1, harmless_text)], DOCS_SCHEMA), classifier)
        .first()
        .score
        < 0.5
    )


def test_flags_toxic_phrase_but_not_its_individual_words():
    # Two made-up phrases, one rude and one polite, that differ only in word order.
    rude_phrase = "go and eat sand"
    polite_phrase = "sand eat and go"

    def make_text(seed, phrase):
        rng = random.Random(seed)
        words = random_text(seed, 100).split()
        for part in [
            *rude_phrase.split(),
            *([phrase] if phrase else rude_phrase.split()),
        ]:
            words.insert(rng.randrange(100), part)
        return " ".join(words)

    def make_texts(seeds):
        return to_string_array(
            [make_text(n, (rude_phrase, polite_phrase, None)[n % 3]) for n in seeds]
        )

    seeds_by_class = sorted(range(600), key=lambda n: n % 3)
    classifier = compression.train_classifier(
        make_texts(seeds_by_class), np.arange(600) < 200, 1 / 3
    )
    toxic_dictionary = classifier.dictionaries.toxic
    ordinary_dictionary = classifier.dictionaries.ordinary
    assert (
        coded(rude_phrase) in toxic_dictionary
        and coded(rude_phrase) not in ordinary_dictionary
    )
    assert (
        coded(polite_phrase) in ordinary_dictionary
        and coded(polite_phrase) not in toxic_dictionary
    )
    # Every text contains each of the four words twice, so a bag-of-words model would do no better than chance.
    is_flagged = classifier.scores(make_texts(range(900, 1200))).to_numpy() >= 0.5
    assert (is_flagged == (np.arange(300) % 3 == 0)).mean() > 0.97


def test_scores_match_reference_computed_from_compressed_window_lengths(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.01"))
    classifier = toxicity_classifier(spark, data_dir)
    dictionaries = classifier.dictionaries.ordinary, classifier.dictionaries.toxic
    compress_ordinary, compress_toxic = (
        compression._make_compressor(content).compress for content in dictionaries
    )

    def compute_reference_score(text):
        if not (data := coded(text)):
            return 0
        windows = [
            data[start : start + 256] + bytes(32) for start in range(0, len(data), 256)
        ]
        gains = [
            len(compress_ordinary(window)) - len(compress_toxic(window))
            for window in windows
        ]
        toxic_gains = [gain if gain >= classifier.threshold else 0 for gain in gains]
        ordinary_gains = [-gain for gain in gains if -gain >= classifier.threshold]
        max_rolling_gain = max(
            sum(toxic_gains[start : start + 8]) for start in range(len(toxic_gains))
        )
        rates = (
            100 * sum(class_gains) / (len(data) / 8 + 32)
            for class_gains in (toxic_gains, ordinary_gains)
        )
        features = [1, *map(math.log1p, (max_rolling_gain, *rates))]
        return 1 / (
            1 + math.exp(-sum(x * w for x, w in zip(features, classifier.weights)))
        )

    docs = read_pandas(data_dir, "documents")
    actual = dict(toxicity_scores(spark, data_dir).select("doc_id", "score").collect())
    assert actual == pytest.approx(
        dict(zip(docs.doc_id, map(compute_reference_score, docs.text)))
    )
    assert min(actual.values()) < 0.1 and max(actual.values()) > 0.9


def test_score_of_exactly_one_half_is_toxic(table, classifier):
    zero_weight_classifier = replace(classifier, weights=(0, 0, 0, 0))
    docs = table([(1, "word")], DOCS_SCHEMA)
    assert with_toxicity(docs, zero_weight_classifier).first().score == 0.5
    assert drop_toxic(docs, zero_weight_classifier).collect() == []


def test_training_sample_respects_row_and_byte_limits(table, monkeypatch):
    monkeypatch.setattr(toxicity, "train_classifier", lambda *args: args)
    docs = table(TRAINING_DOCS, DOCS_SCHEMA)
    labels = table(TRAINING_LABELS, LABELS_SCHEMA)
    texts, is_toxic, toxic_share = fit_toxicity(docs, labels, sample_rows=10)
    assert (len(texts), is_toxic.sum(), toxic_share) == (20, 10, 0.2)
    texts, _, _ = fit_toxicity(docs, labels, sample_bytes=4000)
    assert 6000 < sum(map(len, texts.to_pylist())) <= 8000


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(0, 1)]])
def test_drops_no_rows_when_a_training_class_is_missing(table, labels):
    docs = table(TRAINING_DOCS[:5], DOCS_SCHEMA)
    assert (
        drop_toxic(docs, fit_toxicity(docs, table(labels, LABELS_SCHEMA))).count() == 5
    )


def test_batched_training_matches_single_batch_training(monkeypatch):
    texts = to_string_array([text for _, text in TRAINING_DOCS * 2] + ["...", "ÉÉ éé"])
    is_toxic = np.array([label for _, label in TRAINING_LABELS * 2] + [1, 0], bool)

    def trained(batch_bytes, n_parts):
        monkeypatch.setattr(compression, "SAMPLE_BATCH_BYTES", batch_bytes)
        monkeypatch.setattr(compression, "CONTEXT_PARTS", n_parts)
        return compression.train_classifier(texts, is_toxic, toxic_share=0.2)

    assert trained(batch_bytes=1, n_parts=16) == trained(batch_bytes=2**30, n_parts=1)
