import math
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscore.llm.kernels.lattice import Lattice, PieceModel
from reelscore.llm.lm_scoring import load_piece_model, score_documents
from reelscore.llm.reports import lattice_likelihoods
from reelscore.llm.tables import PIECE_VOCABULARY, in_fold, read_corpus, tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    to_string_array,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = {
    b" ": 3,
    b"a": 5,
    b"b": 2,
    b" a": 4,
    b"ab": 6,
    b"bab": 1,
    b" w1": 2,
    "é".encode(): 2,
}
PIECES = list({bytes([byte]): 1 for byte in range(256)} | WEIGHTS)
MODEL = PieceModel.from_weights(WEIGHTS, end_probability=0.1)


def segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def reference_by_enumeration(word, log_probs):
    """Return a word's probability and expected piece counts by enumerating its segmentations."""
    paths = list(segmentations(f" {word}".encode()))
    probs = [math.exp(log_probs[path].sum()) for path in paths]
    weighted_counts = sum(
        p * np.bincount(path, minlength=len(log_probs)) for p, path in zip(probs, paths)
    )
    return sum(probs), weighted_counts / sum(probs)


def test_forward_backward_sums_over_all_segmentations():
    words = ["abab", "a", "ababbaba", "bébé", "日"]
    counts = np.array([3, 1, 2, 5, 1])
    probs, piece_counts = zip(
        *(reference_by_enumeration(word, MODEL.log_probs) for word in words)
    )
    lattice = Lattice(MODEL, to_string_array(words))
    np.testing.assert_allclose(lattice.log_likelihoods(), np.log(probs))
    np.testing.assert_allclose(
        lattice.expected_counts(counts), counts @ np.array(piece_counts), atol=1e-12
    )


def test_very_long_word_does_not_underflow():
    (actual,) = Lattice(MODEL, to_string_array(["z" * 70_000])).log_likelihoods()
    assert actual == pytest.approx(
        MODEL.log_probs[ord(" ")] + 70_000 * MODEL.log_probs[ord("z")]
    )


@pytest.mark.parametrize(
    "word", ["ab" * 2000, "abab日bébab" * 400], ids=["uncut", "cut"]
)
def test_long_word_score_matches_full_forward_pass(word):
    data = f" {word}".encode()
    log_probs = dict(zip(PIECES, MODEL.log_probs))
    max_piece_length = max(map(len, PIECES))
    forward = [0.0]
    for end in range(1, len(data) + 1):
        starts = range(max(end - max_piece_length, 0), end)
        path_scores = [
            forward[start] + log_probs.get(data[start:end], -math.inf)
            for start in starts
        ]
        forward.append(np.logaddexp.reduce(path_scores))
    lattice = Lattice(MODEL, to_string_array(["a", word, "b"]))
    assert lattice.log_likelihoods()[1] == pytest.approx(forward[-1])
    piece_counts = lattice.expected_counts(np.array([0, 1, 0]))[:-1]
    assert piece_counts @ list(map(len, PIECES)) == pytest.approx(len(data))


def test_scores_match_reference_on_edge_cases(table):
    texts = [
        *EDGE_CASE_TEXTS,
        "AB abab a",
        "ab ab bébé",
        random_text(1, 100_000, 20),
        "unseen ab",
        "a A a",
    ]
    rows = list(enumerate(texts)) + [(8, "ab ab bébé"), (None, "ba")]
    docs_df = with_conflicting_columns(table(rows, DOCS_SCHEMA))
    held_out = F.col("doc_id") % 3 == 1
    actual = score_documents(docs_df, MODEL, held_out, passes=1, head_words=5).collect()

    words_by_doc = {n: split_words(lower_ascii(text)) for n, text in rows}
    train_ids = [n for n, _ in rows if n is None or n % 3 != 1]
    counts = Counter(token for n in train_ids for token in [*words_by_doc[n], None])
    piece_counts = sum(
        n * reference_by_enumeration(word, MODEL.log_probs)[1]
        for word, n in counts.items()
        if word
    )
    weights = np.append(piece_counts[:-1], len(train_ids)) + len(piece_counts) * np.exp(
        MODEL.log_probs
    )
    log_probs = np.log(weights / weights.sum())
    probs = {
        word: reference_by_enumeration(word, log_probs)[0]
        for word in set().union(*words_by_doc.values())
    }
    probs[None], denominator = (
        math.exp(log_probs[-1]),
        counts.total() + (len(counts) + 1) / 2,
    )

    assert Counter(row.doc_id for row in actual) == Counter(n for n, _ in rows)
    for doc_id, *exact_fields, base_score, score in actual:
        tokens = [*words_by_doc[doc_id], None]
        n_known = sum(token in counts for token in tokens)
        assert exact_fields == [
            doc_id not in train_ids,
            len(tokens),
            n_known,
            counts.total(),
        ]
        smoothed_probs = ((counts[token] + 0.5) / denominator for token in tokens)
        assert base_score == pytest.approx(sum(map(math.log10, smoothed_probs)))
        assert score == pytest.approx(sum(math.log10(probs[token]) for token in tokens))


def test_vocabulary_adaptation_improves_held_out_likelihood(spark, sample_dir):
    model = load_piece_model(tokenizer_path(PIECE_VOCABULARY))
    assert np.exp(model.log_probs).sum() == pytest.approx(1)
    baseline_df = score_documents(
        read_corpus(spark, sample_dir), model, in_fold(1), passes=0
    )
    before, after = (
        scores_df.filter("held_out").agg(F.sum("score") / F.sum("n_tokens")).first()[0]
        for scores_df in (baseline_df, lattice_likelihoods(spark, sample_dir))
    )
    assert before < 1.2 * after < 0


def get_vocabulary(model):
    prefixes = [b""]
    for transition in model.steps:
        prefixes.append(prefixes[transition // 256] + bytes([transition % 256]))
    return [
        piece
        for piece_id, piece in sorted(zip(model.piece_at, prefixes))
        if piece_id >= 0
    ]


def reference_by_recursion(word, probs):
    """Like ``reference_by_enumeration``, but use forward-backward for vocabularies too large to enumerate."""
    data = f" {word}".encode()
    spans = [
        (i, j) for i, j in combinations(range(len(data) + 1), 2) if data[i:j] in probs
    ]
    forward = Counter({0: 1.0})
    backward = Counter({len(data): 1.0})
    for start, end in spans:
        forward[end] += forward[start] * probs[data[start:end]]
    piece_counts = Counter()
    for start, end in reversed(spans):
        backward[start] += (suffix_prob := probs[data[start:end]] * backward[end])
        piece_counts[data[start:end]] += (
            forward[start] * suffix_prob / forward[len(data)]
        )
    return forward[len(data)], piece_counts


def test_lattice_likelihoods_match_two_reference_em_passes(spark, table, tmp_path):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(f"The {random_text(n, 9, 30)} unthinkable" for n in range(20)),
            ]
        )
    )
    table(rows, DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    words_by_doc = {n: split_words(lower_ascii(text)) for n, text in rows}
    train_ids = [n for n in words_by_doc if zlib.crc32(str(n).encode()) % 5 != 1]

    model = load_piece_model(tokenizer_path(PIECE_VOCABULARY))
    probs = prior = dict(
        zip([*get_vocabulary(model), None], np.exp(model.log_probs), strict=True)
    )
    for _ in range(2):
        weights = Counter({piece: len(prior) * prob for piece, prob in prior.items()})
        weights[None] += len(train_ids)
        for word in (word for n in train_ids for word in words_by_doc[n]):
            weights.update(reference_by_recursion(word, probs)[1])
        total = weights.total()
        probs = {piece: weight / total for piece, weight in weights.items()}

    expected = {
        n: sum(
            map(
                math.log10,
                [probs[None], *(reference_by_recursion(w, probs)[0] for w in words)],
            )
        )
        for n, words in words_by_doc.items()
    }
    actual_df = lattice_likelihoods(spark, str(tmp_path)).select("doc_id", "score")
    assert dict(actual_df.collect()) == pytest.approx(expected)


def test_handles_empty_training_set_and_empty_input(table):
    (actual,) = score_documents(
        table([(1, "a")], DOCS_SCHEMA), MODEL, F.lit(True)
    ).collect()
    expected = math.log10(reference_by_enumeration("a", MODEL.log_probs)[0] * 0.1)
    assert actual == (1, True, 2, 0, 0, 0.0, pytest.approx(expected))
    assert score_documents(table([], DOCS_SCHEMA), MODEL, F.lit(False)).collect() == []
