"""Toxicity classification by comparing compressed sizes under two Zstandard dictionaries.

Each word is first replaced by an eight-byte code, as in word-based compressors. Matches then cover
whole words, so a benign word gains nothing from sharing a substring with a toxic one.

Each dictionary holds the discriminative words and phrases of its class. Both also hold the
individual words of every phrase. A phrase of neutral words therefore costs one match under its own
dictionary and one match per word under the other, while the same words in a different order cost
the same under both.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from reelscore.llm.kernels.text import (
    HASH_MULTIPLIER,
    Words,
    balanced_batches,
    hash_strings,
    mix_hash,
    lengths_to_offsets,
    raw_bytes,
    split_words,
    strings_from_bytes,
)

WINDOW_WORDS = 32
PASSAGE_WINDOWS = 8
COMMON_WORDS = 256
MAX_DISCRIMINATIVE_WORDS = 8192
# A word is discriminative if it, or one of its stems, meets both minimums: the frequency ratio
# between the classes, and the number of texts in its class that contain it.
MIN_DISCRIMINATIVE_RATIO = 20
MIN_DISCRIMINATIVE_TEXTS = 3
SIGNIFICANCE = 0.05
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
PHRASE_LENGTHS = (6, 4, 3, 2)
MAX_DISCRIMINATIVE_PHRASES = 512
CALIBRATION_FOLDS = 3
# Tokenizing a sample and deduplicating its words take many times its size in memory, so both
# steps run in batches.
SAMPLE_BATCH_BYTES = 2**18
CONTEXT_PARTS = 16
# Candidates for the minimum difference in compressed size, in bytes, for a window to count.
THRESHOLDS = (1, 2, 3, 4, 6, 8)
# Zstandard stores a block raw unless compression saves enough bytes. This suffix ensures it does.
WINDOW_TAIL = bytes(32)
PAD_BYTE = b"\x01"

_WITHOUT_PUNCTUATION = np.arange(256, dtype=np.uint8)
_WITHOUT_PUNCTUATION[list(string.punctuation.encode())] = ord(" ")


@dataclass(frozen=True)
class Dictionaries:
    """Raw compression dictionaries for toxic and ordinary text."""

    toxic: bytes
    ordinary: bytes

    def window_gains(self, texts: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Return the bytes the toxic dictionary saves on each window of each encoded text."""
        toxic = _make_compressor(self.toxic).compress
        ordinary = _make_compressor(self.ordinary).compress
        return [
            np.array(
                [
                    len(ordinary(window)) - len(toxic(window))
                    for window in _iter_windows(codes)
                ]
            )
            for codes in texts
        ]


@dataclass(frozen=True)
class CompressionClassifier:
    """A classifier made of two dictionaries, a minimum window gain, and feature weights."""

    dictionaries: Dictionaries
    threshold: int
    weights: tuple[float, ...]

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        words = _tokenize(texts)
        encoded = _encode_texts(words, hash_strings(words.distinct))
        n_words = np.diff(words.offsets)
        features = _build_features(
            self.dictionaries.window_gains(encoded), n_words, self.threshold
        )
        return pa.array(_sigmoid((features * self.weights).sum(1)) * (n_words > 0))


def train_classifier(
    texts: pa.Array, is_toxic: np.ndarray, toxic_share: float
) -> CompressionClassifier:
    """Train and calibrate a classifier on a sample that contains both classes.

    The threshold and feature weights are fitted on out-of-fold compression gains. The classes
    are reweighted so that toxic texts make up ``toxic_share`` of the sample.
    """
    sample = _TrainingSample(texts, is_toxic)
    folds = np.arange(len(texts)) % CALIBRATION_FOLDS
    gains = [None] * len(texts)
    for fold in range(CALIBRATION_FOLDS):
        held_out = slice(fold, None, CALIBRATION_FOLDS)
        gains[held_out] = sample.train(folds != fold).window_gains(
            sample.coded(held_out)
        )

    base_rate = is_toxic.mean()
    sample_weights = np.where(
        is_toxic, toxic_share / base_rate, (1 - toxic_share) / (1 - base_rate)
    )
    n_words = np.diff(sample.words.offsets)
    _, weights, threshold = min(
        (
            *_fit_logistic(
                _build_features(gains, n_words, threshold), is_toxic, sample_weights
            ),
            threshold,
        )
        for threshold in THRESHOLDS
    )
    return CompressionClassifier(
        sample.train(np.ones(len(texts), bool)), threshold, weights
    )


class _TrainingSample:
    """Labelled texts, preprocessed once so that dictionaries can be trained on any subset."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        self.words = _tokenize_in_batches(texts)
        self._is_toxic = is_toxic
        self._codes = hash_strings(self.words.distinct)
        self._spans = [
            slice(*bounds) for bounds in pairwise(self.words.offsets.tolist())
        ]
        stems = (
            pc.utf8_slice_codeunits(self.words.distinct, 0, n) for n in STEM_LENGTHS
        )
        self._stems = [
            prefixes.dictionary_encode().indices.to_numpy() for prefixes in stems
        ]
        self._stems.append(np.arange(len(self._codes)))
        # The remaining steps use NumPy, which cannot reuse free pages held by Arrow's memory pool.
        pa.default_memory_pool().release_unused()
        # Hash each word with its two neighbours as a deduplication key, so copied text counts once.
        self._contexts = np.empty(len(self.words.codes), np.uint64)
        for span, codes in zip(self._spans, self.coded(slice(None))):
            padded = np.pad(codes, 1)
            self._contexts[span] = mix_hash(mix_hash(padded[:-2]) + codes) + padded[2:]

    def coded(self, texts: slice) -> Iterator[np.ndarray]:
        """Yield the word codes of each text in the slice."""
        return (self._codes[self.words.codes[span]] for span in self._spans[texts])

    def train(self, train_mask: np.ndarray) -> Dictionaries:
        """Build each class's dictionary from common words and its discriminative words and phrases.

        Even toxic text consists mostly of ordinary words, so words common to both classes are
        stored at the same offset in both dictionaries, where their savings cancel out.
        """
        class_masks = train_mask & self._is_toxic, train_mask & ~self._is_toxic
        toxic, ordinary = map(self._uses, class_masks)
        class_words = self._telling(toxic, ordinary), self._telling(ordinary, toxic)
        shared_counts = np.minimum(self._counts(toxic), self._counts(ordinary))
        shared_counts[np.concatenate(class_words)] = 0
        del toxic, ordinary

        is_neutral = ~np.isin(self.words.codes, np.concatenate(class_words))
        toxic, ordinary = (mask[self.words.rows] & is_neutral for mask in class_masks)
        phrases = self._telling_phrases(toxic, ordinary), self._telling_phrases(
            ordinary, toxic
        )
        unigrams = self._spelled(
            [word] for word in sorted({*chain(*phrases[0], *phrases[1])})
        )
        common = (
            unigrams
            + self._codes[_most_frequent(shared_counts, COMMON_WORDS)].tobytes()
        )
        heads = _pad_to_equal_length(map(self._spelled, phrases))
        tails = _pad_to_equal_length(
            self._codes[words].tobytes() for words in class_words
        )
        return Dictionaries(*(head + common + tail for head, tail in zip(heads, tails)))

    def _spelled(self, phrases: Iterable[Sequence[int]]) -> bytes:
        return b"".join(self._codes[phrase].tobytes() + PAD_BYTE for phrase in phrases)

    def _telling_phrases(
        self, is_target: np.ndarray, is_other: np.ndarray
    ) -> list[np.ndarray]:
        """Return the n-grams overrepresented in the target class, longest first.

        Positions covered by a selected phrase are excluded when counting shorter n-grams.
        """
        phrases, is_available = [], is_target.copy()
        share = (is_target.sum() + 1) / (is_target.sum() + is_other.sum() + 2)
        for length in PHRASE_LENGTHS:
            other_hashes = self._runs(is_other, length)[1]
            other_hashes.sort()
            starts, hashes = self._runs(is_available, length)

            def is_significant(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
                n_other = np.searchsorted(
                    other_hashes, keys, "right"
                ) - np.searchsorted(other_hashes, keys)
                return _is_overrepresented(counts, n_other, share, len(starts))

            repeated, counts = _count_duplicates(hashes)
            is_candidate = pd.Index(hashes).isin(
                repeated[is_significant(repeated, counts)]
            )
            positions = starts[is_candidate]
            occurrences = {
                "phrase": hashes[is_candidate],
                "context": self._contexts[positions]
                + mix_hash(self._contexts[positions + length - 1]),
                "text": self.words.rows[positions],
                "start": positions,
            }
            occurrences = pd.DataFrame(occurrences)
            stats = occurrences.groupby("phrase").agg(
                n=("context", "nunique"),
                n_texts=("text", "nunique"),
                start=("start", "min"),
            )
            is_discriminative = is_significant(
                stats.index.to_numpy(), stats.n.to_numpy()
            )
            stats = stats[
                is_discriminative & (stats.n_texts >= MIN_DISCRIMINATIVE_TEXTS)
            ]
            stats = stats.nlargest(MAX_DISCRIMINATIVE_PHRASES, "n")
            phrases += [
                self.words.codes[start : start + length] for start in stats.start
            ]
            is_available[
                positions[occurrences.phrase.isin(stats.index), None]
                + np.arange(length)
            ] = False
        return phrases

    def _runs(
        self, word_mask: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each n-gram of selected words within a single text."""
        rows = self.words.rows
        is_start = rows[length - 1 :] == rows[: 1 - length]
        for offset in range(length):
            is_start &= word_mask[offset:][: len(is_start)]
        starts = np.flatnonzero(is_start).astype(np.int32)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes *= HASH_MULTIPLIER
            hashes += self._codes[self.words.codes[offset:][starts]]
        return starts, hashes

    def _uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Return the word positions in the selected texts, deduplicated by context."""
        positions = np.flatnonzero(text_mask[self.words.rows]).astype(np.int32)
        partition_ids = self._contexts.astype(np.uint8)[positions] % CONTEXT_PARTS
        partitions = (positions[partition_ids == i] for i in range(CONTEXT_PARTS))
        deduplicated = [
            part[~pd.Index(self._contexts[part]).duplicated()] for part in partitions
        ]
        return np.concatenate(deduplicated)

    def _counts(self, uses: np.ndarray) -> np.ndarray:
        return np.bincount(self.words.codes[uses], minlength=len(self._codes))

    def _telling(self, uses: np.ndarray, other_uses: np.ndarray) -> np.ndarray:
        """Return words significantly overrepresented in a class, correcting for multiple tests."""
        counts = self._counts(uses)
        other_counts = self._counts(other_uses)
        share = (len(uses) + 1) / (len(uses) + len(other_uses) + 2)
        odds = share / (1 - share)
        is_discriminative = np.zeros(len(counts), bool)
        for stem_ids in self._stems:
            n_target = np.bincount(stem_ids, counts)
            n_other = np.bincount(stem_ids, other_counts)
            is_significant = _is_overrepresented(
                n_target, n_other, share, np.count_nonzero(n_target + n_other)
            )
            occurrences = uses[is_significant[stem_ids][self.words.codes[uses]]]
            stem_text_pairs = (
                stem_ids[self.words.codes[occurrences]],
                self.words.rows[occurrences],
            )
            n_texts = np.bincount(
                np.unique(stem_text_pairs, axis=1)[0], minlength=len(n_target)
            )
            is_discriminative |= n_texts[stem_ids] >= MIN_DISCRIMINATIVE_TEXTS
        return _most_frequent(
            counts * (is_discriminative & (counts > odds * other_counts)),
            MAX_DISCRIMINATIVE_WORDS,
        )


def _is_overrepresented(
    n_target: np.ndarray, n_other: np.ndarray, share: float, n_tests: int
) -> np.ndarray:
    """Flag counts that pass the minimum frequency ratio and a Bonferroni-corrected likelihood test.

    ``share`` is the fraction of the sample that belongs to the target class.
    """
    observed = np.clip(n_target / np.maximum(n_target + n_other, 1), 1e-12, 1 - 1e-12)
    llr = n_target * np.log(observed / share) + n_other * np.log(
        (1 - observed) / (1 - share)
    )
    critical_value = np.log((n_tests + 1) / SIGNIFICANCE)
    return (n_target >= MIN_DISCRIMINATIVE_RATIO * share / (1 - share) * n_other) & (
        llr > critical_value
    )


def _count_duplicates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values that occur more than once, and their counts."""
    ordered = np.sort(hashes)
    values, n_repeats = np.unique(
        ordered[1:][ordered[1:] == ordered[:-1]], return_counts=True
    )
    return values, n_repeats + 1


def _pad_to_equal_length(parts: Iterable[bytes]) -> list[bytes]:
    """Pad parts to equal length, on both sides since no match is found at a dictionary's edges."""
    parts = [PAD_BYTE * 8 + part for part in parts]
    return [
        part.ljust(max(map(len, parts)) + len(WINDOW_TAIL), PAD_BYTE) for part in parts
    ]


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into lowercase words on whitespace and ASCII punctuation."""
    data, offsets = raw_bytes(texts)
    words = split_words(strings_from_bytes(_WITHOUT_PUNCTUATION[data], offsets))
    lowered = pc.utf8_lower(words.distinct).dictionary_encode()
    codes = lowered.indices.to_numpy()[words.codes]
    return words._replace(distinct=lowered.dictionary, codes=codes)


def _tokenize_in_batches(texts: pa.Array) -> Words:
    """Apply :func:`_tokenize`, holding only one batch of word strings in memory at a time."""
    distinct = pa.array([], pa.string())
    codes = []
    lengths = []
    for words in map(_tokenize, balanced_batches(texts, SAMPLE_BATCH_BYTES)):
        merged = pa.concat_arrays([distinct, words.distinct]).dictionary_encode()
        codes.append(merged.indices[len(distinct) :].to_numpy()[words.codes])
        lengths.extend(np.diff(words.offsets))
        distinct = merged.dictionary
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    return Words(distinct, np.concatenate(codes), rows, lengths_to_offsets(lengths))


def _encode_texts(words: Words, word_codes: np.ndarray) -> list[np.ndarray]:
    codes = word_codes[words.codes]
    return [codes[start:end] for start, end in pairwise(words.offsets.tolist())]


def _iter_windows(codes: np.ndarray) -> Iterator[bytes]:
    data = codes.tobytes()
    size = WINDOW_WORDS * codes.itemsize
    return (
        data[start : start + size] + WINDOW_TAIL for start in range(0, len(data), size)
    )


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    table_log = max(10, len(content).bit_length() + 1)
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=table_log,
        hash_log=table_log,
        chain_log=table_log,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _most_frequent(counts: np.ndarray, n: int) -> np.ndarray:
    return np.argsort(-counts, kind="stable")[: min(n, np.count_nonzero(counts))]


def _build_features(
    gains: list[np.ndarray], n_words: np.ndarray, threshold: int
) -> np.ndarray:
    """Build per-text features: intercept, maximum passage gain, and gains and losses per 100 words.

    This detects a single toxic passage in a long text without accumulating scattered matches.
    """
    features = np.zeros((len(gains), 3))
    for row, text_gains in zip(features, gains):
        if text_gains.any():
            saved, lost = (
                np.where(x >= threshold, x, 0) for x in (text_gains, -text_gains)
            )
            row[:] = (
                np.convolve(saved, np.ones(PASSAGE_WINDOWS)).max(),
                saved.sum(),
                lost.sum(),
            )
    features[:, 1:] *= 100 / (n_words[:, None] + WINDOW_WORDS)
    return np.column_stack([np.ones(len(gains)), np.log1p(features)])


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, tuple[float, ...]]:
    """Fit logistic regression with a weak L2 penalty by Newton's method; return (loss, weights)."""
    weights = np.zeros(features.shape[1])
    penalty = np.eye(features.shape[1])
    penalty[0, 0] = 0.01
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (predicted - is_toxic)) + penalty @ weights
        )
        hessian = (
            features.T * sample_weights * predicted * (1 - predicted)
        ) @ features + penalty
        weights -= np.linalg.pinv(hessian) @ gradient
    margins = np.where(is_toxic, 1, -1) * (features @ weights)
    return sample_weights @ np.logaddexp(0, -margins), tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
