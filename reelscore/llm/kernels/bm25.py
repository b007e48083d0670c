"""BM25 term weights, an inverted index over one shard of documents, and greedy window packing.

A term is a run of letters, digits and non-ASCII characters, with A-Z lowercased, stored as a hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelscore.llm.kernels.text import (
    mix_hash,
    lengths_to_offsets,
    raw_bytes,
    run_bounds,
)

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75

TERM_BITS = 40
# Document frequencies are stored in a fixed-size table, indexed by the high bits of the term hash.
SLOT_BITS = 22
# A term hash and its position in the shard are packed into one 64-bit sort key.
POSITION_BITS = 64 - TERM_BITS
# A posting list is stored densely if its term is in more than this fraction of a shard's documents.
DENSE_FRACTION = 1 / 16


class Postings(NamedTuple):
    """Distinct terms and their counts per text; text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        """The slot of each term in the document frequency table."""
        return (self.terms >> np.uint64(TERM_BITS - SLOT_BITS)).view(np.int64)

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(lengths_to_offsets(self.counts)[self.offsets])

    def per_posting(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once for each of its postings."""
        return np.repeat(text_values, np.diff(self.offsets))

    @staticmethod
    def of(texts: pa.Array) -> "Postings":
        """Tokenize texts and compute their term frequencies."""
        data, offsets = raw_bytes(texts)
        normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
        data = np.insert(normalized, np.append(offsets, [len(normalized)] * 8), 0)
        is_term_byte = data != 0
        edges = np.flatnonzero(is_term_byte[1:] != is_term_byte[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]

        word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(word_offsets))
        terms = _hash_words(data, starts, ends) >> np.uint64(POSITION_BITS)
        sorted_keys = np.sort(rows << np.uint64(TERM_BITS) | terms)
        bounds = run_bounds(sorted_keys)
        distinct = sorted_keys[bounds[:-1]] & np.uint64(2**TERM_BITS - 1)
        return Postings(
            distinct, np.diff(bounds), np.searchsorted(bounds, word_offsets)
        )

    @staticmethod
    def joined(batches: list["Postings"]) -> "Postings":
        """Concatenate the postings of several batches of texts."""
        terms, counts, offsets = zip(*batches)
        sizes = np.concatenate(list(map(np.diff, offsets)))
        return Postings(
            np.concatenate(terms), np.concatenate(counts), lengths_to_offsets(sizes)
        )


@dataclass(frozen=True)
class TermStatistics:
    """Corpus-level BM25 statistics. ``frequencies`` holds the document frequency of each slot."""

    n_docs: int
    n_words: int
    frequencies: np.ndarray

    def weigh(self, postings: Postings) -> np.ndarray:
        """Return each posting's contribution to its text's BM25 score when its term is queried."""
        frequencies = np.minimum(self.frequencies[postings.slots], self.n_docs)
        idf = np.log((self.n_docs + 1) / (frequencies + 0.5))
        relative_lengths = postings.lengths * (self.n_docs / max(self.n_words, 1))
        length_norm = postings.per_posting(K1 * (1 - B + B * relative_lengths))
        return idf * (K1 + 1) * postings.counts / (postings.counts + length_norm)

    def topics(self, postings: Postings) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of a representative term per text, and that slot's document frequency.

        Uses weighted MinHash: each term has the same exponential draw in every text, scaled by its
        squared weight, so the chance that two texts share a topic approximates their weighted
        overlap. Terms found in only one document are excluded. A text with no eligible terms gets
        topic -1.
        """
        slots = postings.slots
        draws = (mix_hash(postings.terms) >> np.uint64(40)).astype(
            np.float32
        ) + np.float32(1)
        rates = self.weigh(postings) ** 2 * (self.frequencies[slots] > 1)
        priorities = rates / (np.float32(1e-7) - np.log(draws / np.float32(2**24)))
        # Non-negative floats sort like their bit patterns, so the low bits can store the slot.
        sort_keys = priorities.view(np.int64) & -(2**SLOT_BITS) | slots
        topics = np.full(len(postings.offsets) - 1, -1)
        nonempty_rows = np.flatnonzero(np.diff(postings.offsets))
        max_keys = np.maximum.reduceat(sort_keys, postings.offsets[nonempty_rows])
        topics[nonempty_rows] = np.where(
            max_keys >> SLOT_BITS, max_keys % 2**SLOT_BITS, -1
        )
        return topics, np.where(topics < 0, self.n_docs, self.frequencies[topics])


class ShardIndex:
    """An inverted index over all terms in a shard that retrieves each document at most once.

    Posting lists of frequent terms are stored as dense rows, which are faster to sum.
    """

    def __init__(self, postings: Postings, statistics: TermStatistics):
        n_docs = len(postings.offsets) - 1
        order = _argsort_terms(postings.terms)
        self._docs = postings.per_posting(np.arange(n_docs))[order]
        self._weights = statistics.weigh(postings)[order]
        self._list_starts = run_bounds(postings.terms[order])
        sizes = np.diff(self._list_starts)
        list_ids = np.repeat(np.arange(len(sizes)), sizes)

        is_dense = sizes > DENSE_FRACTION * n_docs
        self._list_sizes = np.where(is_dense, 0, sizes)
        self._rows = np.cumsum(is_dense) - 1
        self._dense = np.zeros((is_dense.sum(), n_docs), np.float32)
        dense_idx = np.flatnonzero(is_dense[list_ids])
        self._dense[self._rows[list_ids[dense_idx]], self._docs[dense_idx]] = (
            self._weights[dense_idx]
        )

        # Map each (document, term) pair to the id of its posting list.
        self._lists = np.empty_like(list_ids)
        self._offsets = postings.offsets.tolist()
        self._lists[order] = list_ids
        self._is_unused = np.ones(n_docs, bool)

    def take_any(self) -> int | None:
        """Return the first unused document and mark it as used, or None if none remain."""
        doc_id = int(self._is_unused.argmax())
        return self._take(doc_id) if self._is_unused[doc_id] else None

    def neighbours(self, seed: int) -> Iterator[tuple[int, float]]:
        """Query with the seed's terms and yield unused documents and their scores, highest first.

        Each yielded document is marked as used.
        """
        query = self._lists[slice(*self._offsets[seed : seed + 2])]
        sizes = self._list_sizes[query]
        ends = np.cumsum(sizes)
        hits = np.repeat(self._list_starts[query] - ends + sizes, sizes) + np.arange(
            sizes.sum()
        )
        dense_scores = self._dense[self._rows[query[sizes == 0]]].sum(0)
        scores = dense_scores + np.bincount(
            self._docs[hits], self._weights[hits], len(dense_scores)
        )
        scores *= self._is_unused
        while score := scores[best_doc := int(scores.argmax())]:
            scores[best_doc] = 0
            yield self._take(best_doc), float(score)

    def _take(self, doc_id: int) -> int:
        self._is_unused[doc_id] = False
        return doc_id


def fill_windows(
    index: ShardIndex, lengths: list[int], window_size: int
) -> Iterator[tuple[int, float]]:
    """Yield each document once, with its retrieval score, in window packing order.

    A seed's neighbours are appended until the window is full. The overflowing document is split,
    and its remainder seeds the next window. If a seed runs out of neighbours, the last one becomes
    the new seed. If it had none, the first unused document becomes the seed, with a score of 0.
    """
    filled = 0
    while (seed := index.take_any()) is not None:
        yield seed, 0.0
        filled = (filled + lengths[seed]) % window_size
        while seed is not None:
            neighbours, seed = index.neighbours(seed), None
            for seed, score in neighbours:
                yield seed, score
                filled += lengths[seed]
                if filled >= window_size:
                    filled %= window_size
                    break


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash all bytes of each word in 8-byte chunks. ``data`` must end with eight zero bytes."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        excess_bits = (64 - 8 * np.minimum(n_remaining, 8)).view(np.uint64)
        return mix_hash(
            mix_hash(chunks[positions] << excess_bits) + n_remaining.view(np.uint64)
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    offsets = lengths_to_offsets(n_extra)
    positions = np.repeat(
        starts[long_idx] + 8 - 8 * offsets[:-1], n_extra
    ) + 8 * np.arange(offsets[-1])
    tail_hashes = hash_chunks(positions, np.repeat(ends[long_idx], n_extra) - positions)
    hashes[long_idx] += np.add.reduceat(tail_hashes, offsets[:-1])
    return mix_hash(hashes)


def _argsort_terms(terms: np.ndarray) -> np.ndarray:
    if len(terms) > 2**POSITION_BITS:
        return np.argsort(terms, kind="stable")
    # Sorting packed (term, position) keys is several times faster than argsort.
    sorted_keys = np.sort(
        terms << np.uint64(POSITION_BITS) | np.arange(len(terms), dtype=np.uint64)
    )
    return (sorted_keys & np.uint64(2**POSITION_BITS - 1)).view(np.int64)


_TERM_BYTES = bytes(n if n > 127 or chr(n).isalnum() else 0 for n in range(256)).lower()
