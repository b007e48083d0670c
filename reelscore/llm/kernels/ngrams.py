"""Rabin-Karp fingerprints of the word n-grams in a block of text.

Every word in a block is lowercased and followed by exactly one delimiter byte: a newline if it ends
a sentence segment, otherwise a space. An occurrence's pointer is the index of its first word.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelscore.llm.kernels.text import (
    HASH_MULTIPLIER,
    balanced_batches,
    hash_strings,
    mix_hash,
    lengths_to_offsets,
    raw_bytes,
    run_bounds,
    strings_from_bytes,
)

# Segment delimiters end a sentence segment; word delimiters only separate the words within one.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
SPACE, NEWLINE = b" \n"

# A 64-bit entry packs a fingerprint into the high bits and a pointer into the low bits.
POINTER_BITS = 21
FINGERPRINT_BITS = 64 - POINTER_BITS
BLOCK_WORDS = 2**POINTER_BITS
POINTER_MASK = np.uint64(BLOCK_WORDS - 1)
# Only the low bytes of an entry are shuffled; its high bits determine its bucket.
ENTRY_BYTES = 6
POINTER_BYTES = COUNT_BYTES = 3
# Blocks are processed in slices of this size to keep temporary arrays small.
SLICE_WORDS = 2**16
SLICE_BYTES = 2**18


class Entries(NamedTuple):
    """Sorted entries, each representing ``counts`` occurrences verified to be identical."""

    length: int
    packed: np.ndarray
    counts: np.ndarray

    def by_bucket(self, n_buckets: int) -> dict[str, np.ndarray | pa.Array]:
        """Return binary ``entries`` and ``counts`` columns, one row per non-empty ``bucket``."""
        buckets = ((self.packed >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(
            32
        )
        bounds = run_bounds(buckets)
        return {
            "length": np.full(len(bounds) - 1, self.length, np.int32),
            "bucket": buckets[bounds[:-1]].astype(np.int64),
            "entries": to_bytes(self.packed, ENTRY_BYTES, bounds),
            "counts": to_bytes(self.counts, COUNT_BYTES, bounds),
        }


class Block:
    """A block of normalized text, split into words."""

    def __init__(self, text: pa.Buffer):
        data = np.frombuffer(text, np.uint8).copy()
        offsets = _word_offsets(data)
        delimiter_positions = offsets[1:] - 1
        self._is_joined_to_next = data[delimiter_positions] == SPACE
        data[delimiter_positions] = SPACE
        self._words = strings_from_bytes(data, offsets)

    def entries(
        self, lang: str, n_owned: int, max_words: int, hash_bits: int
    ) -> Iterator[Entries]:
        """Yield the n-grams starting in the first ``n_owned`` words, by length, slice by slice.

        Only the word codes and the sorted n-grams of one length need block-sized arrays.
        """
        encoded = self._words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        vocab_batches = balanced_batches(encoded.dictionary, SLICE_BYTES)
        hashes = mix_hash(
            np.concatenate(list(map(hash_strings, vocab_batches))) + np.uint64(seed)
        )

        buffer = np.empty(n_owned, np.uint64)
        for length in range(1, max_words + 1):
            n_entries = 0
            for start, stop in _slices(n_owned, SLICE_WORDS):
                pointers = np.arange(start, stop)
                for shift in range(length - 1):
                    pointers = pointers[self._is_joined_to_next[shift:][pointers]]
                fingerprints = _rabin_karp(
                    hashes[codes[start : stop + length]], pointers - start, length
                )
                fingerprints &= np.uint64(2**64 - 2 ** (64 - hash_bits))
                buffer[n_entries : n_entries + len(fingerprints)] = (
                    fingerprints | pointers.view(np.uint64)
                )
                n_entries += len(fingerprints)
            packed = buffer[:n_entries]
            packed.sort()
            # Align the boundaries so all occurrences of a fingerprint stay in the same slice.
            bounds = np.unique(
                np.searchsorted(packed, packed[::SLICE_WORDS] & ~POINTER_MASK)
            )
            for start, stop in pairwise([*bounds, n_entries]):
                yield _merge_equal_entries(packed[start:stop], codes, length)

    def phrases(self, pointers: np.ndarray, length: int) -> pa.Array:
        """Return the text of the n-grams at the given word positions."""
        words = self._words.take(
            (pointers.astype(np.int64)[:, None] + np.arange(length)).ravel()
        )
        data, offsets = raw_bytes(words)
        return pc.ascii_rtrim(strings_from_bytes(data, offsets[::length]), " ")


def normalize(texts: pa.Array) -> np.ndarray:
    """Normalize and concatenate texts into a byte array in block format."""
    data, offsets = raw_bytes(texts)
    translated = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    data = np.insert(translated, offsets[1:], NEWLINE)
    keep_mask = (data != SPACE) & (data != NEWLINE)
    word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    words_before = np.searchsorted(word_ends, np.flatnonzero(data == NEWLINE), "right")
    data[word_ends[words_before[words_before > 0] - 1]] = NEWLINE
    keep_mask[word_ends] = True
    return data[keep_mask]


def split_into_blocks(
    data: np.ndarray, block_words: int, overlap: int
) -> Iterator[tuple[int, bytes]]:
    """Yield each block's owned word count and its bytes, with up to ``overlap`` extra words."""
    offsets = _word_offsets(data)
    n_words = len(offsets) - 1
    for start, stop in _slices(n_words, block_words):
        yield stop - start, data[
            offsets[start] : offsets[min(stop + overlap, n_words)]
        ].tobytes()


def find_frequent_pointers(bucket: pa.Table, min_count: int) -> pa.Table:
    """Return entries whose fingerprint count reaches ``min_count``, by ``block`` and ``length``."""
    packed, sizes = from_bytes(bucket["entries"], ENTRY_BYTES)
    counts = from_bytes(bucket["counts"], COUNT_BYTES)[0]
    order = np.argsort(packed)
    bounds = run_bounds(packed[order] >> np.uint64(POINTER_BITS))
    is_frequent = np.add.reduceat(counts[order], bounds[:-1]) >= min_count
    frequent_indices = np.sort(order[np.repeat(is_frequent, np.diff(bounds))])

    bounds = np.searchsorted(frequent_indices, lengths_to_offsets(sizes))
    columns = {
        "block": bucket["block"],
        "length": bucket["length"],
        "pointers": to_bytes(
            packed[frequent_indices] & POINTER_MASK, POINTER_BYTES, bounds
        ),
        "counts": to_bytes(counts[frequent_indices], COUNT_BYTES, bounds),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def to_bytes(values: np.ndarray, width: int, bounds: np.ndarray) -> pa.Array:
    """Pack the low ``width`` bytes of 64-bit integers, one binary value per range in ``bounds``."""
    low_bytes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width])
    return strings_from_bytes(low_bytes.ravel(), bounds * width).view(pa.binary())


def from_bytes(encoded: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode :func:`to_bytes` output into a flat integer array and the element count per row."""
    data, offsets = raw_bytes(encoded.cast(pa.binary()).combine_chunks())
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = data.reshape(-1, width)
    return values.view(np.uint64).ravel(), np.diff(offsets) // width


def _merge_equal_entries(packed: np.ndarray, codes: np.ndarray, length: int) -> Entries:
    """Merge adjacent entries with identical words; a hash collision only leaves extra entries."""
    pointers = (packed & POINTER_MASK).view(np.int64)
    bounds = run_bounds(*(codes[shift:][pointers] for shift in range(length)))
    return Entries(length, packed[bounds[:-1]], np.diff(bounds))


def _rabin_karp(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a position-independent hash of the ``length`` words at each start index.

    If ``P[i]`` is the base-``B`` polynomial of the first ``i`` word hashes, modulo 2**64, the
    n-gram at ``i`` has the hash ``(P[i + n] - P[i]) / B**i``.
    """
    prefix_hashes = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * _powers(int(HASH_MULTIPLIER), len(hashes)), out=prefix_hashes[1:]
    )
    inverse_powers = _powers(pow(int(HASH_MULTIPLIER), -1, 2**64), len(hashes))
    return (prefix_hashes[length:][starts] - prefix_hashes[starts]) * inverse_powers[
        starts
    ]


def _word_offsets(data: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in a block, followed by the final end offset."""
    offsets = [np.zeros(1, np.int32)]
    for start, stop in _slices(len(data), SLICE_BYTES):
        word_ends = np.flatnonzero(
            (data[start:stop] == SPACE) | (data[start:stop] == NEWLINE)
        )
        offsets.append((word_ends + start + 1).astype(np.int32))
    return np.concatenate(offsets)


def _slices(size: int, step: int) -> Iterator[tuple[int, int]]:
    return pairwise([*range(0, size, step), size])


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_NORMALIZATION_TABLE = bytes.maketrans(
    SEGMENT_DELIMITERS + WORD_DELIMITERS,
    b"\n" * len(SEGMENT_DELIMITERS) + b" " * len(WORD_DELIMITERS),
).lower()
