"""Byte access, word splitting and batching for Arrow string arrays. Inputs must have no nulls."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order: word ``i`` is ``distinct[codes[i]]``.

    It belongs to text ``rows[i]``, and text ``t`` contains the words ``offsets[t]:offsets[t + 1]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word) over the words of each text."""
        return np.bincount(self.rows, word_values[self.codes], len(self.offsets) - 1)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    rows = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    encoded = words.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), rows, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    as_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(strings))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    return (values ^ (values >> np.uint64(29))) * HASH_MULTIPLIER


def find_indices(vocabulary: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in the larger ``vocabulary``, or -1 if absent. Keys must be unique."""
    # Building the hash table on the small side and probing with the large is several times cheaper.
    key_indices = pc.index_in(vocabulary, value_set=keys).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(key_indices >= 0)
    positions = np.full(len(keys), -1)
    positions[key_indices[matched_rows]] = matched_rows
    return positions


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and their offsets."""
    _, offset_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def strings_from_bytes(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build a string array without copying ``data``; the inverse of :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the final end index."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, batch_bytes: int) -> Iterator[slice]:
    """Split rows into slices of about ``batch_bytes``; only a slice's last row can overshoot."""
    batch_ids = lengths_to_offsets(sizes)[:-1] // batch_bytes
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def balanced_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split an array into batches of roughly equal byte size, even if text lengths are skewed."""
    for rows in balanced_slices(pc.binary_length(texts).to_numpy(), batch_bytes):
        yield texts[rows].cast(pa.string())
