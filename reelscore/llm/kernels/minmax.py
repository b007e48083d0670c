"""Min-max hash signatures of word shingles, with sketch-based and exact similarity checks.

Words are lowercased (ASCII only). A text's shingle set contains every sequence of ``width``
consecutive words, or a single shingle of all its words if the text is shorter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelscore.llm.kernels.text import (
    hash_strings,
    mix_hash,
    lengths_to_offsets,
    split_words,
)

# Sized so that all permutations of one chunk of shingles fit in the CPU cache.
SHINGLES_PER_STEP = 1024
SKETCH_BITS_PER_SHINGLE = 4
MIN_SKETCH_BITS = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near-duplicates if their ``width``-word shingle sets have a Jaccard similarity of
    at least ``percent``. Each permutation yields two signature values, its minimum and its maximum
    (Ji et al., 2013), so ``n_bands`` bands of ``band_size`` values need half as many permutations
    as standard MinHash. With the defaults, the probability that a pair shares no band is 3e-6 at
    exactly 80% similarity and 2e-9 at 85%.
    """

    width: int = 5
    percent: int = 80
    n_bands: int = 42
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if self.n_bands % 2 or min(self.width, self.n_bands, self.band_size) < 1:
            raise ValueError("sizes must be positive, and bands come in pairs")
        if not 50 <= self.percent <= 100:
            raise ValueError(
                "near copies share from 50 to 100 percent of their shingles"
            )

    def fingerprints(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles``, content ``digest`` and LSH ``buckets``."""
        shingle_sets = list(self.hashed_sets(texts))
        # Each band holds only minima or only maxima, so its values match independently.
        bands = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self.n_bands, self.band_size
        )
        keys = np.arange(1, self.n_bands + 1, dtype=np.uint64)
        for position in range(self.band_size):
            keys = mix_hash(keys) + bands[:, :, position]
        buckets = pa.FixedSizeListArray.from_arrays(
            keys.view(np.int64).ravel(), self.n_bands
        )
        digests = map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist())
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": buckets.cast(pa.list_(pa.int64())),
        }
        return pa.record_batch(columns).to_struct_array()

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.distinct)[words.codes]
        ngram_hashes = [word_hashes]
        for length in range(1, self.width):
            ngram_hashes.append(mix_hash(ngram_hashes[-1][:-1]) + word_hashes[length:])
        for start, end in pairwise(words.offsets.tolist()):
            length = max(1, min(self.width, end - start))
            ordered = np.sort(ngram_hashes[length - 1][start : end - length + 1])
            yield np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return :meth:`hashed_sets` as lists of signed integers."""
        shingle_sets = list(self.hashed_sets(texts))
        offsets = lengths_to_offsets(list(map(len, shingle_sets)))
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of minima and a row of maxima per set, with one column per permutation."""
        n_permutations = self.n_bands * self.band_size // 2
        # Multiplying by an odd number permutes the 32-bit integers.
        odd_hashes = [
            xxhash.xxh32_intdigest(str(i), self.seed) | 1 for i in range(n_permutations)
        ]
        multipliers = np.array(odd_hashes, np.uint32)[:, None]
        signatures = np.zeros((len(shingle_sets), 2, n_permutations), np.uint32)
        signatures[:, 0] = np.iinfo(np.uint32).max
        for (minima, maxima), shingles in zip(signatures, shingle_sets):
            values = (mix_hash(shingles) >> np.uint64(32)).astype(np.uint32)
            for start in range(0, len(values), SHINGLES_PER_STEP):
                permuted = multipliers * values[start : start + SHINGLES_PER_STEP]
                np.minimum(minima, permuted.min(1), out=minima)
                np.maximum(maxima, permuted.max(1), out=maxima)
        return signatures

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles`` and a parity ``sketch`` with one bit flip per shingle.

        Shared shingles flip the same bits, so the Hamming distance between two sketches is a lower
        bound on the size of the sets' symmetric difference. Distant pairs can be safely pruned.
        """
        sizes, sketches = [], []
        for shingles in self.hashed_sets(texts):
            min_bits = max(MIN_SKETCH_BITS, SKETCH_BITS_PER_SHINGLE * len(shingles))
            n_bits = 1 << (min_bits - 1).bit_length()
            flips = np.bincount(shingles.view(np.int64) % n_bits, minlength=n_bits)
            sizes.append(len(shingles))
            sketches.append(np.packbits(flips % 2).tobytes())
        return pa.record_batch(
            {"n_shingles": sizes, "sketch": sketches}
        ).to_struct_array()

    def plausible_pairs(
        self, members: pa.StructArray, quota: int
    ) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Find each tile member's candidates in other components that pass the sketch filter.

        A tile holds one block, or two that are compared with each other. Yields a ``doc_id``, the
        IDs of up to ``quota`` closest candidates, and whether that list was truncated.
        """
        fields = "doc_id", "component", "block", "n_shingles"
        ids, components, blocks, sizes = (
            members.field(name).to_numpy() for name in fields
        )
        sketches = [
            np.frombuffer(raw, np.uint64) for raw in members.field("sketch").to_pylist()
        ]
        lengths = np.array([len(sketch) for sketch in sketches])
        side = blocks if blocks.min() < blocks.max() else ids
        # The smaller text of each pair is the probe. A candidate's sketch is the same length or
        # twice as long, and XORing a sketch's two halves gives the half-length sketch.
        for length in np.unique(lengths):
            rows = np.flatnonzero((lengths == length) | (lengths == 2 * length))
            rows = rows[np.lexsort((ids[rows], sizes[rows]))]
            split_sketches = (sketches[i].reshape(-1, length) for i in rows)
            folded = np.array(
                [np.bitwise_xor.reduce(parts) for parts in split_sketches]
            )
            ends = np.searchsorted(
                self.percent * sizes[rows], 100 * sizes[rows], "right"
            )
            for pos in np.flatnonzero(lengths[rows] == length):
                probe = rows[pos]
                candidates = rows[pos + 1 : ends[pos]]
                is_eligible = (components[candidates] != components[probe]) & (
                    side[candidates] != side[probe]
                )
                if not is_eligible.any():
                    continue
                diff_bits = folded[pos + 1 : ends[pos]][is_eligible] ^ folded[pos]
                distances = np.bitwise_count(diff_bits).sum(1, np.int64)
                candidates = candidates[is_eligible]
                margin = (100 - self.percent) * (sizes[probe] + sizes[candidates])
                margin -= (100 + self.percent) * distances
                if n_passing := np.count_nonzero(margin >= 0):
                    closest = np.argsort(-margin, kind="stable")[
                        : min(quota, n_passing)
                    ]
                    yield ids[probe], ids[candidates[closest]], n_passing > quota

    def are_alike(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair's exact Jaccard similarity meets the threshold."""
        is_similar = []
        for pair in zip(
            left_texts.cast(pa.large_binary()), right_texts.cast(pa.large_binary())
        ):
            left, right = (self._shingles(text.as_py()) for text in pair)
            n_shared = len(left & right)
            is_similar.append(
                100 * n_shared >= self.percent * (len(left) + len(right) - n_shared) > 0
            )
        return pa.array(is_similar, pa.bool_())

    def _shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )
