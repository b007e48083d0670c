"""Subword segmentation lattices, with the forward-backward algorithm in log space."""

from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelscore.llm.kernels.text import raw_bytes


@dataclass(frozen=True)
class PieceModel:
    """A unigram language model that samples pieces independently until end-of-text.

    ``log_probs`` holds the natural log probability of each piece, followed by that of end-of-text.
    The pieces are stored in a trie: node ``n`` is reached by the transition ``steps[n - 1]``,
    encoded as ``256 * parent + byte``. ``piece_at[n]`` is its piece id, or -1 if it has none.
    """

    log_probs: np.ndarray
    steps: pd.Index
    piece_at: np.ndarray

    @classmethod
    def from_weights(
        cls, weights: dict[bytes, float], end_probability: float
    ) -> "PieceModel":
        """Normalize weights, adding missing bytes as rare pieces so any text can be segmented."""
        min_weight = min(weights.values())
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        probs = np.array(list(weights.values()), float)
        probs *= (1 - end_probability) / probs.sum()

        prefixes = sorted(
            {piece[:n] for piece in weights for n in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        piece_at = np.full(len(nodes), -1, np.int32)
        piece_at[[nodes[piece] for piece in weights]] = np.arange(len(weights))
        return cls(
            np.log(np.append(probs, end_probability)), pd.Index(transitions), piece_at
        )

    def updated(self, counts: np.ndarray) -> "PieceModel":
        """Re-estimate from counts, using this model as a prior worth one pseudocount per piece."""
        weights = counts + len(counts) * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))


class Lattice:
    """A lattice of all segmentations of a batch of words, each prefixed with a space.

    Words are split into independent segments at the byte boundaries that no piece spans. Segment
    probabilities multiply, so text without spaces needs no more iterations than prose.
    A segment has a node at each byte boundary and an edge for each matching piece.
    """

    def __init__(self, model: PieceModel, words: pa.Array):
        data, offsets = raw_bytes(
            pc.binary_join_element_wise("", words.cast(pa.string()), " ")
        )
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts, ends, pieces = _find_piece_matches(
            model, data, offsets[1:][byte_to_word]
        )

        boundaries = _find_unspanned_boundaries(starts, ends, len(data))
        segment_ids = np.arange(len(boundaries) - 1, dtype=np.int32)
        self._word = byte_to_word[boundaries[:-1]]
        self._first = boundaries[:-1] + segment_ids
        self._last = boundaries[1:] + segment_ids
        self._n_nodes = len(data) + len(segment_ids)
        self._n_pieces = len(model.log_probs)

        edge_segments = np.repeat(segment_ids, np.diff(boundaries))[starts]
        # Vectorize across segments: each layer holds the edges that end at the same segment offset.
        depths = ends - boundaries[edge_segments]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._stretch = edge_segments[order]
        self._piece = pieces[order]
        self._source, self._target = (
            starts[order] + self._stretch,
            ends[order] + self._stretch,
        )
        self._weight = model.log_probs[self._piece]
        self._layer_ends = np.cumsum(np.bincount(depths))
        self._forward = self._sum_paths(backwards=False)

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        return np.bincount(self._word, self._forward[self._last])

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighted by ``word_counts``."""
        backward = self._sum_paths(backwards=True)
        edge_log_probs = (
            self._forward[self._source] + self._weight + backward[self._target]
        )
        posteriors = np.exp(edge_log_probs - self._forward[self._last][self._stretch])
        edge_counts = posteriors * word_counts[self._word][self._stretch]
        return np.bincount(self._piece, edge_counts, self._n_pieces)

    def _sum_paths(self, backwards: bool) -> np.ndarray:
        """Return each node's forward or backward log probability within its segment."""
        log_probs = np.full(self._n_nodes, -np.inf)
        log_probs[self._last if backwards else self._first] = 0
        src, dst = (
            (self._target, self._source) if backwards else (self._source, self._target)
        )
        for bounds in pairwise(
            self._layer_ends[::-1] if backwards else self._layer_ends
        ):
            layer = slice(min(bounds), max(bounds))
            np.logaddexp.at(
                log_probs, dst[layer], log_probs[src[layer]] + self._weight[layer]
            )
        return log_probs


def _find_unspanned_boundaries(
    starts: np.ndarray, ends: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the byte offsets, from 0 to ``n_bytes``, that none of the given pieces span."""
    max_ends = np.zeros(n_bytes + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    boundaries = np.arange(n_bytes + 1, dtype=np.int32)
    return boundaries[np.maximum.accumulate(max_ends) == boundaries]


def _find_piece_matches(
    model: PieceModel, data: np.ndarray, word_ends: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and id of every matching piece, using a vectorized trie traversal."""
    starts = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int64)
    matches = []
    for length in count(1):
        nodes = model.steps.get_indexer(256 * nodes + data[starts + (length - 1)]) + 1
        pieces = model.piece_at[nodes]
        match_starts = starts[pieces >= 0]
        matches.append((match_starts, match_starts + length, pieces[pieces >= 0]))
        is_active = (nodes > 0) & (starts + length < word_ends[starts])
        starts = starts[is_active]
        nodes = nodes[is_active]
        if not len(starts):
            return [np.concatenate(column) for column in zip(*matches)]
