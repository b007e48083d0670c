"""Batch encoding with a ``tokenizers`` vocabulary, caching pieces of text that no token can span.

Texts are split at safe boundaries, and only distinct pieces missing from the task's cache are sent
to the tokenizer. This avoids building one huge encoding for a long text, and most pieces cost a
single lookup. The token ids are identical to those from encoding the whole text.
"""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelscore.llm.kernels.text import (
    balanced_batches,
    mix_hash,
    lengths_to_offsets,
    raw_bytes,
    strings_from_bytes,
)

CACHE_BYTES = 32 * 2**20
SLOT_BITS = 22
CALL_BYTES = 2**14
RUN_WORDS = 64
# A space or newline, then printable Latin-1 characters, whose byte length no normalizer changes.
PLAIN_WORD_PATTERN = r"\A[ \n][!-~¡-ÿ]+\z"
# How byte-level vocabularies represent space and newline.
BYTE_LEVEL_WHITESPACE = "ĠĊ"

# A common split pattern: contractions, runs of letters, single digits and runs of other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps whose output is unaffected by splitting a text at a safe boundary.
LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
WORD_SPLITTERS = (
    {**BYTE_LEVEL, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WHITESPACE = " \t\n\r"
PUNCTUATION = ".,;:!?"


class CachingEncoder:
    """Encodes texts without special tokens, truncation or padding, and caches the encoded pieces.

    ``token_bytes`` comes from :func:`count_token_content_bytes`. If None, texts are not split.
    """

    def __init__(
        self,
        tokenizer_json: str,
        token_bytes: np.ndarray | None,
        memory_bytes: int = CACHE_BYTES,
    ):
        # Spark already runs one task per core, so extra threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_ink = token_bytes
        self._memory_bytes = memory_bytes
        # Each slot points to the cache entry of the last piece that hashed to it. Entry 0 is a
        # sentinel that matches no piece.
        self._slots = np.zeros(2**SLOT_BITS, np.int32)
        self._pieces = pa.array([""], pa.string())
        self._ids = pa.array([[]], pa.list_(pa.int32()))

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        entries, piece_offsets = self._look_up(texts)
        ends = lengths_to_offsets(
            pc.list_value_length(self._ids).to_numpy().take(entries)
        )
        return pa.array(np.diff(ends[piece_offsets]))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        entries, piece_offsets = self._look_up(texts)
        token_ids = self._ids.take(entries)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(piece_offsets), token_ids.values
        )

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache entry and each text's piece offset, encoding cache misses."""
        while self._pieces.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget_later_half()
        data, offsets = raw_bytes(texts)
        cuts = (
            np.unique(offsets)
            if self._token_ink is None
            else find_safe_boundaries(data, offsets)
        )
        pieces = strings_from_bytes(data, cuts)
        slots = _hash_to_slots(data, cuts)
        entries = self._slots.take(slots)
        misses = pc.indices_nonzero(
            pc.not_equal(pieces, self._pieces.take(entries))
        ).to_numpy()
        uncached = pieces.take(misses).dictionary_encode()
        entries[misses] = self._remember(uncached.dictionary)[
            uncached.indices.to_numpy()
        ]
        self._slots[slots[misses]] = entries[misses]
        return entries, np.searchsorted(cuts, offsets)

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache distinct pieces, and return their cache entry indices."""
        is_plain = pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._token_ink is not None
        plain = pieces.filter(is_plain)
        others = pieces.filter(~is_plain)
        positions = np.where(
            is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)
        )
        entries = len(self._pieces) - 1 + positions
        encoded = (
            *map(self._encode_joined, balanced_batches(plain, CALL_BYTES)),
            *map(self._encode, balanced_batches(others, CALL_BYTES)),
        )
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._pieces = pa.concat_arrays([self._pieces, plain, others])
        return entries

    def _encode(self, pieces: pa.Array) -> pa.ListArray:
        strings = pieces.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        values = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(lengths_to_offsets(list(map(len, ids))), values)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated plain words at half the cost, then split tokens by content bytes."""
        data, offsets = raw_bytes(words)
        ids = self._encode(
            strings_from_bytes(data, np.append(offsets[:-1:RUN_WORDS], len(data)))
        ).values
        token_ends = lengths_to_offsets(self._token_ink[ids.to_numpy()])
        word_ends = offsets - np.arange(len(offsets))
        return pa.ListArray.from_arrays(np.searchsorted(token_ends, word_ends), ids)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be cached first."""
        n_retained = (len(self._pieces) + 1) // 2
        self._pieces, self._ids = self._pieces[:n_retained], self._ids[:n_retained]
        self._slots[self._slots >= n_retained] = 0


def append_token_id(id_lists: pa.ListArray, token_id: int) -> pa.ListArray:
    """Append ``token_id`` to each list of ids returned by an encoder."""
    offsets = id_lists.offsets.to_numpy()
    values = np.insert(id_lists.values.to_numpy(), offsets[1:], token_id)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)


def find_safe_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts start, end or can be split safely.

    A split is safe before a run of whitespace, and between an ASCII letter and ``PUNCTUATION``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[1:] < ord("@")) + 1
    is_boundary[candidates] = _CUTS[data[candidates - 1], data[candidates]]
    # A preceding multibyte character may itself be whitespace, so check its last two bytes.
    multibyte_ends = candidates[data[candidates - 1] >= 0x80]
    is_boundary[multibyte_ends] &= ~_ENDS_WIDE_SPACE[
        data[multibyte_ends - 2], data[multibyte_ends - 1]
    ]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def count_token_content_bytes(tokenizer_json: str) -> np.ndarray | None:
    """Return the number of bytes each token id represents, excluding spaces and newlines.

    Returns None unless this is a byte-level BPE compatible with :func:`find_safe_boundaries`.
    """
    config = json.loads(tokenizer_json)
    if not _supports_splitting(config) or not _is_byte_level_bpe(config):
        return None
    suffix = config["model"]["end_of_word_suffix"] or ""
    id_to_token = {
        i: token.removesuffix(suffix) for token, i in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    token_bytes = np.zeros(max(id_to_token) + 1, np.int32)
    token_bytes[list(id_to_token)] = [
        len(token.lstrip(BYTE_LEVEL_WHITESPACE)) for token in id_to_token.values()
    ]
    return token_bytes


def _supports_splitting(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        has_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        content = token["content"]
        return (
            content.isascii()
            and not has_context
            and set(content).isdisjoint(WHITESPACE + PUNCTUATION)
        )

    splitter = next(
        iter(_get_stage_steps(config["pre_tokenizer"], "pretokenizers")), {}
    )
    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and any(supported.items() <= splitter.items() for supported in WORD_SPLITTERS)
        and all(map(is_split_safe, config["added_tokens"]))
    )


def _is_byte_level_bpe(config: dict) -> bool:
    """Check for a byte-level BPE that maps every byte of a word to exactly one token."""
    model = config["model"]
    steps = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    return (
        len(steps) <= 2
        and BYTE_LEVEL.items() <= steps[-1].items()
        and model.get("type") == "BPE"
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and all(
            byte + suffix in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in suffixes
        )
    )


def _hash_to_slots(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Map each piece to a cache slot by hashing its first and last eight bytes."""
    chunks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    starts, ends = cuts[:-1], cuts[1:]
    excess_bits = (8 * np.maximum(starts + 8 - ends, 0)).astype(np.uint64)
    first, last = (
        chunks[pos] << excess_bits for pos in (starts, np.maximum(ends - 8, starts))
    )
    return (mix_hash(mix_hash(first) + last) >> np.uint64(64 - SLOT_BITS)).view(
        np.int64
    )


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return stage.get(sequence_key, [stage]) if stage else []


def _build_byte_pair_tables() -> tuple[np.ndarray, np.ndarray]:
    is_boundary, ends_multibyte_space = np.zeros((2, 256, 256), bool)
    for byte in range(256):
        is_boundary[byte, list(WHITESPACE.encode())] = byte > ord(" ")
        is_boundary[byte, list(PUNCTUATION.encode())] = bytes([byte]).isalpha()
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        ends_multibyte_space[tuple(space.encode()[-2:])] = True
    return is_boundary, ends_multibyte_space


_CUTS, _ENDS_WIDE_SPACE = _build_byte_pair_tables()
