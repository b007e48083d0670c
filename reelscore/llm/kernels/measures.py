"""Exact counts of words, symbols and repetition for a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reelscore.llm.kernels.text import Words, lengths_to_offsets, raw_bytes, split_words

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
# Adjacent n-grams of 1, 2 and 4 words are paired in turn to build the 8-grams checked for repeats.
HALF_WINDOWS = (1, 2, 4)
REPEAT_WINDOW = 2 * HALF_WINDOWS[-1]


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute the metrics in ``METRIC_NAMES`` for each text."""
    words = split_words(texts)
    data, offsets = raw_bytes(words.distinct)
    symbol_counts = np.diff(lengths_to_offsets(np.isin(data, list(SYMBOLS)))[offsets])
    n_lines, n_dup_lines = _count_lines(texts)
    columns = (
        np.diff(words.offsets),
        words.total(pc.utf8_length(words.distinct).to_numpy()),
        words.total(symbol_counts),
        n_dup_lines,
        np.bincount(words.rows[_in_repeated_window(words)], minlength=len(texts)),
        n_lines,
    )
    return pa.StructArray.from_arrays(
        [column.astype(np.int64) for column in columns], METRIC_NAMES
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_nonblank = pc.not_equal(pc.ascii_ltrim_whitespace(lines), "")
    rows = pc.list_parent_indices(line_lists).filter(is_nonblank).to_numpy()
    codes = lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    is_duplicate = pd.Index(rows * len(codes) + codes).duplicated()
    return tuple(
        np.bincount(ids, minlength=len(texts)) for ids in (rows, rows[is_duplicate])
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in their text."""
    # Identical n-grams get the same id. Word ids include the row index, so an n-gram that crosses
    # a text boundary never matches another.
    n_words = len(words.codes)
    ngram_ids = pd.factorize(words.rows * n_words + words.codes)[0]
    for half_window in HALF_WINDOWS:
        ngram_ids = pd.factorize(
            ngram_ids[:-half_window] * n_words + ngram_ids[half_window:]
        )[0]
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_covered = np.zeros(n_words, bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return is_covered
