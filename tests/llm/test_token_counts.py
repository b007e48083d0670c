import json
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelscore.llm.kernels.encoding import CachingEncoder, count_token_content_bytes
from reelscore.llm.kernels.text import balanced_slices
from reelscore.llm.reports import token_counts
from reelscore.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from reelscore.llm.token_counts import with_token_counts
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, read_pandas

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\u0301.,;:!?'<|>07",
    *["  ", "the", "The", "'s", "'ll", "é", "Σ", "İ", "日本", "😀", "<|endoftext|>"],
    *[" a", " Éß", "\nµ", " </w>", " <|startoftext|>", "\xad"],
    *[" abcdefgh1abcdefgh", " abcdefgh2abcdefgh"],
]
EDGE_CASE_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@cache
def whole_and_cutting(name):
    tokenizer_json = tokenizer_path(name).read_text()
    content_bytes = count_token_content_bytes(tokenizer_json)
    assert content_bytes is not None
    # Use a tiny cache to force frequent evictions.
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(
        tokenizer_json, content_bytes, memory_bytes=600
    )


def encode_text(name, text):
    return whole_and_cutting(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@given(texts=st.lists(EDGE_CASE_TEXT | st.text(max_size=12), min_size=1, max_size=8))
@settings(deadline=None, database=None, max_examples=400)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoder = whole_and_cutting(name)[1]
    expected = [encode_text(name, text) for text in texts]
    assert encoder.ids(to_string_array(texts)).to_pylist() == expected
    assert encoder.lengths(
        to_string_array(["skipped", *texts])[1:]
    ).to_pylist() == list(map(len, expected))


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(tokenizer_path(BYTE_TOKENIZER).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    texts = ["one,two\nthree", "", "four."]
    assert count_token_content_bytes(tokenizer_json) is None
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(texts)
    ]
    assert (
        CachingEncoder(tokenizer_json, None).ids(to_string_array(texts)).to_pylist()
        == expected
    )


def test_batches_are_balanced_by_bytes():
    sizes = np.array([4, 4, 4, 30, 0, 1, 1, 9])
    assert [
        sizes[batch_slice].tolist() for batch_slice in balanced_slices(sizes, 10)
    ] == [
        [4, 4, 4],
        [30],
        [0, 1, 1, 9],
    ]


def test_token_counts_match_reference_without_shuffle(spark, sample_dir):
    docs = read_pandas(sample_dir, "documents")
    counts = [len(encode_text(BYTE_TOKENIZER, text)) for text in docs.text]
    sizes = [len(text.encode()) for text in docs.text]
    result_df = token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert to_multiset(result_df) == to_multiset(
        zip(docs.doc_id, sizes, counts, (n > 1024 for n in counts))
    )


def test_counts_tokens_per_row_for_edge_cases(table):
    rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS * 2, random_text(1, 100_000), "x" * 50_000]
    ]
    docs_df = with_conflicting_columns(table(rows, DOCS_SCHEMA)).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result_df = with_token_counts(
        docs_df, tokenizer_path(BYTE_TOKENIZER), batch_bytes=16
    )
    assert result_df.columns == docs_df.columns
    expected = [(text, len(encode_text(BYTE_TOKENIZER, text))) for _, text in rows]
    assert to_multiset(result_df.select("text", "n_tokens")) == to_multiset(expected)
    assert (
        with_token_counts(
            table([], DOCS_SCHEMA), tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The input is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(x'61FF62') AS text")
    row = (
        with_token_counts(docs_df, tokenizer_path(BYTE_TOKENIZER))
        .select("n_tokens")
        .first()
    )
    assert row.n_tokens == len(encode_text(BYTE_TOKENIZER, "a\ufffdb"))
