"""Exact token counts without a shuffle. Python workers return only one count per text."""

from collections.abc import Callable
from functools import partial
from os import PathLike
from pathlib import Path

from pyspark.sql import DataFrame

from reelscore.llm.batches import map_texts
from reelscore.llm.kernels.encoding import CachingEncoder, count_token_content_bytes

ENCODING_BATCH_BYTES = 4 * 2**20


def with_token_counts(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    batch_bytes: int = ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, using a ``tokenizers`` JSON file.

    No BOS or EOS token is added, and a special token in the text counts as one token. Texts are
    encoded in batches of about ``batch_bytes`` and split only at boundaries that no token can span.
    They are not split if the tokenizer has no known safe boundaries.

    Null or empty text has 0 tokens. Rows are counted independently, so duplicates are preserved
    and empty input returns an empty result. An existing ``n_tokens`` column is replaced.
    """
    make_encoder = make_encoder_factory(tokenizer_file)
    n_tokens = map_texts(lambda: make_encoder().lengths, "bigint", batch_bytes)
    return docs.withColumn("n_tokens", n_tokens)


def make_encoder_factory(
    tokenizer_file: str | PathLike,
) -> Callable[[], CachingEncoder]:
    """Return a per-task encoder factory that ships the tokenizer definition to the executors."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return partial(
        CachingEncoder, tokenizer_json, count_token_content_bytes(tokenizer_json)
    )
