"""Synthetic data and helpers for the corpus tests."""

import random
import re

import pyarrow as pa

from tests.support import get_physical_plan

DOCS_SCHEMA = "doc_id bigint, text string"
# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMNS = [
    "kept",
    "score",
    "n",
    "host",
    "spans",
    "words",
    "count",
    "place",
    "_carried_0",
    "a.b c",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "word",
    "\x00",
    "É\u00a0é \u2003x\x1fy\x85",
    "😀 日本語 \\",
]


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate ``n_words`` random synthetic words, separated by spaces."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_string_array(texts) -> pa.Array:
    return pa.array(texts, pa.string())


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra {name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_physical_plan(df)))
