import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from reelscore.llm import decontamination
from reelscore.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from reelscore.llm.reports import benchmark_overlap
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support import executed_plans, to_multiset, read_pandas, session_settings

ITEMS_SCHEMA = "item_id bigint, text string"


def normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_contamination(docs, items, ngram_size):
    ngram_index = {}
    for item_id, words in (
        (item_id, normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - ngram_size + 1, min(len(words), 1))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, text in docs:
        words, hit_positions, matched_ids = normalized_words(text), set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(hit_positions), sorted(
            str(n) for n in matched_ids - {None}
        )


def test_benchmark_overlap_matches_reference_on_sample(spark, sample_dir):
    docs, items = (
        read_pandas(sample_dir, name).values[:, :2]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            *row,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for *row, hit_positions, ids in reference_contamination(docs, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_overlap(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 2500, 1], ids=["roomy", "tight", "saturated"]
)
def test_contamination_matches_reference_on_edge_cases(table, broadcast_bytes):
    rng = random.Random(1)
    items = [(n, random_text(n, rng.randrange(3, 9), 6)) for n in range(8, 14)]
    items += [
        (1, "Word"),
        (2, "É é"),
        (3, None),
        (4, "?!"),
        (None, "w0 w0"),
        (9, "日本語"),
        items[0],
    ]
    # Place a match at every offset around a block boundary, and at the very end of a long text.
    texts = [f"{'x ' * n}{items[0][1].upper()}" for n in (*range(248, 258), 50_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "é é",
        "É_é",
        *(random_text(n, 300, 6).replace(" ", ", ") for n in range(9)),
    ]
    docs = list(enumerate(texts)) + [(None, "a word"), (0, "same id")]
    docs_df = with_conflicting_columns(table(docs + docs[:3], DOCS_SCHEMA))
    benchmark_df = with_conflicting_columns(table(items, ITEMS_SCHEMA))

    actual = []
    for row in find_contamination(docs_df, benchmark_df, 4, broadcast_bytes).collect():
        hit_positions = [pos for start, end in row.spans for pos in range(start, end)]
        assert row.n_hit == len(hit_positions) and all(
            end not in hit_positions for _, end in row.spans
        )
        actual.append((row.doc_id, row.n_words, hit_positions, row.item_ids))
    assert sorted(actual, key=str) == sorted(
        reference_contamination(docs, items, 4), key=str
    )


def test_removes_contaminated_spans_or_documents(table):
    clean_rows = [(2, "b d c"), (2, "b d c"), (3, None), (4, ""), (1, "same id")]
    cleaned_text_by_row = {
        (1, "¡A, B-c d! e b c D"): "¡A, e ",
        (None, " (b c d) "): " (",
    }
    docs_df = with_conflicting_columns(
        table([*clean_rows, *cleaned_text_by_row], DOCS_SCHEMA)
    )
    benchmark_df = table([(1, "b c d")], ITEMS_SCHEMA)
    redacted_rows = clean_rows + [
        (doc_id, text) for (doc_id, _), text in cleaned_text_by_row.items()
    ]
    for decontaminate, rows in {
        drop_contaminated: clean_rows,
        cut_contaminated_spans: redacted_rows,
    }.items():
        actual_df = decontaminate(docs_df, benchmark_df)
        assert actual_df.columns == docs_df.columns
        assert to_multiset(actual_df) == to_multiset(
            with_conflicting_columns(table(rows, DOCS_SCHEMA))
        )


def test_empty_tables(table):
    assert drop_contaminated(
        table([(1, "a")], DOCS_SCHEMA), table([], ITEMS_SCHEMA)
    ).collect() == [(1, "a")]
    assert (
        find_contamination(
            table([], DOCS_SCHEMA), table([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_corpus_scan_uses_broadcast_joins_and_no_python_udfs(
    spark, sample_dir, no_broadcast
):
    with executed_plans(spark) as plans:
        benchmark_overlap(spark, sample_dir).collect()
    assert not re.search("Python|Pandas|InArrow", "".join(plans))
    (scan_plan,) = (plan for plan in plans if "documents.parquet" in plan)
    assert scan_plan.count("BroadcastHashJoin") == 2
    assert scan_plan.count("regexp_extract_all") == 1


def test_scans_once_when_benchmark_exceeds_broadcast_limit(spark, table, monkeypatch):
    items = [(n, random_text(n, 109)) for n in range(500)]
    docs = [
        (n, random_text(1000 + n, 300) + " " + items[n][1][: 20 * n]) for n in range(30)
    ]
    broadcast_counts = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_counts.append(df.count()) or original_broadcast(df),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        with executed_plans(spark) as plans:
            actual = find_contamination(
                table(docs, DOCS_SCHEMA), table(items, ITEMS_SCHEMA), 10, 2**16
            ).collect()
    assert sum("posexplode" in plan for plan in plans) == 1
    assert (
        len(broadcast_counts) == 2
        and max(broadcast_counts) * decontamination.ROW_BYTES <= 2**16
    )
    expected = [
        (n, len(hit_positions), ids)
        for n, _, hit_positions, ids in reference_contamination(docs, items, 10)
    ]
    assert sorted((row.doc_id, row.n_hit, row.item_ids) for row in actual) == expected
