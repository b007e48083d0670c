from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelscore.llm.kernels.best_fit import pack_bins
from reelscore.llm.packing import (
    SEQUENCE_LENGTHS,
    pack_documents,
    pack_token_ids,
    sequence_costs,
)
from reelscore.llm.reports import packed_sequences, token_counts
from reelscore.llm.tables import BYTE_TOKENIZER, tokenizer_path
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, session_settings

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint"
# The middle capacity is the cheapest per token.
COSTS = {4: 6.0, 10: 11.0, 20: 25.0}


def reference_packing(sizes, costs=COSTS):
    bins, placements = [], []
    for index, size in enumerate(sizes):
        candidate_bins = [
            n for n, (capacity, load) in enumerate(bins) if load + size <= capacity
        ]
        if not candidate_bins:
            remaining_tokens = sum(sizes[index:])
            unit_costs = [
                (cost / min(c, remaining_tokens), c)
                for c, cost in costs.items()
                if c >= size
            ]
            bins.append([min(unit_costs)[1], 0])
            candidate_bins = [len(bins) - 1]
        best_bin = min(candidate_bins, key=lambda n: bins[n][0] - bins[n][1])
        placements.append((best_bin, bins[best_bin][1]))
        bins[best_bin][1] += size
    return [
        (n, offset, min(c for c in costs if c >= bins[n][1]))
        for n, offset in placements
    ]


def assert_bins_are_valid(rows, capacities):
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.bin_offset):
        assert row.bin_offset == sum(previous.n_tokens for previous in bins[row.bin_id])
        bins[row.bin_id].append(row)
    for chunks in bins.values():
        load = sum(chunk.n_tokens for chunk in chunks)
        assert {chunk.capacity for chunk in chunks} == {
            min(c for c in capacities if c >= load)
        }


def test_bin_opening_best_fit_and_downsizing():
    packed = pack_bins(np.array([12, 9, 7, 6, 4, 3, 1]), COSTS)
    assert packed["bin"].tolist() == [0, 1, 0, 2, 2, 3, 0]
    assert packed["capacity"].tolist() == [20, 10, 20, 10, 10, 4, 20]
    # Bins opened at capacity 10 to allow for the remaining items are downsized if left underfilled.
    assert pack_bins(np.array([6, 6]), {6: 9.0, 10: 10.0})["capacity"].tolist() == [
        6,
        6,
    ]


@given(st.lists(st.integers(1, 20), min_size=1, max_size=30))
@settings(deadline=None, database=None)
def test_pack_bins_matches_reference(sizes):
    sizes = sorted(sizes, reverse=True)
    assert list(zip(*pack_bins(np.array(sizes), COSTS).values())) == reference_packing(
        sizes
    )


def test_packs_all_sample_tokens_with_high_utilization(spark, sample_dir):
    rows = packed_sequences(spark, sample_dir).collect()
    tokens_by_doc = Counter()
    for row in rows:
        tokens_by_doc[row.doc_id] += row.n_tokens
    assert tokens_by_doc == {
        n: count + 1 for n, _, count, _ in token_counts(spark, sample_dir).collect()
    }
    assert_bins_are_valid(rows, SEQUENCE_LENGTHS)
    capacities = {row.bin_id: row.capacity for row in rows}.values()
    assert len(set(capacities)) > 2 and tokens_by_doc.total() > 0.98 * sum(capacities)

    sizes = [
        min(n - start, 8192)
        for n in tokens_by_doc.values()
        for start in range(0, n, 8192)
    ]
    sizes.sort(reverse=True)
    placements = reference_packing(sizes, sequence_costs())
    assert Counter((row.n_tokens, row[3:]) for row in rows) == Counter(
        zip(sizes, placements)
    )


def test_edge_case_packing_is_independent_of_partitioning(table):
    short_docs = [(n, n % 20 + 1) for n in range(60)] + [(7, 3)] * 90 + [(None, 5)]
    docs_df = with_conflicting_columns(
        table(short_docs + [(100, 45), (101, 0), (102, None)], LENGTHS_SCHEMA)
    )
    rows = pack_documents(docs_df, COSTS, group_chunks=25).collect()
    expected_chunks = [(n, 0, size) for n, size in short_docs] + [
        (100, 0, 20),
        (100, 20, 20),
        (100, 40, 5),
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected_chunks)
    assert max(Counter(row.bin_id // 25 for row in rows).values()) == 25
    assert_bins_are_valid(rows, COSTS)
    assert to_multiset(
        pack_documents(docs_df.repartition(3), COSTS, group_chunks=25)
    ) == to_multiset(rows)


def test_sequences_contain_all_token_ids_followed_by_padding(table):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *((n, random_text(n, n % 23)) for n in range(9, 70)),
    ]
    docs_df = with_conflicting_columns(table(docs, DOCS_SCHEMA)).coalesce(2)
    with session_settings(
        docs_df.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}
    ):
        bins = pack_token_ids(
            docs_df, tokenizer_path(BYTE_TOKENIZER), 7, COSTS, 200
        ).collect()
    assert len({row.bin_id for row in bins}) == len(bins)

    tokens_by_doc = defaultdict(list)
    for _, capacity, ids, chunks in bins:
        *offsets, n_used = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert offsets == [chunk.bin_offset for chunk in chunks] and set(
            ids[n_used:]
        ) <= {7}
        assert len(ids) == capacity == min(size for size in COSTS if size >= n_used)
        for doc_id, doc_offset, n_tokens, bin_offset in chunks:
            tokens_by_doc[doc_id] += enumerate(
                ids[bin_offset : bin_offset + n_tokens], doc_offset
            )
    tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTE_TOKENIZER)))
    assert {doc_id: sorted(tokens) for doc_id, tokens in tokens_by_doc.items()} == {
        doc_id: list(enumerate([*tokenizer.encode(text or "").ids, 7]))
        for doc_id, text in docs
    }


def test_empty_input_returns_no_rows_and_empty_capacities_raise(table):
    assert pack_documents(table([], LENGTHS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(table([], LENGTHS_SCHEMA), {})
