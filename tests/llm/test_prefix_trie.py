import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelscore.llm import prefix_trie
from reelscore.llm.prefix_trie import build_prefix_trie, with_ending_digests
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_multiset

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def group_turns_by_conversation(rows):
    conversations = defaultdict(list)
    normalized_rows = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalized_rows):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def build_reference_trie(conversations):
    """Compute the expected ``with_ending_digests`` rows by recursing over whole conversations."""
    nodes = []

    def visit(conv_ids, depth, parent, n_chars):
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        ending_ids = ",".join(map(str, children.pop((), [])))
        child_stats = [
            visit(ids, depth + 1, conv_ids[0], len(t[0][1]))
            for t, ids in children.items()
        ]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_chars = (
            sum(chars for _, chars in child_stats) + (len(conv_ids) - 1) * n_chars
        )
        counts = n_chars, len(conv_ids), len(children), n_leaves, saved_chars
        digest = hashlib.sha256(ending_ids.encode()).hexdigest()
        nodes.append((conv_ids[0], depth, parent, *counts, digest))
        return n_leaves, saved_chars

    visit(sorted(conversations), 0, None, 0)
    return nodes


def generate_synthetic_turns():
    """Generate turns for synthetic conversations that branch at every depth, plus edge-case rows."""
    rng, chats = random.Random(2), [[]]
    for _ in range(60):
        base_chat = rng.choice(chats)
        new_turns = [
            (rng.choice("ua"), "é" * rng.randrange(3)) for _ in range(rng.randrange(5))
        ]
        chats.append(base_chat[: rng.randrange(14)] + new_turns)
    chats += [max(chats, key=len)] * 25
    rows = [
        (7 * n - 50, t, *turn)
        for n, chat in enumerate(chats)
        for t, turn in enumerate(chat)
    ]
    rows += [(1000, None, "u", text) for text in EDGE_CASE_TEXTS] + [
        (1000, -1, None, "x")
    ] * 2
    rows += [(1001, 0, "a", "b:c"), (1002, 0, "a:b", "c"), (None, 0, "u", "lost")]
    rows += [
        (conv_id, 5, "u", "long " * 50_000 + str(conv_id // 2))
        for conv_id in (8, 9, 10)
    ]
    rng.shuffle(rows)
    return rows


def test_small_trie_has_expected_nodes_and_endings(table):
    # Synthetic data: two conversations share their first turn, and one of them ends there.
    rows = [(5, 0, "user", "hi"), (5, 1, "assistant", "yes?"), (3, 9, "user", "hi")]
    nodes_df, endings_df = build_prefix_trie(
        table(rows, TURNS_SCHEMA), table([(4,), (5,)], "conv_id int")
    )
    assert to_multiset(nodes_df) == to_multiset(
        [
            (3, 0, None, 0, 3, 1, 1, 2),
            (3, 1, 3, 2, 2, 1, 1, 2),
            (5, 2, 3, 4, 1, 0, 1, 0),
        ]
    )
    assert to_multiset(endings_df) == to_multiset([(3, 0, 4), (3, 1, 3), (5, 2, 5)])


@pytest.mark.parametrize(
    "container_turns, stretch_turns", [(None, 128), (20, 128), (12, 3), (1, 4)]
)
def test_trie_matches_reference_across_container_and_chunk_sizes(
    table, container_turns, stretch_turns
):
    rows = generate_synthetic_turns()
    turns_df = with_conflicting_columns(table(rows, TURNS_SCHEMA)).selectExpr(
        "*", "0 AS depth", "0 AS path"
    )
    trie = build_prefix_trie(turns_df, None, container_turns, stretch_turns)
    actual_df = with_ending_digests(trie, ids_per_list=4)
    assert to_multiset(actual_df) == to_multiset(
        build_reference_trie(group_turns_by_conversation(rows))
    )


def test_container_size_is_bounded_under_skew(spark, monkeypatch):
    # A third of the rows form one conversation, a third are duplicates, and a third share their first turn.
    turns_df = spark.range(0, 18_000, 1, 4).selectExpr(
        "IF(id < 6000, 0, id DIV 2) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "IF(id < 12000 OR id % 2 = 0, 'hello', string(id)) AS text",
    )
    container_sizes = []
    original_sweep = prefix_trie._sweep

    def sweep_spy(suffixes_df, *args):
        containers_df = suffixes_df.groupBy("anchor", "path").agg(
            F.sum(F.size("lengths")).alias("n")
        )
        container_sizes.append(containers_df.agg(F.max("n")).first()[0])
        return original_sweep(suffixes_df, *args)

    monkeypatch.setattr(prefix_trie, "_sweep", sweep_spy)
    nodes = {
        row[:2]: row
        for row in with_ending_digests(build_prefix_trie(turns_df), 1000).collect()
    }
    assert max(container_sizes) <= prefix_trie.TURNS_PER_CHUNK + 2
    assert len(nodes) == 1 + 6000 + 3000
    assert nodes[0, 0][4:8] == (6001, 1, 3001, 5 * 6000 + 5 * 3000)
    duplicate_ids = ",".join(map(str, range(3000, 6000)))
    assert nodes[0, 2].ends_sha256 == hashlib.sha256(duplicate_ids.encode()).hexdigest()
    assert {nodes[0, depth][2:8] for depth in range(3, 6000)} == {(0, 5, 1, 1, 1, 0)}


def test_empty_input_returns_no_nodes(table):
    assert (
        with_ending_digests(build_prefix_trie(table([], TURNS_SCHEMA))).collect() == []
    )
