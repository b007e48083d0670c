"""Prefix trie over conversation turns, built as a burst trie (Heinz et al., 2002).

1. Reduce each turn to a 128-bit id and its length, and each conversation to a sequence of ids.
2. Start with all sequences in one container. Burst any container with too many turns: its prefix
   becomes a head (an access trie node), and its suffixes are split into new containers by their
   next turn id. A hot prefix, such as one shared by a third of all conversations, is therefore
   only counted and never collected into one task.
3. Partition and sort the remaining containers, then scan them to build their nodes.
4. Roll the container totals up to their ancestor heads.

To bound row size, each conversation is split into chunks, indexed by the ``stretch`` column. Chunks
overlap by one turn on each side so that every node appears with its parent and children. A chunk's
anchor is a hash of all preceding turns, and each anchor has its own burst trie.
"""

import hashlib
import logging
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.sweep import TURN_ID_BYTES, build_trie_nodes
from reelscore.operators.ranking import number_rows_per_group
from reelscore.operators.skew import (
    lookup_join,
    shuffle_partitions,
    repartition_for_compute,
)
from reelscore.sources.scratch import materialize, materialize_with_totals

logger = logging.getLogger(__name__)

TURNS_PER_CHUNK = 128
# The default container limit is a quarter of the average turns per task, clamped to these bounds.
CONTAINER_TURNS = (2 * TURNS_PER_CHUNK, 2**16)
NODES_PER_BATCH = 10_000
IDS_PER_LIST = 10_000

NODE_KEYS = ["conv_id", "depth"]
COUNT_COLUMNS = ["n_chars", "n_convs", "n_children", "n_leaves", "saved_chars"]
NODE_COLUMNS = [*NODE_KEYS, "parent_conv_id", *COUNT_COLUMNS]
PREFIX_KEYS = ["anchor", "path"]
SUBTRIE_SCHEMA = (
    ", ".join(f"{name} bigint" for name in NODE_COLUMNS)
    + ", ending array<bigint>, stretch bigint, anchor string, path binary"
)


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, and ``endings`` mapping each conversation (``member``) to its last node.

    A node is keyed by ``depth`` and ``conv_id``, the smallest id among the ``n_convs``
    conversations that share its prefix. ``parent_conv_id`` identifies its parent and is null for
    the root. ``n_chars`` is the length of its last text in code points. ``n_leaves`` and
    ``saved_chars`` are subtree totals: the number of leaf nodes, and the code points saved by
    processing each node once instead of once per conversation.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_turns: int | None = None,
    stretch_turns: int = TURNS_PER_CHUNK,
) -> PrefixTrie:
    """Build a trie with an empty root from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their role and text match. ``turn`` may be of any sortable type.
    ``conversations`` may supply additional ``conv_id`` values, which end at the root if they have
    no turns. Neither ``container_turns`` nor ``stretch_turns`` affects the result.

    A null role or text is treated as empty, and texts are compared without truncation. Rows with a
    null ``turn`` sort first, ties are broken by role and then text, and duplicate rows count as
    repeated turns. Rows with a null ``conv_id`` are dropped. Other columns are ignored, and the
    trie has no nodes if there are no conversations.
    """
    if stretch_turns < 2 or (container_turns is not None and container_turns < 1):
        raise ValueError("a stretch needs two turns, and a container one")
    chunks, totals = materialize_with_totals(
        _chunk_turns(_assign_turn_ids(turns, conversations), stretch_turns),
        n_turns=F.sum(F.size("lengths")),
        last=F.max("stretch"),
    )
    min_turns, max_turns = CONTAINER_TURNS
    turns_per_partition = (totals["n_turns"] or 0) // shuffle_partitions(turns)
    limit = container_turns or min(max(turns_per_partition // 4, min_turns), max_turns)

    chunks = chunks.selectExpr("*", "0L AS later_leaves", "0L AS later_chars")
    if totals["last"]:
        descendants = _build_burst_trie(
            chunks.where("stretch > 0"), limit, stretch_turns
        ).nodes
        chunks = _with_descendant_totals(chunks, descendants, stretch_turns)
    return _build_burst_trie(chunks, limit, stretch_turns)


def with_ending_digests(
    trie: PrefixTrie, ids_per_list: int = IDS_PER_LIST
) -> DataFrame:
    """Add ``ends_sha256``, a hash of the sorted, comma-joined conversation ids ending at each node.

    Hashing is sequential. To handle skewed nodes, the ids are sorted and concatenated into lists
    in parallel, and only those lists are streamed through a single task.
    """
    id_lists = (
        number_rows_per_group(trie.endings, NODE_KEYS, "member")
        .groupBy(*NODE_KEYS, F.expr(f"(place - 1) DIV {ids_per_list} AS number"))
        .agg(F.expr("array_join(sort_array(collect_list(member)), ',') AS ids"))
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node_key, parts in groupby(_rows(batches), itemgetter(*NODE_KEYS)):
            hasher = hashlib.sha256()
            for part in parts:
                hasher.update(f"{',' if part['number'] else ''}{part['ids']}".encode())
            yield *node_key, hasher.hexdigest()

    sorted_lists = id_lists.repartition(*NODE_KEYS).sortWithinPartitions(
        *NODE_KEYS, "number"
    )
    digests = _map_to_rows(
        sorted_lists,
        compute_digests,
        "conv_id bigint, depth bigint, ends_sha256 string",
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, NODE_KEYS, "left").fillna(
        empty_digest, "ends_sha256"
    )


def _assign_turn_ids(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return ``conv_id``, ``depth``, ``turn_id`` and ``n_chars`` per turn and conversation root."""
    conv_id = F.col("conv_id").cast("bigint")
    rows = turns.select(
        conv_id, "turn", *(sanitize_text(c).alias(c) for c in ("role", "text"))
    )
    rows = rows.where("conv_id IS NOT NULL")
    # Only shuffle a turn's text when it is needed as a tiebreaker.
    tied_turns = materialize(rows.groupBy("conv_id", "turn").count().where("count > 1"))
    digest = F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    hashed_turns = lookup_join(
        rows, tied_turns, ["conv_id", "turn"], match_nulls=True
    ).select(
        "conv_id",
        "turn",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie_break"),
        F.unhex(F.substring(digest, 1, 2 * TURN_ID_BYTES)).alias("turn_id"),
        F.length("text").alias("n_chars"),
    )
    numbered = number_rows_per_group(hashed_turns, ["conv_id"], "turn", "tie_break")

    conv_ids = rows.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna())
    roots = conv_ids.distinct().select(
        "conv_id", F.lit(0), F.lit(bytes(TURN_ID_BYTES)), F.lit(0)
    )
    return numbered.selectExpr("conv_id", "place AS depth", "turn_id", "n_chars").union(
        roots
    )


def _chunk_turns(turn_ids: DataFrame, stretch_turns: int) -> DataFrame:
    """Split conversations into overlapping chunks, one row per ``conv_id`` and ``stretch``.

    Each row holds the chunk's ``anchor``, its ``turn_ids`` and their ``lengths``. ``first_depth``
    is the depth of its first turn.
    """
    chunk_indices_expr = f"sequence(greatest(depth - 1, 0) DIV {stretch_turns}, (depth + 1) DIV {stretch_turns})"
    is_owned_by_chunk = f"depth DIV {stretch_turns} = stretch"
    make_hash_expr = f"bit_xor(xxhash64({{}}, depth, turn_id)) FILTER (WHERE {is_owned_by_chunk})".format
    hash_exprs = {"low_half": make_hash_expr(0), "high_half": make_hash_expr(1)}
    chunk_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = materialize(
        turn_ids.selectExpr("*", f"explode({chunk_indices_expr}) AS stretch")
        .groupBy("conv_id", "stretch")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(depth, turn_id, n_chars))) AS turns"
            ),
            *(F.expr(hash_expr).alias(name) for name, hash_expr in hash_exprs.items()),
        )
        .selectExpr(
            *("conv_id", "stretch", *hash_exprs),
            "turns[0].depth AS first_depth",
            "aggregate(turns.turn_id, X'', (ids, id) -> ids || id) AS turn_ids",
            "turns.n_chars AS lengths",
        )
    )
    # The window only processes two hash values per chunk, and only for long conversations.
    long_conv_chunks = chunks.where(f"stretch > 0 OR size(lengths) >= {stretch_turns}")
    anchor = F.concat_ws(
        ":", *(F.hex(F.bit_xor(name).over(preceding_window)) for name in hash_exprs)
    )
    anchors = long_conv_chunks.select("conv_id", "stretch", anchor.alias("anchor"))
    later_chunks = chunks.where("stretch > 0").join(anchors, ["conv_id", "stretch"])
    first_chunks = chunks.where("stretch = 0").withColumn("anchor", F.lit(""))
    return first_chunks.unionByName(later_chunks).drop(*hash_exprs)


def _with_descendant_totals(
    chunks: DataFrame, descendants: DataFrame, stretch_turns: int
) -> DataFrame:
    """Add to each chunk the totals of the deeper nodes keyed by its ``conv_id``.

    Every node is keyed by exactly one conversation, which passes through all of its ancestors.
    """
    join_keys = ["conv_id", "stretch"]
    sum_columns = ["later_leaves", "later_chars"]
    next_chunk_totals = descendants.groupBy(
        "conv_id", F.expr(f"depth DIV {stretch_turns} - 1 AS stretch")
    ).agg(
        F.expr("count_if(n_children = 0) AS later_leaves"),
        F.expr("sum((n_convs - 1) * n_chars) AS later_chars"),
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    non_final_chunks = chunks.where("stretch > 0").selectExpr(
        "conv_id", "stretch - 1 AS stretch"
    )
    totals = non_final_chunks.join(next_chunk_totals, join_keys, "left")
    totals = materialize(
        totals.select(
            *join_keys, *(F.sum(c).over(reverse_window).alias(c) for c in sum_columns)
        )
    )
    return materialize(
        lookup_join(chunks.drop(*sum_columns), totals, join_keys).fillna(0, sum_columns)
    )


def _build_burst_trie(chunks: DataFrame, limit: int, stretch_turns: int) -> PrefixTrie:
    """Burst oversized containers, build the nodes of the rest, and aggregate the head totals."""
    heads, n_levels = _burst_containers(chunks, limit)
    assigned = materialize(_assign_containers(chunks, heads, n_levels))
    container_nodes = materialize(
        _sweep(assigned.where("head_conv_id IS NULL"), stretch_turns)
    )

    is_owned_by_chunk = F.expr(f"depth DIV {stretch_turns} = stretch")
    chunks_at_heads = assigned.where("head_conv_id IS NOT NULL")
    head_nodes = _aggregate_heads(
        heads,
        container_nodes.where("path IS NOT NULL"),
        chunks_at_heads,
        is_owned_by_chunk,
    )
    container_nodes, head_nodes, chunks_at_heads = (
        df.where(is_owned_by_chunk)
        for df in (container_nodes, head_nodes, chunks_at_heads)
    )
    head_endings = chunks_at_heads.select("head_conv_id", "depth", "conv_id")
    return PrefixTrie(
        container_nodes.select(NODE_COLUMNS).union(head_nodes.select(NODE_COLUMNS)),
        container_nodes.select(*NODE_KEYS, F.explode("ending").alias("member")).union(
            head_endings
        ),
    )


def _burst_containers(chunks: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return the heads (prefixes whose containers exceed ``limit`` turns) and their maximum level.

    Each pass scans only the suffixes in containers that are still oversized. The stride doubles
    on every pass, so a long shared prefix needs few passes.
    """
    heads_by_pass, level, stride = [], 0, 2
    while True:
        containers = _explode_levels(chunks, level + 1, level + stride)
        heads, totals = materialize_with_totals(
            containers.groupBy(*PREFIX_KEYS, "stretch", "level", "depth")
            .agg(
                F.expr("sum(size(lengths) - level + 1) AS n_turns"),
                F.expr("min(conv_id) AS conv_id"),
                F.expr("count(*) AS n_convs"),
                F.expr("bigint(max(lengths[level - 1])) AS n_chars"),
            )
            .where(F.col("n_turns") > limit),
            n_heads=F.count("*"),
            deepest=F.max("level"),
        )
        logger.info("%d containers have burst below level %d", totals["n_heads"], level)
        heads_by_pass.append(heads)
        if totals["deepest"] != level + stride:
            return reduce(DataFrame.union, heads_by_pass), totals["deepest"] or level
        level, stride = level + stride, 2 * stride
        remaining = chunks.where(F.size("lengths") > level)
        remaining = remaining.withColumn("path", _turn_id_prefix("turn_ids", level))
        chunks = lookup_join(
            remaining, heads.select(PREFIX_KEYS), PREFIX_KEYS, "left_semi", tiny=True
        )
        chunks = materialize(chunks.drop("path"))


def _assign_containers(chunks: DataFrame, heads: DataFrame, n_levels: int) -> DataFrame:
    """Assign each chunk to a container as a suffix, or to the head (``head_conv_id``) it ends at."""
    rows = _explode_levels(chunks, 1, n_levels + 1).withColumn(
        "above", _turn_id_prefix("path", "level - 1")
    )
    for path_column, id_column in (
        ("above", "parent_conv_id"),
        ("path", "head_conv_id"),
    ):
        head_lookup = heads.selectExpr(
            "anchor", f"path AS {path_column}", f"conv_id AS {id_column}"
        )
        rows = lookup_join(rows, head_lookup, ["anchor", path_column], tiny=True)
    return (
        rows.where("level = 1 OR parent_conv_id IS NOT NULL")
        .where("head_conv_id IS NULL OR level = size(lengths)")
        .withColumn("turn_ids", F.expr("substring(turn_ids, length(above) + 1)"))
        .withColumn("lengths", F.expr("slice(lengths, level, size(lengths))"))
        .drop("above", "level", "first_depth")
    )


def _sweep(suffixes: DataFrame, stretch_turns: int) -> DataFrame:
    """Build each container's nodes from its sorted suffixes. Only its root carries the ``path``."""
    container_key = itemgetter(*PREFIX_KEYS, "stretch", "depth", "parent_conv_id")
    get_counts = attrgetter(*COUNT_COLUMNS)

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (anchor, path, chunk_index, depth, head_id), members in groupby(
            _rows(batches), container_key
        ):
            first_owned_level = chunk_index * stretch_turns - depth
            for node in build_trie_nodes(
                members, range(first_owned_level, first_owned_level + stretch_turns)
            ):
                parent_id = node.parent.conv_id if node.parent else head_id
                container_fields = (
                    (chunk_index, None, None)
                    if node.parent
                    else (chunk_index, anchor, path)
                )
                yield node.conv_id, depth + node.level, parent_id, *get_counts(
                    node
                ), node.ending, *container_fields

    sorted_suffixes = repartition_for_compute(
        suffixes, *PREFIX_KEYS
    ).sortWithinPartitions(*PREFIX_KEYS, "turn_ids")
    return _map_to_rows(sorted_suffixes, build_nodes, SUBTRIE_SCHEMA)


def _aggregate_heads(
    heads: DataFrame,
    container_roots: DataFrame,
    chunks_at_heads: DataFrame,
    is_owned_by_chunk: Column,
) -> DataFrame:
    """Count each head's children and sum the totals of its subtree's heads, containers and chunks."""
    head_metrics = [
        F.col("n_turns") == F.col("n_convs"),
        F.expr("(n_convs - 1) * n_chars"),
    ]
    contributions = (
        container_roots.select(
            *PREFIX_KEYS, "n_leaves", "saved_chars", F.lit(True).alias("is_node")
        )
        .union(
            heads.select(
                *PREFIX_KEYS,
                *(F.when(is_owned_by_chunk, x.cast("long")) for x in head_metrics),
                F.lit(True),
            )
        )
        .union(
            chunks_at_heads.select(
                *PREFIX_KEYS, "later_leaves", "later_chars", F.lit(False)
            )
        )
        .withColumn("own_level", F.expr(f"int(length(path) DIV {TURN_ID_BYTES})"))
    )
    totals = (
        contributions.withColumn("level", F.explode(F.sequence(F.lit(1), "own_level")))
        .groupBy("anchor", _turn_id_prefix("path", "level").alias("path"))
        .agg(
            F.expr("count_if(is_node AND level = own_level - 1) AS n_children"),
            *(F.sum(name).alias(name) for name in ("n_leaves", "saved_chars")),
        )
    )
    parents = heads.selectExpr("anchor", "path AS above", "conv_id AS parent_conv_id")
    heads = heads.join(totals, PREFIX_KEYS).withColumn(
        "above", _turn_id_prefix("path", "level - 1")
    )
    return lookup_join(heads, parents, ["anchor", "above"], tiny=True)


def _explode_levels(chunks: DataFrame, first: int, last: int) -> DataFrame:
    """Return a row per chunk and ``level`` it reaches in the range, with its id prefix as ``path``."""
    level = F.explode(F.expr(f"sequence({first}, least({last}, size(lengths)))")).alias(
        "level"
    )
    return chunks.select("*", level).select(
        "*",
        _turn_id_prefix("turn_ids", "level").alias("path"),
        F.expr("first_depth + level - 1 AS depth"),
    )


def _turn_id_prefix(ids: str, n_turns: int | str) -> Column:
    return F.expr(f"substring({ids}, 1, ({n_turns}) * {TURN_ID_BYTES})")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_to_rows(
    rows: DataFrame,
    make_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = make_rows(batches)
        while batch_rows := list(islice(output_rows, NODES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), arrow_schema)

    return rows.mapInArrow(map_batches, schema_ddl)
