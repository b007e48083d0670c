"""Pack related documents into the same training sequence using BM25 retrieval.

1. Compute corpus-wide document frequencies in a single pass.
2. Sample a topic from each document's terms, so that documents sharing more BM25 weight are more
   likely to get the same topic. Topics are hash-partitioned into shards of bounded size. A hot
   topic, e.g. one caused by many duplicates, is salted across as many shards as it could fill.
3. Index each shard and fill successive context windows with a seed document and the unused
   documents retrieved for it (following Staniszewski et al., 2023).

Texts are shuffled once and tokenized once. Scores use corpus-wide statistics, but retrieval is
limited to the seed's own shard, which keeps the total cost linear.
"""

import math
from collections.abc import Callable, Iterator
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import BATCH_BYTES, map_texts
from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.bm25 import (
    SLOT_BITS,
    Postings,
    ShardIndex,
    TermStatistics,
    fill_windows,
)
from reelscore.llm.kernels.encoding import append_token_id
from reelscore.llm.kernels.text import balanced_batches, strings_from_bytes
from reelscore.llm.token_counts import ENCODING_BATCH_BYTES, make_encoder_factory

SEQUENCE_TOKENS = 2048
SHARD_BYTES = 4 * 2**20
# Per-document overhead added to the text size, so that shards of tiny texts are also bounded.
DOCUMENT_BYTES = 256
SHARDS_PER_TASK = 16
# Maximum expected fraction of a shard taken up by one salted topic.
TOPIC_SHARE = 0.25
# The document frequency table is split into this many sections for parallel aggregation.
N_SECTIONS = 256

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint, "
    "score: double>>"
)


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and pack related documents together.

    Returns one row per ``sequence_id`` with ``n_tokens``, ``ids`` (little-endian uint32) and
    ``pieces``. A piece is a slice of ``length`` tokens from position ``start`` of document
    ``doc_id`` (``doc_tokens`` long), placed at ``offset`` in the sequence. Its ``score`` is the
    document's BM25 retrieval score, or 0 for a new seed. Every token belongs to exactly one piece.
    All sequences are full except the last in each shard, and sequence ids are not consecutive.
    A seed's query consists of all its distinct terms.

    Null or empty text yields only ``end_id``; long text spans as many sequences as needed. Ties
    are broken by ascending topic, then id. Rows with a null id and duplicate rows are packed
    normally. Duplicates retrieve each other, so deduplicate first. Other columns are ignored, and
    empty input returns an empty result.
    """
    if min(sequence_tokens, shard_bytes) < 1:
        raise ValueError("sizes must be positive")
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    sc = docs.sparkSession.sparkContext
    statistics, n_bytes = compute_term_statistics(texts)
    n_shards = max(
        1, math.ceil((n_bytes + DOCUMENT_BYTES * statistics.n_docs) / shard_bytes)
    )
    get_statistics = _broadcast_statistics(sc, statistics)
    make_encoder = make_encoder_factory(tokenizer_file)
    encoders = []

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        if not encoders:
            encoders.append(make_encoder())
        shard = shard.sort_by(
            [(name, "ascending") for name in ("topic", "doc_id", "text")]
        )
        strings = shard["text"].combine_chunks()
        encoded = map(encoders[0].ids, balanced_batches(strings, ENCODING_BATCH_BYTES))
        ids = pa.concat_arrays(
            [append_token_id(batch_ids, end_id) for batch_ids in encoded]
        )
        postings = Postings.joined(
            list(map(Postings.of, balanced_batches(strings, BATCH_BYTES)))
        )
        index = ShardIndex(postings, get_statistics())
        order, scores = zip(
            *fill_windows(index, ids.value_lengths().to_pylist(), sequence_tokens)
        )
        doc_ids = shard["doc_id"].combine_chunks().take(order)
        columns = _split_into_sequences(
            doc_ids, ids.take(order), np.array(scores), sequence_tokens
        )
        sequence_ids = np.arange(len(columns["ids"])) * n_shards + key[0].as_py()
        return pa.table({"sequence_id": sequence_ids, **columns})

    n_tasks = max(
        math.ceil(n_shards / SHARDS_PER_TASK), min(n_shards, sc.defaultParallelism)
    )
    sharded = _with_shards(texts, get_statistics, n_shards, shard_bytes)
    return (
        sharded.repartition(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, SEQUENCE_SCHEMA)
    )


def compute_term_statistics(texts: DataFrame) -> tuple[TermStatistics, int]:
    """Return the BM25 statistics and total byte size of a non-null ``text`` column.

    Terms are hashed into four million slots and colliding terms share a count, so the size of the
    table is fixed.
    """
    slots_per_section = 2**SLOT_BITS // N_SECTIONS
    # An extra section holds the total document, word and byte counts.
    totals_slice = slice(2**SLOT_BITS, 2**SLOT_BITS + 3)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**SLOT_BITS + slots_per_section, np.int64)
        for batch in batches:
            for strings in balanced_batches(batch["text"], BATCH_BYTES):
                postings = Postings.of(strings)
                np.add.at(counts, postings.slots, 1)
                n_bytes = pc.sum(pc.binary_length(strings)).as_py()
                counts[totals_slice] += len(strings), postings.counts.sum(), n_bytes
        slots = np.flatnonzero(counts)
        bounds = np.searchsorted(
            slots, np.arange(0, len(counts) + 1, slots_per_section)
        )
        columns = {
            "section": np.arange(N_SECTIONS + 1),
            "slots": pa.ListArray.from_arrays(
                bounds, (slots % slots_per_section).astype(np.int16)
            ),
            "counts": pa.ListArray.from_arrays(bounds, counts[slots]),
        }
        yield pa.record_batch(columns).filter(np.diff(bounds) > 0)

    def merge_counts(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(slots_per_section, np.int64)
        for batch in batches:
            np.add.at(
                sums,
                *(batch[name].flatten().to_numpy() for name in ("slots", "counts"))
            )
        yield pa.record_batch({"section": [key[0].as_py()], "sums": [sums.tobytes()]})

    partials = texts.select("text").mapInArrow(
        count_terms, "section bigint, slots array<smallint>, counts array<bigint>"
    )
    sections = np.zeros((N_SECTIONS + 1, slots_per_section), np.int64)
    merged = partials.groupBy("section").applyInArrow(
        merge_counts, "section bigint, sums binary"
    )
    for section, sums in merged.collect():
        sections[section] = np.frombuffer(sums, np.int64)
    n_docs, n_words, n_bytes = sections.ravel()[totals_slice].tolist()
    return (
        TermStatistics(n_docs, n_words, sections[:-1].ravel().astype(np.float32)),
        n_bytes,
    )


def _broadcast_statistics(
    sc: SparkContext, statistics: TermStatistics
) -> Callable[[], TermStatistics]:
    """Broadcast the frequency table (always 16 MB) and return a statistics getter for tasks."""
    totals = statistics.n_docs, statistics.n_words
    frequencies_bc = sc.broadcast(statistics.frequencies)
    return lambda: TermStatistics(*totals, frequencies_bc.value)


def _with_shards(
    texts: DataFrame,
    get_statistics: Callable[[], TermStatistics],
    n_shards: int,
    shard_bytes: int,
) -> DataFrame:
    """Add each text's ``topic`` and ``shard``."""

    def sample_topics(strings: pa.Array) -> pa.StructArray:
        topics, n_sharing = get_statistics().topics(Postings.of(strings))
        columns = {"topic": topics, "n_sharing": n_sharing.astype(np.float64)}
        return pa.record_batch(columns).to_struct_array()

    topic_schema = "topic bigint, n_sharing double"
    with_topics = texts.withColumn(
        "drawn", map_texts(lambda: sample_topics, topic_schema)
    )
    # Estimate the salt count, assuming every document that may share the topic is this long.
    max_topic_bytes = F.col("drawn.n_sharing") * (
        F.octet_length("text") + DOCUMENT_BYTES
    )
    n_salts = F.ceil(max_topic_bytes / (TOPIC_SHARE * shard_bytes))
    # Include the input partition id so that rows with the same doc_id are also spread out.
    salt = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), n_salts)
    shard = F.pmod(F.xxhash64("drawn.topic", salt), F.lit(n_shards))
    return with_topics.select("doc_id", "text", "drawn.topic", shard.alias("shard"))


def _split_into_sequences(
    doc_ids: pa.Array, ids: pa.ListArray, scores: np.ndarray, sequence_tokens: int
) -> dict[str, np.ndarray | pa.Array]:
    """Concatenate documents and split them into sequences (``n_tokens``, ``ids``, ``pieces``)."""
    doc_bounds = ids.offsets.to_numpy().astype(np.int64)
    bounds = np.append(np.arange(0, doc_bounds[-1], sequence_tokens), doc_bounds[-1])
    piece_bounds = np.union1d(doc_bounds, bounds)
    doc_indices = np.searchsorted(doc_bounds, piece_bounds[:-1], "right") - 1
    pieces = {
        "doc_id": doc_ids.take(doc_indices),
        "start": piece_bounds[:-1] - doc_bounds[doc_indices],
        "length": np.diff(piece_bounds),
        "doc_tokens": np.diff(doc_bounds)[doc_indices],
        "offset": piece_bounds[:-1] % sequence_tokens,
        "score": scores[doc_indices],
    }
    pieces = pa.record_batch(pieces).to_struct_array()
    return {
        "n_tokens": np.diff(bounds),
        "ids": strings_from_bytes(ids.values.to_numpy().astype("<u4"), 4 * bounds).view(
            pa.binary()
        ),
        "pieces": pa.ListArray.from_arrays(
            np.searchsorted(piece_bounds, bounds), pieces
        ),
    }
