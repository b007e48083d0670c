"""Bin packing of documents into training sequences of several allowed lengths.

A document is split only if it exceeds the maximum sequence length. Chunks are assigned to
fixed-size groups by a hash of their ids, so each group is a representative sample of lengths and
packs almost as tightly as the whole corpus would. Only lengths are shuffled, never texts.

The result is a packing plan. To produce the sequences themselves, :func:`pack_token_ids` tokenizes
and packs groups of documents within each partition, without a shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping
from os import PathLike

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import BATCH_BYTES, release_memory
from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.best_fit import pack_bins
from reelscore.llm.kernels.encoding import append_token_id
from reelscore.llm.kernels.text import balanced_slices, lengths_to_offsets, run_bounds
from reelscore.llm.token_counts import make_encoder_factory
from reelscore.operators.ranking import number_rows
from reelscore.operators.skew import repartition_for_compute
from reelscore.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
GROUP_CHUNKS = 20_000
GROUP_TOKENS = 2**21

PACKED_SCHEMA = (
    "doc_id bigint, doc_offset bigint, n_tokens bigint, "
    "bin_id bigint, bin_offset bigint, capacity bigint"
)
SEQUENCE_SCHEMA = (
    "bin_id bigint, capacity bigint, ids array<int>, "
    "chunks array<struct<doc_id: bigint, doc_offset: bigint, n_tokens: bigint, bin_offset: bigint>>"
)


def sequence_costs(
    lengths: Iterable[int] = SEQUENCE_LENGTHS,
    overhead: int = 128,
    attention_parity: int = 24_576,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    A sequence costs its token count, including padding, plus a fixed ``overhead``. Attention adds a
    quadratic term, which equals the linear term at a length of ``attention_parity``.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    group_chunks: int = GROUP_CHUNKS,
) -> DataFrame:
    """Pack the ``n_tokens`` of each ``doc_id`` into bins, using the capacities in ``costs``.

    Returns one row per chunk: ``n_tokens`` tokens starting at ``doc_offset`` of ``doc_id`` are
    placed at ``bin_offset`` in bin ``bin_id``, of size ``capacity``. Every token is placed exactly
    once. Bin ids are not contiguous. The result does not depend on the input partitioning.

    Rows with a null or non-positive length produce no chunks. Duplicate rows and rows with a null
    id are packed normally. Ties in length are broken by a hash of the id. Other columns are
    ignored, and empty input produces empty output.
    """
    costs = _validate_costs(costs)
    max_capacity = max(costs)

    docs = materialize(
        lengths.select(F.col("doc_id").cast("bigint"), F.expr("bigint(n_tokens) n"))
    )
    chunks = (
        docs.filter("n > 0")
        .withColumn(
            "doc_offset", F.explode(F.expr(f"sequence(0L, n - 1, {max_capacity}L)"))
        )
        .selectExpr(
            "doc_id", "doc_offset", f"least(n - doc_offset, {max_capacity}) AS n_tokens"
        )
    )
    # Salt the sort key with the input partition id so identical chunks can be spread across tasks.
    sort_keys = F.xxhash64("doc_id", "doc_offset"), *chunks.columns, "origin"
    numbered = number_rows(
        chunks.withColumn("origin", F.spark_partition_id()), *sort_keys
    ).rows
    grouped = numbered.withColumn("group", F.expr(f"(place - 1) DIV {group_chunks}"))

    def pack_chunks(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n_tokens", "descending"), ("place", "ascending")])
        assignments = pack_bins(group["n_tokens"].to_numpy(), costs)
        bin_ids = group["group"].to_numpy() * group_chunks + assignments.pop("bin")
        chunk_columns = {
            name: group[name] for name in ("doc_id", "doc_offset", "n_tokens")
        }
        return pa.table({**chunk_columns, "bin_id": bin_ids, **assignments})

    return (
        repartition_for_compute(grouped.drop("origin"), "group")
        .groupBy("group")
        .applyInArrow(pack_chunks, PACKED_SCHEMA)
    )


def pack_token_ids(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    eos_id: int,
    costs: Mapping[int, float] | None = None,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Tokenize each full ``text`` once, append ``eos_id``, and pack the token ids into sequences.

    Returns one row per ``bin_id`` with its ``capacity``, its ``ids`` padded to that capacity with
    ``eos_id``, and its ``chunks`` as described in :func:`pack_documents`. Adjacent documents are
    packed together, about ``group_tokens`` tokens at a time; randomize their order first if they
    are sorted by length.

    A null or empty text yields only the EOS token, and a text longer than the largest capacity is
    split. Chunks of equal length keep their input order. Duplicate rows and rows with a null id are
    packed normally. Other columns are ignored, and empty input produces empty output.
    """
    costs, make_encoder = _validate_costs(costs), make_encoder_factory(tokenizer_file)

    def encode_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[tuple[pa.Array, ...]]]:
        encoder, group = None, []
        for batch in batches:
            release_memory()
            encoder = encoder or make_encoder()
            for row_slice in balanced_slices(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                token_ids = append_token_id(
                    encoder.ids(batch["text"][row_slice].cast(pa.string())), eos_id
                )
                group.append((batch["doc_id"][row_slice], token_ids))
                n_tokens, n_docs = np.sum(
                    [(len(encoded.values), len(encoded)) for _, encoded in group], 0
                )
                if n_tokens >= group_tokens or n_docs >= GROUP_CHUNKS:
                    yield group
                    group = []
        if group:
            yield group

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_bin_id = TaskContext.get().partitionId() << 32
        for group in encode_groups(batches):
            release_memory()
            bins = _pack_group(*map(pa.concat_arrays, zip(*group)), costs)
            yield bins.add_column(
                0, "bin_id", pa.array(next_bin_id + np.arange(len(bins)))
            )
            next_bin_id += len(bins)
            # Release these now so they do not stay in memory while the next group is encoded.
            del group, bins

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def _validate_costs(costs: Mapping[int, float] | None) -> dict[int, float]:
    costs = sequence_costs() if costs is None else dict(costs)
    if min(costs, default=0) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "there must be a capacity, and capacities and costs must be positive"
        )
    return costs


def _pack_group(
    doc_ids: pa.Array, token_ids: pa.ListArray, costs: Mapping[int, float]
) -> pa.RecordBatch:
    """Pack a group of tokenized documents, returning ``capacity``, ``ids`` and ``chunks`` per bin."""
    flat_ids = token_ids.values.to_numpy()
    doc_bounds = token_ids.offsets.to_numpy()
    max_capacity = max(costs)
    n_chunks = -(-np.diff(doc_bounds) // max_capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), n_chunks)
    starts = (
        doc_bounds[doc_indices]
        + (np.arange(len(doc_indices)) - lengths_to_offsets(n_chunks)[doc_indices])
        * max_capacity
    )
    sizes = np.minimum(doc_bounds[doc_indices + 1] - starts, max_capacity)
    size_order = np.argsort(-sizes, kind="stable")
    doc_indices, starts, sizes = (
        doc_indices[size_order],
        starts[size_order],
        sizes[size_order],
    )

    assignments = {
        name: np.asarray(values, np.int64)
        for name, values in pack_bins(sizes, costs).items()
    }
    bin_order = np.lexsort((assignments["bin_offset"], assignments["bin"]))
    chunk_bounds = run_bounds(assignments["bin"][bin_order])
    capacities = assignments["capacity"][bin_order[chunk_bounds[:-1]]]
    bin_bounds = lengths_to_offsets(capacities)

    # Every document ends with the EOS token, which is also the padding token.
    packed_ids = np.full(bin_bounds[-1], flat_ids[-1])
    for target, start, size in zip(
        bin_bounds[assignments["bin"]] + assignments["bin_offset"], starts, sizes
    ):
        packed_ids[target : target + size] = flat_ids[start : start + size]
    chunks = {
        "doc_id": doc_ids.take(doc_indices),
        "doc_offset": starts - doc_bounds[doc_indices],
        "n_tokens": sizes,
        "bin_offset": assignments["bin_offset"],
    }
    chunks = pa.record_batch(chunks).take(bin_order).to_struct_array()
    return pa.record_batch(
        {
            "capacity": capacities,
            "ids": pa.ListArray.from_arrays(bin_bounds, packed_ids),
            "chunks": pa.ListArray.from_arrays(chunk_bounds, chunks),
        }
    )
