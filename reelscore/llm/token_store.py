"""Store a tokenized corpus in ORC files, sorted by ascending ``doc_id``.

Directory layout::

    ids/part-*.orc    doc_id, part, offset, n_tokens, ids
    _manifest.json    tokenizer name, end token id, and each part's starting token offset

ORC run-length encodes the integers, and each stripe can be read by a separate task. Min/max
``doc_id`` statistics per stripe and per 1,000 rows, together with Bloom filters, let readers skip
to the requested documents. The manifest is written last and marks the store as complete.
"""

import json
import zlib
from collections.abc import Iterator
from itertools import accumulate, pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.encoding import append_token_id
from reelscore.llm.kernels.text import balanced_slices
from reelscore.llm.token_counts import ENCODING_BATCH_BYTES, make_encoder_factory
from reelscore.operators.skew import estimate_task_count
from reelscore.sources.folders import Folder
from reelscore.sources.snapshots import MANIFEST
from reelscore.sources.tables import literal_table

STORE_SCHEMA = "doc_id bigint, part int, offset bigint, n_tokens bigint, ids array<int>"
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.compression.zstd.level": 1,
    # Format 0.12 uses RLEv2, the adaptive run-length encoding for integers.
    "orc.write.format": "0.12",
    "orc.stripe.size": 16 * 2**20,
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
}
# Target bytes of stored input per output file.
PART_BYTES = 128 * 2**20


def write_token_store(
    docs: DataFrame,
    folder: Folder,
    tokenizer_file: str | PathLike,
    end_id: int,
    n_parts: int | None = None,
    **orc_options: object,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a token store to a new folder.

    By default, writes one file per 128 MB of stored input, with at least one file per core and no
    upper limit.

    Null or empty text yields only ``end_id``. Null ids sort first. Rows with duplicate ids are all
    written, ordered by a hash of their text. Other columns are ignored, and empty input produces
    an empty store.
    """
    make_encoder = make_encoder_factory(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, n_written = None, 0
        for batch in batches:
            encoder = encoder or make_encoder()
            text_sizes = pc.binary_length(batch["text"]).to_numpy()
            for rows in balanced_slices(text_sizes, ENCODING_BATCH_BYTES):
                ids = append_token_id(
                    encoder.ids(batch["text"][rows].cast(pa.string())), end_id
                )
                offsets = n_written + ids.offsets.to_numpy().astype(np.int64)
                n_written = offsets[-1]
                keys = {name: batch[name][rows] for name in ("doc_id", "part")}
                yield pa.record_batch(
                    {
                        **keys,
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                )

    # Sort before encoding, because texts are smaller than their token ids. The input partition id
    # lets even a large group of identical rows be split across files.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.spark_partition_id().alias("origin"),
    )
    n_parts = n_parts or estimate_task_count(docs, PART_BYTES)
    sorted_df = keyed_df.repartitionByRange(n_parts, *sort_keys).sortWithinPartitions(
        sort_keys
    )
    texts = sorted_df.select("doc_id", sanitize_text().alias("text"))
    texts = texts.withColumn("part", F.spark_partition_id())
    writer = texts.mapInArrow(encode, STORE_SCHEMA).write.options(
        **{**ORC_OPTIONS, **orc_options}
    )
    writer.orc((folder / "ids").path)

    tokens_per_part = dict(
        sorted(_scan(folder).groupBy("part").sum("n_tokens").collect())
    )
    *part_starts, n_tokens = accumulate(tokens_per_part.values(), initial=0)
    manifest = {
        "tokenizer": Path(tokenizer_file).name,
        "end_id": end_id,
        "n_tokens": n_tokens,
        "part_starts": list(zip(tokens_per_part, part_starts)),
    }
    folder.write_text(MANIFEST, json.dumps(manifest))


def read_token_store(folder: Folder) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and unused columns are pruned.
    """
    manifest = folder.read_text(MANIFEST)
    if manifest is None:
        raise FileNotFoundError(f"there is no complete token store in {folder.path}")
    part_starts = json.loads(manifest)["part_starts"]
    offsets = F.broadcast(
        literal_table(folder.spark, part_starts, "part int, part_start bigint")
    )
    stored = _scan(folder).join(offsets, "part")
    return stored.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "ids"
    )


def ids_crc32(ids: Column | str) -> Column:
    """Return the unsigned CRC-32 of a token id array serialized as little-endian int32."""

    @F.arrow_udf("bigint")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    return checksums(ids)


def _scan(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(STORE_SCHEMA).orc((folder / "ids").path)
