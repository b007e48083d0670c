"""Vectorized formatting of conversations into training text with a loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.llm.batches import BATCH_BYTES
from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.template import ChatTemplate, unescape
from reelscore.llm.kernels.text import balanced_slices
from reelscore.operators.ranking import number_rows_per_group
from reelscore.operators.skew import lookup_join
from reelscore.sources.scratch import materialize_with_totals

TURNS_PER_CHUNK = 1024
PART_BYTES = 4 * 2**20
# Per-turn overhead on top of role and text, so that empty turns also count toward part size.
TURN_BYTES = 16
AUDITS_PER_BATCH = 1000

PART_KEYS = ["conv_id", "stretch", "part"]
ASSEMBLED_SCHEMA = (
    "conv_id bigint, stretch bigint, part bigint, "
    "text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_chunk: int = TURNS_PER_CHUNK,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` and ``loss_spans``.

    Each span marks text to train on, as zero-based code point offsets ``[start, end)``. A
    conversation that fits in ``part_bytes`` produces one row with ``is_whole`` set, regardless of
    turn numbering. Larger conversations are split into rows ordered by ``stretch`` (the chunk
    index) and ``part``, with each chunk of ``turns_per_chunk`` turns processed in its own task.
    Individual turns are never split.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and then text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    sized_turns = turns.select(
        *(F.col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(sanitize_text(name).alias(name) for name in ("role", "text")),
    ).withColumn("size", F.octet_length("role") + F.octet_length("text") + TURN_BYTES)
    sort_keys = [F.isnull("turn").alias("is_unnumbered"), "turn", "role", "text"]

    def apply_template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in balanced_slices(batch["size"].to_numpy(), BATCH_BYTES):
                text, spans = template.assemble(batch["turns"][row_slice])
                keys = batch[row_slice].select(PART_KEYS)
                yield keys.append_column("text", text).append_column(
                    "loss_spans", spans
                )

    def format_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("turns")
        parts = df.groupBy(PART_KEYS).agg(F.sum("size").alias("size"), sorted_turns)
        flag = F.lit(is_whole).alias("is_whole")
        return parts.mapInArrow(apply_template, ASSEMBLED_SCHEMA).select(
            *PART_KEYS, flag, "text", "loss_spans"
        )

    conv_sizes = sized_turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_ids = conv_sizes.where(F.col("size") > part_bytes).select("conv_id")
    oversized_ids, totals = materialize_with_totals(oversized_ids, n=F.count("*"))
    within_limit_df, oversized_df = (
        lookup_join(
            sized_turns, oversized_ids, "conv_id", how, match_nulls=True, tiny=True
        )
        for how in ("left_anti", "left_semi")
    )
    whole_df = format_parts(
        within_limit_df.selectExpr("*", "0L AS stretch", "0L AS part"), True
    )
    if not totals["n"]:
        return whole_df

    running_bytes = F.sum("size").over(
        Window.partitionBy("conv_id", "stretch").orderBy("place")
    )
    split_df = (
        number_rows_per_group(
            oversized_df, ["conv_id"], F.asc_nulls_last("turn"), "role", "text"
        )
        .withColumn("stretch", F.expr(f"(place - 1) DIV {turns_per_chunk}"))
        .withColumn("part", F.floor((running_bytes - F.col("size")) / part_bytes))
    )
    # is_whole is a literal in each union branch, so filtering on it prunes the other branch.
    return whole_df.union(format_parts(split_df, False))


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for each one.

    Returns one row per ``conv_id`` with ``n_turns``, ``turns_sha256`` (over each turn's role and
    text, both newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in
    the loss spans), and ``formatted_chars``. Whole conversations need no shuffle. Hashing is
    order-dependent, so split conversations are repartitioned by ``conv_id`` and streamed in order.
    """
    schema = to_arrow_schema(StructType.fromDDL(AUDIT_SCHEMA))

    def audit(conv_id: int | None, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns = template.parse(part["text"])
            span_texts = (
                part["text"][span["start"] : span["end"]] for span in part["loss_spans"]
            )
            loss_text = "".join(map(unescape, span_texts))
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values))

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audits = (
            audit(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        while records := list(islice(audits, AUDITS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, schema)

    split_df = formatted.where("NOT is_whole").repartition("conv_id")
    branches = formatted.where("is_whole"), split_df.sortWithinPartitions(
        "conv_id", "stretch", "part"
    )
    whole_audits, split_audits = (
        df.mapInArrow(audit_partition, AUDIT_SCHEMA) for df in branches
    )
    return whole_audits.union(split_audits)
