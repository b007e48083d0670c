"""Collocation mining with Rabin-Karp fingerprints.

1. Concatenate each language's texts into blocks and write them without a shuffle.
2. Hash every n-gram in a block and aggregate duplicates into one entry: a fingerprint, a count and
   a pointer to an occurrence. Shuffle the entries, six bytes each, into buckets of bounded size.
3. Prune infrequent fingerprints. This is safe because a fingerprint's count is an upper bound on
   the count of any phrase that hashes to it. Cogroup the remaining pointers with their blocks.
4. Resolve the pointers to phrases and recount. This eliminates hash collisions, so the counts are
   exact, and only frequent phrases are ever shuffled as strings.

Each block emits one entry per phrase, regardless of the phrase's frequency.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.llm.batches import BATCH_BYTES, release_memory
from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels import ngrams
from reelscore.llm.kernels.text import balanced_batches
from reelscore.operators.ranking import number_rows_per_group
from reelscore.operators.skew import lookup_join, estimate_task_count
from reelscore.sources.buckets import MAX_BUCKETS, Bucketing
from reelscore.sources.scratch import materialize

UNDETERMINED_LANG = "und"
MIN_COUNT = 10
MAX_WORDS = 3
# Drop a candidate if a longer phrase accounts for at least this percentage of its occurrences.
SUBSUMPTION_PERCENT = 50
SCORE_SCALE = 1_000_000

# Target bytes of text to concatenate at a time, and bytes of stored input per bucket of blocks.
BLOCK_BYTES = 10 * 2**20
BLOCK_BUCKET_BYTES = 64 * 2**20
# Approximate limits on entries per fingerprint bucket and on buckets per task.
BUCKET_ENTRIES = 2**20
BUCKETS_PER_TASK = 8
# Each block is a large row, so the Parquet writer must check the row group size after every row.
BLOCK_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": BLOCK_BYTES // 2,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

BLOCK_SCHEMA = "block bigint, lang string, n_words bigint, text binary"
ENTRY_SCHEMA = "block bigint, length int, bucket bigint, entries binary, counts binary"
POINTER_SCHEMA = "block bigint, length int, pointers binary, counts binary"
OCCURRENCE_SCHEMA = "lang string, phrase string, count bigint"


def count_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    block_words: int = ngrams.BLOCK_WORDS,
    fingerprint_bits: int = ngrams.FINGERPRINT_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: ``count`` per ``lang`` and ``phrase``, and ``n_words`` per ``lang``.

    Each ``text`` is lowercased (ASCII only), split into segments on punctuation and line breaks,
    and tokenized on spaces and tabs. A phrase is 1 to ``max_words`` consecutive words in a segment,
    joined by spaces. Only phrases with at least ``min_count`` occurrences, including overlapping
    ones, are returned. Neither ``block_words`` nor ``fingerprint_bits`` affects the result.

    A null ``lang`` defaults to "und". Null and empty texts contribute nothing, and languages with
    no words are omitted. Texts are never truncated, and duplicate rows are each counted. Other
    columns are ignored, and empty input produces empty output.
    """
    if min(min_count, max_words, block_words, fingerprint_bits) < 1:
        raise ValueError("counts and sizes must be positive")
    if block_words > ngrams.BLOCK_WORDS or fingerprint_bits > ngrams.FINGERPRINT_BITS:
        raise ValueError("a pointer and a fingerprint must fit into 64 bits")

    blocks = _store_blocks(docs, block_words, max_words - 1)
    word_totals = materialize(
        blocks.groupBy("lang").agg(F.sum("n_words").alias("n_words"))
    )
    n_buckets = math.ceil(
        (word_totals.agg(F.sum("n_words")).first()[0] or 1) / BUCKET_ENTRIES
    )

    def fingerprint_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            block_id, lang, n_words = (
                row[name].as_py() for name in ("block", "lang", "n_words")
            )
            block = ngrams.Block(row["text"].as_buffer())
            for entries in block.entries(lang, n_words, max_words, fingerprint_bits):
                cols = entries.by_bucket(n_buckets)
                yield pa.record_batch(
                    {"block": np.full(len(cols["bucket"]), block_id), **cols}
                )
            del block
            release_memory()

    def filter_frequent(bucket: pa.Table) -> pa.Table:
        return ngrams.find_frequent_pointers(bucket, min_count)

    n_partitions = math.ceil(n_buckets * max_words / BUCKETS_PER_TASK)
    pointers = (
        blocks.mapInArrow(fingerprint_blocks, ENTRY_SCHEMA)
        .repartition(n_partitions, "length", "bucket")
        .groupBy("length", "bucket")
        .applyInArrow(filter_frequent, POINTER_SCHEMA)
    )
    grouped = _read_phrases(blocks, pointers).groupBy("lang", "phrase")
    phrases = grouped.agg(F.sum("count").alias("count")).where(
        F.col("count") >= min_count
    )
    return materialize(phrases), word_totals


def score_collocations(
    phrases: DataFrame, subsumption_percent: int = SUBSUMPTION_PERCENT
) -> DataFrame:
    """Score the multi-word phrases from :func:`count_phrases` that no longer phrase subsumes.

    Each split point divides a phrase into two parts with counts ``left_count`` and ``right_count``,
    and scores ``floor(1,000,000 * count**2 / (left_count * right_count))``, computed exactly. The
    phrase's ``score`` is the minimum over its split points, with ties going to the earliest. A
    phrase is dropped if a longer frequent phrase contains it and has at least
    ``subsumption_percent`` percent of its count.
    """
    candidates = phrases.withColumn("words", F.split("phrase", " ")).where(
        "size(words) > 1"
    )

    def subphrase_sql(start: str, length: str) -> str:
        return f"array_join(slice(words, {start}, {length}), ' ')"

    # Every subphrase of a frequent phrase is also frequent, so the count lookup always matches.
    subphrases = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "count",
        "cut",
        f"posexplode(array({subphrase_sql('1', 'cut')}, {subphrase_sql('cut + 1', 'size(words)')})) (side, part)",
    )
    counts = phrases.selectExpr("lang", "phrase AS part", "count AS part_count")
    decimal_sql = "CAST({} AS DECIMAL(38, 0))".format
    score_sql = (
        f"({decimal_sql('count')} * count * {SCORE_SCALE}) DIV ({decimal_sql('l')} * r)"
    )
    min_scores = (
        lookup_join(subphrases, counts, ["lang", "part"], "inner")
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "count", "cut")
        .agg(
            F.min_by("part_count", "side").alias("l"),
            F.max_by("part_count", "side").alias("r"),
        )
        .groupBy("lang", "phrase", "count")
        .agg(F.expr(f"min(struct({score_sql} AS score, cut, l, r)) AS weakest"))
    )
    longer_phrase_counts = (
        candidates.where("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS first")
        .groupBy("lang", F.expr(subphrase_sql("first", "length")).alias("phrase"))
        .agg(F.max("count").alias("longer_count"))
    )
    return (
        min_scores.join(longer_phrase_counts, ["lang", "phrase"], "left")
        .where(
            f"longer_count IS NULL OR 100 * longer_count < {subsumption_percent} * count"
        )
        .selectExpr(
            *("lang", "phrase", "count"),
            *("weakest.l AS left_count", "weakest.r AS right_count", "weakest.score"),
        )
    )


def top_collocations(
    docs: DataFrame, top_n: int, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return each language's ``top_n`` collocations, with rank (``place``) and total ``n_words``.

    Score ties are broken by descending count and then by phrase in byte order. See
    :func:`count_phrases` for edge cases and :func:`score_collocations` for the other columns.
    """
    phrases, word_totals = count_phrases(docs, min_count, max_words)
    scored = materialize(score_collocations(phrases))
    ranked = number_rows_per_group(
        scored, ["lang"], F.desc("score"), F.desc("count"), "phrase"
    )
    return lookup_join(
        ranked.where(F.col("place") <= top_n), word_totals, "lang", tiny=True
    )


def _store_blocks(docs: DataFrame, block_words: int, overlap: int) -> DataFrame:
    """Materialize blocks bucketed by id, so cogrouping with pointers does not shuffle the text."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (lang, *block)
            for lang, data in _iter_normalized_chunks(batches)
            for block in ngrams.split_into_blocks(data, block_words, overlap)
        )
        for block_id, block in enumerate(
            blocks, start=TaskContext.get().partitionId() << 32
        ):
            yield pa.record_batch([[value] for value in (block_id, *block)], schema)
            release_memory()

    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))
    lang = F.when(F.isnull("lang"), UNDETERMINED_LANG).otherwise(sanitize_text("lang"))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    blocks = texts.sortWithinPartitions("lang").mapInArrow(build_blocks, BLOCK_SCHEMA)
    bucketing = Bucketing(
        "block", min(estimate_task_count(texts, BLOCK_BUCKET_BYTES), MAX_BUCKETS)
    )
    return materialize(blocks, bucketing=bucketing, parquet_options=BLOCK_OPTIONS)


def _iter_normalized_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield block-sized chunks of normalized bytes per language. Input must be sorted by lang."""
    current_lang, buffer = None, []
    for batch in batches:
        runs = pc.run_end_encode(batch["lang"])
        ends = runs.run_ends.to_pylist()
        for lang, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            for texts in balanced_batches(batch["text"][start:end], BATCH_BYTES):
                if buffer and (
                    lang != current_lang or sum(map(len, buffer)) >= BLOCK_BYTES
                ):
                    yield current_lang, np.concatenate(buffer)
                    buffer = []
                current_lang = lang
                buffer.append(ngrams.normalize(texts))
    if buffer:
        yield current_lang, np.concatenate(buffer)


def _read_phrases(blocks: DataFrame, pointers: DataFrame) -> DataFrame:
    """Resolve each pointer to its ``phrase``, keeping the associated ``count``."""
    schema = to_arrow_schema(StructType.fromDDL(OCCURRENCE_SCHEMA))

    def resolve_pointers(block_table: pa.Table, pointer_table: pa.Table) -> pa.Table:
        release_memory()
        block = ngrams.Block(block_table["text"][0].as_buffer())
        batches = []
        for length in pc.unique(pointer_table["length"]).to_pylist():
            rows = pointer_table.filter(pc.field("length") == length)
            positions = ngrams.from_bytes(rows["pointers"], ngrams.POINTER_BYTES)[0]
            counts = ngrams.from_bytes(rows["counts"], ngrams.COUNT_BYTES)[0].view(
                np.int64
            )
            lang = pa.repeat(block_table["lang"][0].as_py(), len(counts))
            batches.append(
                pa.record_batch(
                    [lang, block.phrases(positions, length), counts], schema
                )
            )
        return pa.Table.from_batches(batches, schema)

    cogrouped = blocks.groupBy("block").cogroup(pointers.groupBy("block"))
    return cogrouped.applyInArrow(resolve_pointers, OCCURRENCE_SCHEMA)
