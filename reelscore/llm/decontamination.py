"""Benchmark contamination detection and removal using only Spark SQL expressions.

The benchmark's word windows (n-grams) are hashed and broadcast as a Bloom filter of bounded size.
The corpus is scanned once without a shuffle: at each word that could start a window, the candidate
window is hashed and checked against the filter. The few candidates that pass are joined to the
benchmark windows for exact verification. Only those and one row per document are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching
ignores ASCII case, punctuation and whitespace.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.columns import filter_rows
from reelscore.operators.skew import lookup_join
from reelscore.sources.scratch import materialize

# Non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WINDOW_WORDS = 10
BROADCAST_BYTES = 64 * 2**20
# Size of a row with two numeric columns in a broadcast table.
ROW_BYTES = 32
# Each hash selects one 64-bit cell of the Bloom filter and sets this many bits in it.
BITS_PER_HASH = 5
# Scan long texts in blocks of this many words, so exploded rows do not copy the full word array.
BLOCK_WORDS = 256
# Key documents by id and text hash, so rows with the same id but different text do not share hits.
DOCUMENT_KEYS = ["doc_id", "text_hash"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the words in each document that overlap with the benchmark.

    Returns one row per document with ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``spans``
    and ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item yields sliding windows of
    ``window_words`` words; a shorter item is a single window. A word is a hit if it falls within a
    matched window. ``spans`` holds the maximal runs of hits as zero-based ``[start, end)`` word
    offsets. ``item_ids`` holds the ids of the matched items as sorted strings.

    Each of the two broadcast tables is capped at ``broadcast_bytes``. A larger benchmark only
    raises the false positive rate before exact verification: by default, about 1 in 2,000 positions
    for two million windows, and 1 in 150 for ten million.

    Null texts in either input are treated as empty. Items with a null id produce hits but are
    omitted from ``item_ids``. Duplicate items count once, as do rows of ``docs`` with the same id
    (possibly null) and text. Texts are never truncated, and other columns are ignored. An empty
    benchmark produces no hits, and empty ``docs`` produces empty output.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    max_rows = max(broadcast_bytes // ROW_BYTES, window_words)
    candidates = materialize(
        _find_candidate_windows(
            _explode_word_positions(docs, window_words), windows, max_rows, window_words
        )
    )
    hits = lookup_join(
        candidates.filter("window IS NOT NULL"), windows, "window", "inner"
    ).selectExpr(
        *DOCUMENT_KEYS,
        "n_words",
        "struct(start, size(window) AS width) AS found",
        "item_ids",
    )
    all_docs = candidates.filter("start = 0").select(*DOCUMENT_KEYS, "n_words")
    hits = hits.unionByName(all_docs, allowMissingColumns=True)

    def flatten_distinct_sorted(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(arrays)))

    def get_word_positions(window: Column) -> Column:
        return F.sequence(window["start"], window["start"] + window["width"] - 1)

    hits_per_doc = hits.groupBy(*DOCUMENT_KEYS, "n_words").agg(
        flatten_distinct_sorted(
            F.transform(F.collect_set("found"), get_word_positions)
        ).alias("hit"),
        flatten_distinct_sorted(F.collect_set("item_ids")).alias("item_ids"),
    )
    spans_sql = """zip_with(
        filter(hit, (word, n) -> NOT get(hit, n - 1) <=> word - 1),
        filter(hit, (word, n) -> NOT get(hit, n + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    return hits_per_doc.selectExpr(
        *DOCUMENT_KEYS,
        "n_words",
        "bigint(size(hit)) AS n_hit",
        f"{spans_sql} AS spans",
        "item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all columns."""

    def filter_uncontaminated(df: DataFrame) -> DataFrame:
        return _with_spans(df, benchmark, window_words).filter("spans IS NULL")

    return filter_rows(docs, ["doc_id", "text"], filter_uncontaminated)


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their trailing separators from ``text``, keeping all rows.

    Everything else is unchanged, including null texts and other columns.
    """
    prefix = F.regexp_extract("text", f"^[{SEPARATORS}]*", 0)
    words = F.regexp_extract_all("text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
    clean_segments = F.expr("""zip_with(
        concat(array(0), spans.end), concat(spans.start, array(size(words))),
        (first, stop) -> slice(words, first + 1, stop - first))""")
    has_hits = F.col("spans").isNotNull()
    cleaned_text = F.when(
        has_hits, F.concat(prefix, F.array_join(F.flatten(clean_segments), ""))
    )

    def remove_spans(df: DataFrame) -> DataFrame:
        annotated_df = _with_spans(df, benchmark, window_words)
        tokenized_df = annotated_df.withColumn("words", F.when(has_hits, words))
        return tokenized_df.withColumn("text", cleaned_text.otherwise(F.col("text")))

    return filter_rows(docs, ["doc_id", "text"], remove_spans)


def _with_spans(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    contamination = find_contamination(docs, benchmark, window_words)
    spans = materialize(
        contamination.filter("n_hit > 0").select(*DOCUMENT_KEYS, "spans")
    )
    keyed_docs = docs.withColumn("text_hash", F.xxhash64("text"))
    return lookup_join(keyed_docs, spans, DOCUMENT_KEYS, match_nulls=True)


def _words() -> Column:
    text = F.coalesce("text", F.lit(""))
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(f"[^{SEPARATORS}]+"), 0).alias(
        "words"
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with its ``item_ids``."""
    starts = f"sequence(1, greatest(size(words) - {window_words} + 1, 1))"
    return materialize(
        benchmark.select(F.col("item_id").cast("string"), _words())
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts}, n -> slice(words, n, {window_words}))) window",
        )
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _explode_word_positions(docs: DataFrame, window_words: int) -> DataFrame:
    """Explode documents into one row per ``word``, keeping one row for documents with no words.

    ``start`` is the word's index in the text, and ``offset`` is its index in the ``block``.
    """
    blocks = f"""transform(
        sequence(0, greatest(size(words) - 1, 0), {BLOCK_WORDS}),
        n -> slice(words, n + 1, {BLOCK_WORDS + window_words - 1}))"""
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words())
        .selectExpr(
            *DOCUMENT_KEYS,
            "bigint(size(words)) AS n_words",
            f"posexplode({blocks}) AS (number, block)",
        )
        .selectExpr(
            "*", f"posexplode_outer(slice(block, 1, {BLOCK_WORDS})) AS (offset, word)"
        )
        .withColumn("start", F.expr(f"number * {BLOCK_WORDS} + coalesce(offset, 0)"))
    )


def _find_candidate_windows(
    positions: DataFrame, windows: DataFrame, max_rows: int, window_words: int
) -> DataFrame:
    """Return each ``window`` that passes the Bloom filter, with its ``start`` position.

    Each document's first position is always kept. The blocked Bloom filter has ``max_rows`` cells,
    and only the non-empty ones are broadcast.
    """

    def prefix_hash_sql(word: str) -> str:
        return f"pmod(xxhash64({word}), {max_rows // window_words})"

    cell = f"pmod(shiftright(key, 32), {max_rows})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(key >> {6 * i} & 63))" for i in range(BITS_PER_HASH)
    )
    prefixes = windows.selectExpr(
        f"{prefix_hash_sql('window[0]')} AS opening", "size(window) AS width"
    )
    prefixes = prefixes.distinct()
    bloom_filter = windows.selectExpr("xxhash64(window) AS key").groupBy(
        F.expr(cell).alias("cell")
    )
    bloom_filter = bloom_filter.agg(F.expr(f"bit_or({bitmask}) AS bits"))
    words = "slice(block, offset + 1, width)"
    return (
        positions.join(
            F.broadcast(prefixes),
            F.expr(f"{prefix_hash_sql('word')} = opening"),
            "left",
        )
        .withColumn("key", F.expr(f"IF(width IS NULL, NULL, xxhash64({words}))"))
        .join(
            F.broadcast(bloom_filter),
            F.expr(f"{cell} = cell AND ({bitmask}) & ~bits = 0"),
            "left",
        )
        .filter("cell IS NOT NULL OR start = 0")
        .selectExpr(
            *DOCUMENT_KEYS,
            "n_words",
            "start",
            f"IF(cell IS NULL, NULL, {words}) AS window",
        )
    )
