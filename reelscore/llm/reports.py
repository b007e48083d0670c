"""Jobs that apply each corpus operator to a full table with the default settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.llm import tables
from reelscore.llm.chat import format_conversations
from reelscore.llm.collocations import top_collocations
from reelscore.llm.decontamination import cut_contaminated_spans, find_contamination
from reelscore.llm.kernels.compression import CompressionClassifier
from reelscore.llm.kernels.minmax import SimilarityConfig
from reelscore.llm.lm_scoring import load_piece_model, score_documents
from reelscore.llm.near_duplicates import find_near_duplicates
from reelscore.llm.packing import pack_documents
from reelscore.llm.prefix_trie import build_prefix_trie, with_ending_digests
from reelscore.llm.quality import with_quality_metrics, with_quality_flags
from reelscore.llm.retrieval_packing import pack_by_retrieval
from reelscore.llm.sharding import assign_shards, shard_for_key, write_shards
from reelscore.llm.tables import in_fold, read_corpus, tokenizer_path
from reelscore.llm.token_counts import with_token_counts
from reelscore.llm.token_store import ids_crc32, read_token_store, write_token_store
from reelscore.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, with_toxicity
from reelscore.sources.snapshots import output_folder

# Held-out folds for the toxicity classifier and the language model.
TOXICITY_FOLD = 0
LIKELIHOOD_FOLD = 1
CONTEXT_TOKENS = 1024
N_SHARDS = 40
# Per-record overhead in a shard, on top of the text size.
RECORD_BYTES = 16
END_ID = 1
PHRASES_PER_LANGUAGE = 2000


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams and keep one per group."""
    return find_near_duplicates(read_corpus(spark, data_dir), SimilarityConfig(width=2))


def toxicity_classifier(
    spark: SparkSession, data_dir: str
) -> CompressionClassifier | None:
    """Train the toxicity classifier on the labelled documents outside the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels").filter(~in_fold(TOXICITY_FOLD))
    return fit_toxicity(read_corpus(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; ``held_out`` marks the 20% reserved for evaluation."""
    scored = with_toxicity(
        read_corpus(spark, data_dir), toxicity_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text, with the spans of the assistant's messages."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    tokenizer = tokenizer_path(tables.BYTE_TOKENIZER, tokenizer_dir)
    docs = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "bigint(coalesce(octet_length(text), 0)) AS n_bytes", "text"
    )
    counts = with_token_counts(docs, tokenizer).drop("text")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 equally weighted shards and show the effect of adding a 41st."""
    records = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        f"bigint(coalesce(octet_length(text), 0)) + {RECORD_BYTES} AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
    )
    sharded = assign_shards(records, [1] * N_SHARDS)
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [1] * (N_SHARDS + 1))
    )


def lattice_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's likelihood under a subword model adapted to 80% of the corpus."""
    model = load_piece_model(tokenizer_path(tables.PIECE_VOCABULARY, tokenizer_dir))
    return score_documents(
        read_corpus(spark, data_dir), model, in_fold(LIKELIHOOD_FOLD)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents by the quality rules and source failure rate."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "source")
    return with_quality_flags(with_quality_metrics(docs).drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate"),
    )


def token_store_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to an ORC token store and return an index of the stored documents."""
    store = output_folder(spark, output_dir) / "token_store"
    tokenizer = tokenizer_path(tables.WORD_TOKENIZER, tokenizer_dir)
    write_token_store(read_corpus(spark, data_dir), store, tokenizer, END_ID)
    return read_token_store(store).withColumn("ids_crc32", ids_crc32("ids")).drop("ids")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 tokens; long documents get a row per chunk."""
    tokenizer = tokenizer_path(tables.BYTE_TOKENIZER, tokenizer_dir)
    counts = with_token_counts(read_corpus(spark, data_dir), tokenizer)
    return pack_documents(counts.selectExpr("doc_id", "n_tokens + 1 AS n_tokens"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def decontaminated_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Remove benchmark passages, write the documents as shards, and return each shard's size.

    Every row is written, with its other columns unchanged. The ``shards`` folder must not exist.
    """
    docs, benchmark = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sharded = assign_shards(cut_contaminated_spans(docs, benchmark), [1] * n_shards)
    folder = output_folder(spark, output_dir) / "shards"
    write_shards(sharded, folder)
    stored = spark.read.schema(sharded.schema).parquet(folder.path)
    return stored.groupBy("shard").agg(
        F.count("*").alias("n_docs"),
        F.zeroifnull(F.sum(F.octet_length("text"))).alias("n_bytes"),
    )


def shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prefix trie of conversation turns and report the savings from prefix sharing."""
    return with_ending_digests(
        build_prefix_trie(read_corpus(spark, data_dir, "conversations"))
    )


def related_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into sequences of 2,048 token ids."""
    tokenizer = tokenizer_path(tables.BYTE_TOKENIZER, tokenizer_dir)
    return pack_by_retrieval(read_corpus(spark, data_dir), tokenizer, END_ID)


def related_sequence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents and return one row per piece, with a checksum of its token ids."""
    sequences = related_sequences(spark, data_dir, tokenizer_dir)
    return sequences.select("sequence_id", "ids", F.inline("pieces")).selectExpr(
        *("doc_id", "start", "length"),
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        *("doc_tokens", "sequence_id", "offset", "score"),
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return top_collocations(
        read_corpus(spark, data_dir), PHRASES_PER_LANGUAGE
    ).selectExpr(
        *("lang", "place AS rank", "phrase"),
        *("count AS a", "left_count AS l", "right_count AS r", "n_words AS n", "score"),
    )
