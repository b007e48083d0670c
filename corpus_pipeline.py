"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. The
first four stages only filter rows and preserve all input columns, regardless of their names. The
last returns the token ids of each sequence and the position of each document chunk within it. All
stages process texts without truncation and return empty output for empty input. Duplicate rows are
treated identically until the third stage deduplicates them.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelscore.llm.decontamination import drop_contaminated
from reelscore.llm.near_duplicates import drop_near_duplicates
from reelscore.llm.packing import pack_token_ids
from reelscore.llm.quality import drop_low_quality
from reelscore.llm.reports import toxicity_classifier
from reelscore.llm.tables import (
    BYTE_END_ID,
    BYTE_TOKENIZER,
    read_corpus,
    tokenizer_path,
)
from reelscore.llm.toxicity import drop_toxic
from reelscore.sources.scratch import scratch_scope
from reelscore.sources.snapshots import output_folder, publish


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from mostly low-quality hosts."""
    return drop_low_quality(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity score of 0.5 or higher, keeping null and empty texts.

    If either class has no labelled examples, keep all texts and add a warning to the manifest.
    """
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Rows with no words or a null id are always kept. For duplicate ids, the first text is kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain a word window from a benchmark item, keeping null and empty texts."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document token ids into sequences; a null or empty text yields only the end token.

    Returns one row per chunk. The first chunk of each sequence (``bin_offset`` 0) also holds the
    full padded ``sequence_ids``.
    """
    sequences = pack_token_ids(docs, tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID)
    return sequences.selectExpr("*", "inline(chunks)").selectExpr(
        *("doc_id", "doc_offset", "n_tokens", "bin_id", "bin_offset", "capacity"),
        "IF(bin_offset = 0, ids, NULL) AS sequence_ids",
    )


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, publishing each output as Parquet and reading it back."""
    docs = read_corpus(spark, sf_dir)
    output_root = output_folder(spark, output_dir)
    for name, stage in STAGES:
        with scratch_scope(spark), _capture_warnings() as warnings:
            stage_df = stage(spark, docs, sf_dir)
            docs = publish(output_root / name, {"rows": stage_df}, warnings=warnings)[
                "rows"
            ]
    return docs


@contextmanager
def _capture_warnings() -> Iterator[list[str]]:
    messages = []
    logger = logging.getLogger("reelscore")

    class CaptureHandler(logging.Handler):
        def emit(self, record: logging.LogRecord) -> None:
            messages.append(record.getMessage())

    logger.addHandler(handler := CaptureHandler(logging.WARNING))
    try:
        yield messages
    finally:
        logger.removeHandler(handler)
