"""Helpers for reading corpus tables, selecting folds and locating tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_FOLDS = 5

# Public vocabularies: byte-level BPE, lowercase BPE with end-of-word markers, and SentencePiece.
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# End-of-text token id in the byte-level vocabulary.
BYTE_END_ID = 50256


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold (of five); false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(fold)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file; its content is serialized with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
