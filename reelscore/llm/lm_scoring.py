"""Document likelihood under a subword unigram model, summed over all segmentations.

The pieces and their initial weights come from an existing SentencePiece vocabulary. No piece spans
two words, so a document's lattice is a chain of word lattices and its probability is their product.
The forward algorithm therefore runs once per distinct word in the corpus.

Words are split on ASCII whitespace and lowercased (ASCII only). A text's tokens are its words plus
one end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelscore.llm.batches import map_texts
from reelscore.llm.columns import sanitize_text
from reelscore.llm.kernels.lattice import Lattice, PieceModel
from reelscore.llm.kernels.text import (
    balanced_slices,
    lengths_to_offsets,
    find_indices,
    split_words,
)
from reelscore.operators.skew import lookup_join, repartition_for_compute
from reelscore.sources.scratch import (
    materialize,
    materialize_with_totals,
    drop_materialized,
)

WORD_BATCH_BYTES = 8 * 2**20
LATTICE_BATCH_BYTES = 2**17
# The most frequent words are scored map-side, from a broadcast table of at most this many short words.
MAX_COMMON_WORDS = 2**19
MAX_COMMON_WORD_BYTES = 32
# Initial EOS probability, corresponding to an expected text length of 1,000 pieces.
END_PROBABILITY = 1e-3
PSEUDO_COUNT = 0.5
# Per-token values that are summed for each document.
SUM_COLUMNS = ("n_known", "base_score", "score")


class _TrainingStats(NamedTuple):
    """Text, word and distinct word counts for the training set."""

    n_texts: int
    n_words: int
    n_distinct: int

    @property
    def n_tokens(self) -> int:
        return self.n_words + self.n_texts

    def base_score(self, count: Column) -> Column:
        vocab_size = self.n_distinct + (self.n_texts > 0) + 1
        return F.log10(
            (count + PSEUDO_COUNT) / (self.n_tokens + PSEUDO_COUNT * vocab_size)
        )


def load_piece_model(vocabulary_file: str | PathLike) -> PieceModel:
    """Load the pieces of a SentencePiece model, weighted by their scores.

    Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
    the ranks are converted to weights using Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=str(vocabulary_file))
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        i
        for i in range(len(processor))
        if not any(check(i) for check in special_checks)
    ]
    scores = np.array([processor.get_score(i) for i in ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
    pieces = (processor.id_to_piece(i).replace("▁", " ").encode() for i in ids)
    return PieceModel.from_weights(dict(zip(pieces, weights)), END_PROBABILITY)


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    passes: int = 2,
    head_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row's full ``text``.

    Runs ``passes`` iterations of expectation-maximization over all training words to fit the piece
    weights; 0 keeps the vocabulary's weights. The set of pieces is fixed. Each output row has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (the log10 probability of the text) and ``base_score``, a word-level unigram baseline
    with add-0.5 smoothing.

    A null or empty text is scored as just the EOS token. Texts and words are never truncated.
    Duplicate rows and rows with a null ID are each counted and scored. A null ``held_out`` is
    treated as false. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"
    )
    word_counts, stats = _count_words(texts)
    prior = model
    for _ in range(passes):
        piece_counts = _expected_counts(word_counts.filter("count > 0"), model)
        piece_counts[-1] = stats.n_texts
        model = prior.updated(piece_counts)
    word_scores = materialize(_score_words(word_counts, model, stats))
    drop_materialized(word_counts)

    partial_scores = materialize(_score_common_words(texts, word_scores, head_words))
    rare_words = partial_scores.select("row", F.explode("rare").alias("word"))
    rare_scores = lookup_join(
        rare_words, word_scores.drop("count"), "word", "inner"
    ).groupBy("row")
    rare_scores = rare_scores.agg(
        *(F.sum(name).alias(f"rare_{name}") for name in SUM_COLUMNS)
    )

    def build_total(name: str, eos_value: Column | float) -> Column:
        return (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) + eos_value).alias(
            name
        )

    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        F.expr("n_words + 1 AS n_tokens"),
        build_total("n_known", min(stats.n_texts, 1)),
        F.lit(stats.n_tokens).cast("bigint").alias("train_tokens"),
        build_total("base_score", stats.base_score(F.lit(stats.n_texts))),
        build_total("score", float(model.log_probs[-1]) / math.log(10)),
    )


def _count_words(texts: DataFrame) -> tuple[DataFrame, _TrainingStats]:
    """Return each distinct ``word`` with its training ``count`` (possibly 0), and training stats."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            sizes = pc.binary_length(batch["text"]).to_numpy()
            for rows in balanced_slices(sizes, WORD_BATCH_BYTES):
                words = split_words(pc.ascii_lower(batch["text"][rows]))
                train_codes = words.codes[is_training[rows][words.rows]]
                counts = np.bincount(train_codes, minlength=len(words.distinct))
                yield pa.record_batch({"word": words.distinct, "count": counts})

    sanitized = texts.select("held_out", sanitize_text().alias("text"))
    partial_counts = sanitized.mapInArrow(count_partition, "word string, count bigint")
    word_counts, totals = materialize_with_totals(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        n_words=F.coalesce(F.sum("count"), F.lit(0)),
        n_distinct=F.count_if(F.col("count") > 0),
    )
    return word_counts, _TrainingStats(texts.filter("NOT held_out").count(), **totals)


def _iter_lattices(
    batches: Iterator[pa.RecordBatch], model: PieceModel
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in batches:
        sizes = pc.binary_length(batch["word"]).to_numpy()
        for rows in balanced_slices(sizes, LATTICE_BATCH_BYTES):
            yield batch[rows], Lattice(model, batch["word"][rows])


def _expected_counts(word_counts: DataFrame, model: PieceModel) -> np.ndarray:
    """Compute each piece's expected count (the E-step). Each task emits one row per piece used."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probs))
        for batch, lattice in _iter_lattices(batches, model):
            counts += lattice.expected_counts(batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "piece bigint, uses double")
    pieces, counts = partial_counts.groupBy("piece").sum("uses").toArrow().columns
    return np.bincount(
        pieces.to_numpy(), counts.to_numpy(), len(model.log_probs)
    ).astype(float)


def _score_words(
    word_counts: DataFrame, model: PieceModel, stats: _TrainingStats
) -> DataFrame:
    """Add the ``SUM_COLUMNS`` values for a single occurrence of each word."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, lattice in _iter_lattices(batches, model):
            yield batch.append_column(
                "score", pa.array(lattice.log_likelihoods() / math.log(10))
            )

    scored = repartition_for_compute(word_counts, "word").mapInArrow(
        score_partition, "word string, count bigint, score double"
    )
    count = F.col("count")
    return scored.withColumns(
        {"n_known": F.least(count, F.lit(1)), "base_score": stats.base_score(count)}
    )


def _collect_common_words(word_scores: DataFrame, max_words: int) -> pa.Table:
    """Collect short words, using the lowest count threshold that keeps at most ``max_words``."""
    short_words = word_scores.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    # A corpus of n tokens has only about sqrt(n) distinct counts, so the global window is small.
    histogram = short_words.groupBy("count").agg(F.count("*").alias("n_words"))
    running_total = F.sum("n_words").over(Window.orderBy(F.desc("count")))
    within_limit = histogram.withColumn("so_far", running_total).filter(
        F.col("so_far") <= max_words
    )
    (min_count,) = within_limit.agg(F.min("count")).first()
    return (
        short_words.filter(F.col("count") >= min_count)
        .select("word", *SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _score_common_words(
    texts: DataFrame, word_scores: DataFrame, head_words: int
) -> DataFrame:
    """Return each text's ``row`` ID, ``SUM_COLUMNS`` totals over common words, and ``rare`` words.

    Only the rare words need a shuffle to join with their scores, and none of them is a hot key.
    """
    broadcast_words = texts.sparkSession.sparkContext.broadcast(
        _collect_common_words(word_scores, head_words)
    )

    def score_batch(batch: pa.Array) -> pa.StructArray:
        common_words = broadcast_words.value
        words = split_words(pc.ascii_lower(batch))
        indices = find_indices(common_words["word"].cast(pa.string()), words.distinct)
        # Words missing from the broadcast table have index -1, which selects the appended zero.
        sums = {
            name: words.total(np.append(common_words[name], 0)[indices])
            for name in SUM_COLUMNS
        }
        is_rare = (indices < 0)[words.codes]
        rare_words = words.distinct.take(words.codes[is_rare])
        columns = {
            "n_words": np.diff(words.offsets),
            **{
                name: pa.array(sums[name]).cast(common_words[name].type)
                for name in SUM_COLUMNS
            },
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.offsets], rare_words
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = "n_words bigint, n_known bigint, base_score double, score double, rare array<string>"
    scored = texts.withColumn(
        "sums", map_texts(lambda: score_batch, schema, WORD_BATCH_BYTES)
    )
    return scored.selectExpr(
        "doc_id", "held_out", "sums.*", "monotonically_increasing_id() AS row"
    )
