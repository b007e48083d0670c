"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and another on non-toxic text. Each window of a
document is compressed with both. Windows where the toxic dictionary saves a calibrated number of
bytes count as evidence of toxicity, which a logistic function maps to a probability.
"""

import logging
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.batches import map_texts
from reelscore.llm.columns import filter_rows, sanitize_text
from reelscore.llm.kernels.compression import CompressionClassifier, train_classifier

logger = logging.getLogger(__name__)

# Per-class limits on the training sample size.
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 8 * 2**20
TOXICITY_THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> CompressionClassifier | None:
    """Train on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``sample_rows`` untruncated texts and ``sample_bytes`` bytes per class, ordered
    by a hash of the id. Null labels, null or empty texts, and texts larger than a quarter of
    ``sample_bytes`` are excluded. Rows are deduplicated, and an id with conflicting labels is
    treated as toxic. Returns None if either class has no examples.
    """
    classes = labels.filter(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    classes = classes.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    class_counts = Counter(dict(classes.groupBy("toxic").count().collect()))

    def sample_class(label: bool) -> DataFrame:
        # Pre-filter by hash to avoid sorting ids that will not be in the top sample_rows.
        fraction = (2 * sample_rows + 100) / max(class_counts[label], 1)
        is_candidate = (F.col("toxic") == label) & (
            sort_keys[0] / 2.0**64 + 0.5 <= fraction
        )
        return classes.filter(is_candidate).orderBy(*sort_keys).limit(sample_rows)

    ids_df = F.broadcast(sample_class(True).union(sample_class(False)))
    text_bytes = F.octet_length("text")
    texts = (
        docs.select("doc_id", "text")
        .join(ids_df, "doc_id")
        .withColumn("text", sanitize_text())
    )
    running_bytes = F.sum(text_bytes).over(
        Window.partitionBy("toxic").orderBy(*sort_keys, "text")
    )
    sample = (
        texts.filter(text_bytes.between(1, sample_bytes // 4))
        .distinct()
        .withColumn("filled", running_bytes)
        .filter(F.col("filled") <= sample_bytes)
        .select("toxic", "filled", "text")
        .toArrow()
        .sort_by([("toxic", "ascending"), ("filled", "ascending")])
    )
    is_toxic = sample["toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        logger.warning("toxicity cannot be learned without examples of both classes")
        return None
    toxic_prior = class_counts[True] / class_counts.total()
    sample = sample["text"].cast("string").combine_chunks()
    classifier = train_classifier(sample, is_toxic, toxic_prior)
    # Arrow's memory pool would otherwise hold the freed pages until the application exits.
    del sample
    pa.default_memory_pool().release_unused()
    return classifier


def with_toxicity(
    docs: DataFrame, classifier: CompressionClassifier | None
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic, without a shuffle.

    The score is 0 if the text is null or has no words, or if ``classifier`` is None. Rows are
    scored independently, so duplicates are preserved and empty input returns an empty result.
    An existing ``score`` column is replaced.
    """
    score = map_texts(lambda: classifier.scores, "double") if classifier else F.lit(0.0)
    return docs.withColumn("score", score)


def drop_toxic(
    docs: DataFrame,
    classifier: CompressionClassifier | None,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the rows that score strictly below ``threshold``, with their columns unchanged."""
    is_clean = F.col("score") < threshold
    return filter_rows(
        docs, ["text"], lambda df: with_toxicity(df, classifier).filter(is_clean)
    )
