"""A random forest regressor for training sets too large to cache as objects.

The algorithm matches MLlib's regressor: 32 bins per feature, a bootstrap sample per tree, a third
of the features per node, and splits chosen by variance reduction. However, examples are stored
once, in about 15 bytes each, and one scan grows all trees by a level. Only aggregates per node and
candidate split are shuffled, and their number does not grow with the training set.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.models.tree_sums import FLAG_BYTES, answer_sums, mean_of_leaves, pack
from reelscore.operators.blocks import CELL_FILES
from reelscore.sources.scratch import (
    ZSTD_PARQUET_OPTIONS,
    materialize,
    drop_materialized,
)

BINS = 32
# Number of examples sampled to compute bin edges. The trees are trained on the full dataset.
BIN_SAMPLE_SIZE = 10_000
# Sentinel splits: ALWAYS matches every example; NEVER matches none and is used for leaves.
ALWAYS, NEVER = (0, 0, -1), (0, 0, 0)
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass(frozen=True)
class TreeEnsemble:
    """A trained forest: bin edges per numeric feature, and splits and leaf values per tree."""

    cuts: list[list[float]]
    questions: list[list[list[int]]]
    leaves: list[list[float]]

    def prediction(self, feature_cols: Sequence[Column]) -> Column:
        """Return the mean prediction of all trees, given the features used in training."""
        model = self.cuts, np.array(self.questions), np.array(self.leaves)
        return F.arrow_udf(lambda *arrays: mean_of_leaves(arrays, *model), "double")(
            *feature_cols
        )


def train_trees(
    train_df: DataFrame,
    sample_df: DataFrame,
    *,
    n_trees: int,
    depth: int,
    least_leaf_rows: int,
    seed: int,
    bootstrap: bool = True,
) -> TreeEnsemble:
    """Train a random forest regressor.

    The columns must be numeric features, then an int of 32 bit flags, then a double label, all
    non-null. Bin edges are the quantiles of ``sample_df``, a sample of about ``BIN_SAMPLE_SIZE``
    training rows. With a single tree, every feature is considered at every node.
    """
    cuts = [
        _compute_bin_edges(values.to_numpy())
        for values in sample_df.toArrow().columns[:-2]
    ]
    schema = "pack_id bigint, codes binary, labels binary"
    packed_df = train_df.mapInArrow(partial(pack, cuts=cuts), schema)
    with _disable_batch_byte_limit(train_df.sparkSession):
        packed_df = materialize(
            packed_df, parquet_options=CELL_FILES | ZSTD_PARQUET_OPTIONS
        )

    feature_ids, splits = _build_candidate_splits(cuts)
    n_features = feature_ids[-1] + 1
    seed = seed % 2**64
    max_features = n_features if n_trees == 1 else math.ceil(n_features / 3)
    rng = np.random.default_rng(seed)
    trees = np.full((n_trees, 1, 3), NEVER)
    node_values = np.zeros((n_trees, 1))
    is_active = np.ones((n_trees, 1), bool)
    for _ in range(max(depth, 1)):
        feature_ranks = rng.permuted(
            np.tile(np.arange(n_features), (*is_active.shape, 1)), axis=-1
        )
        split_mask = (feature_ranks < max_features)[..., feature_ids] & (depth > 0)
        split_mask[..., 0] = True
        split_mask &= is_active[..., None]
        weights, label_sums = _aggregate_split_stats(
            packed_df, trees, splits, split_mask, seed if bootstrap else None
        )

        best_idx, node_values = _find_best_splits(
            weights, label_sums, node_values, least_leaf_rows
        )
        trees = np.hstack(
            [trees, np.where(best_idx[..., None] > 0, splits[best_idx], NEVER)]
        )
        is_active = np.repeat(best_idx > 0, 2, axis=1)
        if not is_active.any():
            break
    drop_materialized(packed_df)
    return TreeEnsemble(cuts, trees.tolist(), node_values.tolist())


@contextmanager
def _disable_batch_byte_limit(spark: SparkSession) -> Iterator[None]:
    """Temporarily skip Spark's per-row Arrow batch size check; fixed-width rows don't need it."""
    previous_limit = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_CONF, previous_limit)


def _compute_bin_edges(sample: np.ndarray) -> list[float]:
    """Return midpoints of adjacent distinct values, or those nearest the quantiles if too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= BINS:
        return midpoints.tolist()
    quantile_ranks = np.arange(1, BINS) * len(sample) / BINS
    nearest_idx = np.abs(np.cumsum(counts[:-1]) - quantile_ranks[:, None]).argmin(
        axis=1
    )
    return midpoints[np.unique(nearest_idx)].tolist()


def _build_candidate_splits(
    cuts: Sequence[Sequence[float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and predicates of all candidate splits, with ``ALWAYS`` first."""
    numeric_splits = [
        (i, i, 255, j) for i, edges in enumerate(cuts) for j in range(len(edges))
    ]
    flag_splits = [
        (len(cuts) + i, len(cuts) + i // 8, 1 << i % 8, 0)
        for i in range(8 * FLAG_BYTES)
    ]
    candidates = np.array([(0, *ALWAYS), *numeric_splits, *flag_splits])
    return candidates[:, 0], candidates[:, 1:]


def _aggregate_split_stats(
    packed_df: DataFrame,
    trees: np.ndarray,
    questions: np.ndarray,
    asked: np.ndarray,
    seed: int | None,
) -> np.ndarray:
    """Sum the weights and labels of matching examples per tree, node and split, in one pass."""
    sum_partition = partial(
        answer_sums, trees=trees, questions=questions, asked=asked, seed=seed
    )
    partial_sums = packed_df.mapInArrow(
        sum_partition, "cell bigint, weight double, total double"
    )
    cell_ids, *sum_cols = (
        partial_sums.groupBy("cell").sum("weight", "total").toArrow().columns
    )
    sums = np.zeros((2, asked.size))
    sums[:, cell_ids.to_numpy()] = [column.to_numpy() for column in sum_cols]
    return sums.reshape(2, *asked.shape)


def _find_best_splits(
    weights: np.ndarray,
    label_sums: np.ndarray,
    node_values: np.ndarray,
    least_leaf_rows: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split index (0 if there is no gain) and the next level's values.

    A leaf propagates its value to the child that receives all of its examples.
    """
    weights, label_sums = (
        np.stack([x[..., :1] - x, x], axis=-1) for x in (weights, label_sums)
    )
    means = label_sums / np.maximum(weights, 1)
    gains = weights.prod(axis=-1) * (means[..., 0] - means[..., 1]) ** 2
    best_idx = np.where(weights.min(axis=-1) >= least_leaf_rows, gains, 0).argmax(
        axis=-1
    )

    node_means = np.where(weights[..., 0, 1] > 0, means[..., 0, 1], node_values)
    child_means = np.take_along_axis(means, best_idx[..., None, None], axis=2)[:, :, 0]
    return best_idx, np.where(
        best_idx[..., None] > 0, child_means, node_means[..., None]
    ).reshape(len(best_idx), -1)
