"""Seeded, stratified holdout splits of exact size.

Each row gets a uniform sort key from the MD5 digest of its values, so a split is deterministic for
a given seed regardless of row order, partitioning or task retries. The rows with the smallest keys
in each stratum are held out. The cutoff key is found by counting, which reduces the split itself
to a plain filter.

The cutoff is close to the sampling fraction, so most rows can be accepted or rejected immediately
(Meng, 2013). Only the waitlisted rows in between store their key, and their number grows with the
square root of the row count. If a cutoff falls outside the waitlist, keys are recomputed for that
stratum's rows on that side of the waitlist. The resulting split is the same either way.
"""

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.functions.numbers import is_present
from reelscore.operators.quantiles import (
    Range,
    exact_quantiles,
    find_order_statistics,
    quantiles_from_counts,
)
from reelscore.operators.ranking import explode_sequence
from reelscore.operators.skew import (
    HotKeys,
    fits_broadcast,
    lookup_join,
    flag_bloom_matches,
    scanned_bytes,
    repartition_small_scan,
)
from reelscore.settings import RATING_SCALE, RATING_STEPS
from reelscore.sources.buckets import Bucketing
from reelscore.sources.scratch import (
    ZSTD_PARQUET_OPTIONS,
    materialize,
    materialize_with_totals,
)

logger = logging.getLogger(__name__)

STRATUM_QUANTILES = (0, 0.25, 0.5, 0.75, 1)
# Thirteen hex digits are 52 bits, which a double represents exactly.
SAMPLE_KEY_HEX_DIGITS = 13
# Sentinel sort keys for rows that were accepted or rejected without being waitlisted.
ACCEPTED, REJECTED = -1.0, 2.0
# The waitlist is sized for a stratum containing this fraction of the rows.
SMALL_STRATUM_FRACTION = 1 / 8
# Bytes per row for estimating a row count from file size, chosen to underestimate the count.
STORED_ROW_BYTES = 12


class Split(NamedTuple):
    """The training (``kept``) and holdout (``held``) sets."""

    kept: DataFrame
    held: DataFrame


class _Cutoff(NamedTuple):
    """A stratum's cutoff key, the number of rows tied at it, and how many of those are held out."""

    draw: float
    n_tied: int
    n_tied_held: int


def rating_digest(namespace: str, seed: int, *extra_cols: str) -> Column:
    """Hash a rating row for sampling, salted with ``namespace`` and ``seed``. Skips null fields."""
    half_stars = (F.col("rating") * 2).try_cast("bigint")
    fields = [
        F.lit(f"{namespace}:{seed}"),
        "user_id",
        "item_id",
        half_stars,
        "rated_at",
        *extra_cols,
    ]
    return F.md5(F.concat_ws(":", *fields))


def pair_fold(n_folds: int) -> Column:
    """Derive a zero-based fold from the user and item ids, so a pair's ratings share a fold."""
    return F.expr(f"int(pmod(user_id % {n_folds} + item_id % {n_folds}, {n_folds}))")


def number_duplicates(df: DataFrame, output_col: str) -> DataFrame:
    """Number the exact duplicates of each row from 1, so that each gets a distinct digest."""
    counts_df = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    # Reuse the aggregated row as the last duplicate, so unique rows are shuffled only once.
    duplicates_df = explode_sequence(
        counts_df.filter("_copies > 1"), F.col("_copies") - 1, output_col
    )
    return counts_df.withColumnRenamed("_copies", output_col).union(
        duplicates_df.drop("_copies")
    )


def stratified_sample(
    df: DataFrame,
    fraction: Fraction,
    digest: Column,
    label_col: str = "rating",
    expected_rows: int | None = None,
    bucketing: Bucketing | None = None,
) -> DataFrame:
    """Add ``stratum`` and ``held``, which is true for ``ceil(fraction * n)`` rows of each stratum.

    Strata are the right-closed intervals between the distinct quartiles of ``label_col``, numbered
    from 1; the first includes the minimum. Rows without a label are dropped. ``digest`` is a
    lowercase hex hash of the row, and the rows that sort first by it are held out.
    ``expected_rows`` sizes the waitlist and never affects the result. If the input has a
    ``bucketing``, it is preserved when the rows are materialized.
    """
    fraction = Fraction(str(fraction))
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the share to hold must be above 0 and at most 1, not {fraction}"
        )
    waitlist_range = _estimate_cutoff_range(
        fraction, SMALL_STRATUM_FRACTION * (expected_rows or _estimate_row_count(df))
    )
    partitioned_df = df if bucketing else repartition_small_scan(df)
    keyed_df = _accept_or_waitlist(
        partitioned_df.filter(is_present(label_col)), digest, waitlist_range
    )
    count_exprs = {
        f"n_{i}": F.count_if(F.col(label_col) == step)
        for i, step in enumerate(RATING_STEPS)
    }
    keyed_df, totals = materialize_with_totals(
        keyed_df, ZSTD_PARQUET_OPTIONS, bucketing, n_rows=F.count("*"), **count_exprs
    )
    stratum, sizes = _compute_strata(
        keyed_df, label_col, totals["n_rows"], [totals[name] for name in count_exprs]
    )
    sort_key = F.coalesce(
        "_draw", F.when(F.col("_accepted"), ACCEPTED).otherwise(REJECTED)
    )
    keyed_df = keyed_df.select(
        *df.columns, sort_key.alias("_draw"), stratum.alias("stratum")
    )
    cutoffs = _find_cutoffs(keyed_df, sizes, fraction)

    if unresolved := {
        stratum_id: cutoff.draw
        for stratum_id, cutoff in cutoffs.items()
        if cutoff.draw in (ACCEPTED, REJECTED)
    }:
        logger.info(
            "the cuts of strata %s lie outside the wait-list", sorted(unresolved)
        )
        needs_key = F.col("stratum").isin(*unresolved) & (
            F.col("_draw") == _value_for_stratum(unresolved)
        )
        recomputed_df = materialize(
            keyed_df.filter(needs_key).withColumn("_draw", _digest_to_uniform(digest))
        )
        keyed_df = keyed_df.filter(~needs_key).union(recomputed_df)
        cutoffs |= _find_cutoffs(
            keyed_df,
            {stratum_id: sizes[stratum_id] for stratum_id in unresolved},
            fraction,
        )

    cutoff_key = _value_for_stratum(
        {stratum_id: cutoff.draw for stratum_id, cutoff in cutoffs.items()}
    )
    flagged_df = keyed_df.withColumn("held", F.col("_draw") <= cutoff_key)
    if any(cutoff.n_tied_held < cutoff.n_tied for cutoff in cutoffs.values()):
        is_at_cutoff = F.col("_draw") == cutoff_key
        resolved_ties_df = _break_cutoff_ties(
            keyed_df.filter(is_at_cutoff), cutoffs, digest
        )
        flagged_df = flagged_df.filter(~is_at_cutoff).unionByName(
            materialize(resolved_ties_df)
        )
    return flagged_df.drop("_draw")


def split_sample(
    sample_df: DataFrame,
    *,
    return_unseen: bool,
    keys: Sequence[str] = ("user_id", "item_id"),
) -> Split:
    """Split a sample so that every key in the holdout set also occurs in the training set.

    Holdout rows with an unseen key move back to the training set if ``return_unseen``, and are
    dropped otherwise. Only the few holdout rows that may have an unseen key are ever shuffled.
    """
    # A key is unseen when all of its rows are held out. Unseen keys are far fewer than seen keys.
    flag_cols = {key: f"_unseen_{key}" for key in keys}
    grouping_flags = (
        (F.grouping(key) == 0).alias(flag_col) for key, flag_col in flag_cols.items()
    )
    unseen_keys_df = materialize(
        sample_df.groupingSets([[key] for key in keys], *keys)
        .agg(F.bool_and("held").alias("held"), *grouping_flags)
        .filter("held")
    )

    def flag_unseen_keys(df: DataFrame) -> DataFrame:
        hot_keys = HotKeys(df)
        for key, flag_col in flag_cols.items():
            lookup_df = unseen_keys_df.filter(flag_col).select(key, flag_col)
            df = lookup_join(df, lookup_df, key, match_nulls=True, hot_keys=hot_keys)
        return df

    is_valid_holdout = reduce(
        operator.and_, map(F.isnull, flag_cols.values()), F.col("held")
    )
    train_df = sample_df.filter("NOT held")
    holdout_df = sample_df.filter("held")
    if not fits_broadcast(unseen_keys_df):
        for key, flag_col in flag_cols.items():
            holdout_df = flag_bloom_matches(
                holdout_df, unseen_keys_df.filter(flag_col), [key], flag_col
            )
        is_bloom_match = reduce(operator.or_, map(F.col, flag_cols.values()))
        bloom_matches_df = materialize(
            holdout_df.filter(is_bloom_match).select(sample_df.columns)
        )
        candidates_df = materialize(flag_unseen_keys(bloom_matches_df))
        holdout_df = holdout_df.filter(~is_bloom_match).select(sample_df.columns)
        holdout_df = holdout_df.union(
            candidates_df.filter(is_valid_holdout).select(sample_df.columns)
        )
        if return_unseen:
            train_df = train_df.union(
                candidates_df.filter(~is_valid_holdout).select(sample_df.columns)
            )
    else:
        holdout_df = flag_unseen_keys(holdout_df).filter(is_valid_holdout)
        if return_unseen:
            # Flagging every row needs no shuffle here, and saves the training set a second scan.
            train_df = flag_unseen_keys(sample_df).filter(~is_valid_holdout)
    splits = train_df, holdout_df
    return Split(
        *(split_df.drop("stratum", "held", *flag_cols.values()) for split_df in splits)
    )


def _digest_to_uniform(digest: Column) -> Column:
    return (
        F.conv(F.substring(digest, 1, SAMPLE_KEY_HEX_DIGITS), 16, 10).cast("bigint")
        / 16**SAMPLE_KEY_HEX_DIGITS
    )


def _estimate_row_count(df: DataFrame) -> int:
    size_bytes = scanned_bytes(df)
    return max(1, df.count() if size_bytes is None else size_bytes // STORED_ROW_BYTES)


def _estimate_cutoff_range(fraction: Fraction, n_rows: float) -> Range:
    # Sort keys are uniform, so the cutoff is within a few standard deviations of the fraction.
    margin = 5 * math.sqrt(fraction * (1 - fraction) / n_rows) + 10 / n_rows
    return Range(fraction - margin, fraction + margin, 2 * margin * n_rows)


def _accept_or_waitlist(
    df: DataFrame, digest: Column, waitlist_range: Range
) -> DataFrame:
    """Flag rows below the waitlist as ``_accepted``, and set ``_draw`` only for waitlisted rows."""
    digest_col = F.col("_digest")

    def is_below(threshold: float) -> Column:
        threshold_hex = f"{math.floor(max(threshold, 0) * 16**SAMPLE_KEY_HEX_DIGITS):0{SAMPLE_KEY_HEX_DIGITS}x}"
        return digest_col < threshold_hex if threshold < 1 else F.lit(True)

    is_accepted = is_below(waitlist_range.low)
    sort_key = F.when(
        ~is_accepted & is_below(waitlist_range.high), _digest_to_uniform(digest_col)
    )
    hashed_df = df.withColumn("_digest", digest)
    return hashed_df.select(
        *df.columns, is_accepted.alias("_accepted"), sort_key.alias("_draw")
    )


def _compute_strata(
    df: DataFrame, label_col: str, n_rows: int, step_counts: Sequence[int]
) -> tuple[Column, dict[int, int]]:
    """Return the stratum expression and the row count of each stratum.

    The input is scanned again only if some labels are not in ``RATING_STEPS``.
    """
    if not n_rows:
        return F.lit(1), {}
    if sum(step_counts) == n_rows:
        quantiles = quantiles_from_counts(
            dict(zip(RATING_STEPS, step_counts)), STRATUM_QUANTILES
        )
    else:
        quantiles = exact_quantiles(
            df, {label_col: Range(*RATING_SCALE)}, STRATUM_QUANTILES
        )[label_col]
    boundaries = sorted(set(quantiles))
    upper_bounds = boundaries[1:] or boundaries
    cumulative_counts = [0, *(bound.n_through for bound in upper_bounds)]
    stratum = sum(
        ((F.col(label_col) > bound.value).cast("int") for bound in upper_bounds[:-1]),
        F.lit(1),
    )
    return stratum, {
        i: cumulative_counts[i] - cumulative_counts[i - 1]
        for i in range(1, len(cumulative_counts))
    }


def _find_cutoffs(
    keyed_df: DataFrame, sizes: Mapping[int, int], fraction: Fraction
) -> dict[int, _Cutoff]:
    order_stats = find_order_statistics(
        keyed_df.select(F.col("stratum").alias("group"), F.col("_draw").alias("value")),
        {
            stratum_id: _estimate_cutoff_range(fraction, size)
            for stratum_id, size in sizes.items()
            if size
        },
        lambda size: [math.ceil(fraction * size)],
    )
    return {
        stratum_id: _Cutoff(
            stat.value, stat.n_through - stat.n_below, rank - stat.n_below
        )
        for stratum_id, stats_by_rank in order_stats.items()
        for rank, stat in stats_by_rank.items()
    }


def _value_for_stratum(values: Mapping[int, float]) -> Column:
    literals = [
        F.lit(values.get(stratum_id, 0))
        for stratum_id in range(1, len(STRATUM_QUANTILES))
    ]
    return F.array(*literals)[F.col("stratum") - 1]


def _break_cutoff_ties(
    tied_df: DataFrame, cuts: Mapping[int, _Cutoff], digest: Column
) -> DataFrame:
    """Set ``held`` for rows tied at a stratum's cutoff, which are nearly always exact duplicates.

    Duplicates are indistinguishable and unbounded in number, so they are aggregated to a count.
    The count is split between training and holdout, then exploded back into rows across many tasks.
    """
    window = Window.partitionBy("stratum").orderBy(digest, *tied_df.columns)
    n_preceding = F.sum("_copies").over(window) - F.col("_copies")
    holdout_quota = _value_for_stratum(
        {stratum_id: cutoff.n_tied_held for stratum_id, cutoff in cuts.items()}
    )
    counts_df = tied_df.groupBy(tied_df.columns).agg(F.count("*").alias("_copies"))
    counts_df = counts_df.withColumn("_n_held", holdout_quota - n_preceding)
    exploded_df = explode_sequence(counts_df, F.col("_copies"), "_copy")
    return exploded_df.select(
        *tied_df.columns, (F.col("_copy") <= F.col("_n_held")).alias("held")
    )
