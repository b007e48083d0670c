"""Document-level and host-level quality filters.

A document is rejected if it is too short or too repetitive. These failures, along with two softer
checks, also count towards its host's failure rate. Each rate is shrunk towards a beta prior
estimated from all hosts, so a few bad pages are not enough to reject a host. If a host's rate is
credibly above the threshold, all its documents are rejected, even those that pass the rules.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import map_texts
from reelscore.llm.columns import filter_rows, apply_to_columns
from reelscore.llm.kernels.measures import METRIC_NAMES, measure_texts
from reelscore.operators.skew import lookup_join
from reelscore.sources.scratch import materialize, materialize_with_totals

# The estimated prior strength (a pseudo-count of documents) is clamped to these bounds.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1000.0
# Skip an optional scheme, credentials and "www.", then capture the host up to a port, path or query.
HOST_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


class QualityRules(NamedTuple):
    """Thresholds for the quality rules. Ratios are given as percentages."""

    least_words: int = 20
    most_repeated_words: int = 30
    # These two thresholds only affect the host failure rate.
    most_symbols: int = 10
    most_repeated_lines: int = 30
    # Reject a host if its rate minus `deviations` standard deviations exceeds this and the mean.
    most_host_failures: int = 50
    deviations: float = 2.0


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates: its mean and strength (a pseudo-count of documents)."""

    mean: float
    strength: float


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``, splitting words on ASCII whitespace.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines``
    (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in a repeated 8-gram). All are 0 for a null or empty text. Existing
    columns with these names are replaced.
    """
    metrics = map_texts(
        lambda: measure_texts, ", ".join(f"{name} bigint" for name in METRIC_NAMES)
    )
    return apply_to_columns(
        docs,
        ["text"],
        lambda rows: rows.withColumn("n", metrics).select(*rows.columns, "n.*"),
    )


def with_quality_flags(
    metrics: DataFrame, source: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``host``, the smoothed ``host_failure_rate`` and ``kept`` to each row.

    ``metrics`` is the output of :func:`with_quality_metrics`. It gets materialized, so drop the
    text first if it is not needed. The ``source`` column holds a URL or hostname. Rows with a null
    or empty source have no host, so only the document-level rules apply. Duplicate rows are counted
    and flagged individually. A value exactly at a threshold passes. Existing columns with the added
    names are replaced, and empty input produces empty output.
    """

    def exceeds_percent(numerator: str, percent: int, denominator: str) -> Column:
        return 100 * F.col(numerator) > percent * F.col(denominator)

    is_short = F.col("n_words") < rules.least_words
    base_failed = is_short | exceeds_percent(
        "n_repeat_words", rules.most_repeated_words, "n_words"
    )
    has_violation = (
        base_failed
        | exceeds_percent("n_symbols", rules.most_symbols, "word_chars")
        | exceeds_percent("n_dup_lines", rules.most_repeated_lines, "n_lines")
    )

    def add_flags(rows: DataFrame) -> DataFrame:
        rows = materialize(
            rows.withColumns({"base_failed": base_failed, "host": extract_host(source)})
        )
        joined = lookup_join(rows, _evaluate_hosts(rows, has_violation, rules), "host")
        is_accepted = ~F.col("base_failed") & ~F.col("rejected").eqNullSafe(True)
        return joined.withColumn("kept", is_accepted).drop("rejected")

    return apply_to_columns(metrics, [source, *METRIC_NAMES], add_flags)


def drop_low_quality(
    docs: DataFrame, source: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`with_quality_flags` marks ``kept``, with columns unchanged."""

    def filter_by_quality(rows: DataFrame) -> DataFrame:
        return with_quality_flags(with_quality_metrics(rows), source, rules).filter(
            "kept"
        )

    return filter_rows(docs, ["text", source], filter_by_quality)


def extract_host(source: str) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL or hostname; null if there is none."""
    address = F.lower(F.trim(F.col(source).cast("string")))
    return F.nullif(F.regexp_extract(address, HOST_PATTERN, 1), F.lit(""))


def estimate_prior(
    mean: float | None, variance: float | None, noise: float | None
) -> BetaPrior:
    """Fit a beta prior to the mean and variance of host failure rates by the method of moments.

    ``noise`` is the mean of ``1 / n_docs`` across hosts: the fraction of the maximum possible
    variance expected from sampling alone. Only the excess reflects real differences between hosts.
    """
    if not variance or noise == 1:
        return BetaPrior(mean or 0.0, MOST_STRENGTH)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / max(correlation, 1 / (MOST_STRENGTH + 1)) - 1
    return BetaPrior(mean, max(strength, LEAST_STRENGTH))


def _evaluate_hosts(
    rows: DataFrame, has_violation: Column, rules: QualityRules
) -> DataFrame:
    """Compute the smoothed ``host_failure_rate`` and the ``rejected`` flag for each ``host``."""
    n_docs = F.col("n_docs")
    n_failed = F.col("n_failed")
    # Weight all hosts equally so that the largest one does not dominate the prior.
    hosts, moments = materialize_with_totals(
        rows.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if(has_violation).alias("n_failed")),
        mean=F.avg(n_failed / n_docs),
        variance=F.var_samp(n_failed / n_docs),
        noise=F.avg(1 / n_docs),
    )
    prior = estimate_prior(**moments)
    posterior_mean = (n_failed + prior.strength * prior.mean) / (
        n_docs + prior.strength
    )
    posterior_stddev = F.sqrt(
        posterior_mean * (1 - posterior_mean) / (n_docs + prior.strength + 1)
    )
    threshold = max(rules.most_host_failures / 100, prior.mean)
    is_rejected = posterior_mean - rules.deviations * posterior_stddev > threshold
    return hosts.select(
        "host", posterior_mean.alias("host_failure_rate"), is_rejected.alias("rejected")
    )
