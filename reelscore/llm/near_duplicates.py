"""Near-duplicate detection using locality-sensitive hashing (LSH) on min-max signatures.

1. Fingerprint the texts in one pass. Link exact duplicates to the copy with the smallest id and
   exclude them from the remaining steps.
2. Assign texts that match in a band to the same bucket. Compare each text with the two hubs (the
   smallest id in a bucket) it shares the most buckets with. This connects even a very large
   cluster of near duplicates at a cost linear in its size.
3. Templated texts fill large buckets without being linked. Re-bucket them by their rarest shingles
   (prefix filtering), since any two near duplicates must share at least one of those.
4. Split buckets that still span several components into block pairs (tiles) of bounded size. Tasks
   prune pairs using compact sketches, with no false negatives, and select the top candidates for
   each text. Repeat with a larger quota until no candidates remain.

Every edge is verified against the full shingle sets. Bucket sizes are not capped, so the connected
components match those of an all-pairs comparison within each bucket.
"""

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.batches import map_texts
from reelscore.llm.columns import filter_rows, sanitize_text
from reelscore.llm.kernels.minmax import SimilarityConfig
from reelscore.operators.graph import label_components
from reelscore.operators.ranking import top_per_group
from reelscore.operators.skew import (
    HotKeys,
    lookup_join,
    apply_bloom_filter,
    repartition_for_compute,
)
from reelscore.sources.scratch import materialize, materialize_with_totals

logger = logging.getLogger(__name__)

BLOCK_SIZE = 512
HUBS_PER_TEXT = 2
# Initial limit on candidates per text in a tile, and the factor it grows by on each iteration.
QUOTA = 8
# A bucket is oversized if it has more than this many texts outside its largest component.
CROWD = 256


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and only that
    document is marked ``kept``. Null texts and texts without words have no shingles and match
    nothing. Texts are never truncated. Rows with the same id are treated as one document, linked to
    the matches of all its texts. Rows with a null id are kept and get a null component. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    fingerprint = map_texts(lambda: likeness.fingerprints, schema)
    fingerprints = materialize(
        texts.withColumn("print", fingerprint).select("doc_id", "print.*")
    )

    exact_edges, unique_fingerprints = _split_exact_duplicates(
        fingerprints.filter("doc_id IS NOT NULL AND n_shingles > 0")
    )
    members = _shared_buckets(unique_fingerprints)
    member_ids, hub_pairs = _pair_with_hubs(members)
    candidates = _get_candidate_texts(texts, member_ids, likeness)
    labels = label_components(
        exact_edges.union(_verify_pairs(hub_pairs, candidates, likeness))
    )
    labels = _resolve_components(
        members.drop("hub"), candidates, labels, likeness, block_size
    )

    labelled = _with_component(fingerprints.select("doc_id", "n_shingles"), labels)
    return labelled.selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns.

    Among rows with the same id, the one whose text sorts first is kept. All rows with a null id
    are kept. See :func:`find_near_duplicates` for other edge cases.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        flags = find_near_duplicates(rows, likeness).filter("doc_id IS NOT NULL")
        duplicate_ids = (
            flags.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
        )
        duplicate_ids, totals = materialize_with_totals(
            duplicate_ids, n_repeated=F.count_if("kept")
        )
        unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti")
        if not totals["n_repeated"]:
            return unique_rows
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
        )
        repeated_rows = rows.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
        return unique_rows.union(
            repeated_rows.withColumn("place", row_number)
            .filter("place = 1")
            .drop("place")
        )

    return filter_rows(docs, ["doc_id", "text"], deduplicate)


def _split_exact_duplicates(fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return edges from each digest's smallest id to its duplicates, and the unique fingerprints."""
    unique_fingerprints = materialize(
        fingerprints.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n"),
            F.first("buckets").alias("buckets"),
        )
    )
    canonical_ids = unique_fingerprints.filter("n > 1").selectExpr(
        "digest", "doc_id AS low"
    )
    edges = lookup_join(
        fingerprints.selectExpr("digest", "doc_id AS high"),
        canonical_ids,
        "digest",
        "inner",
    )
    return (
        materialize(edges.filter("low < high").select("low", "high")),
        unique_fingerprints,
    )


def _shared_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and ``hub`` (smallest id) for buckets with multiple documents."""
    entries = fingerprints.select("doc_id", F.explode("buckets").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")
    )
    hubs = materialize(hubs.filter("hub < top").drop("top"))
    return materialize(lookup_join(entries, hubs, "bucket", "inner"))


def _pair_with_hubs(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the member ids, and pairs of each member (``high``) with its most frequent hubs."""
    # A text has at most one row per band, so one shuffle by id serves both counting and ranking.
    cooccurrences = (
        members.select("doc_id", "hub").repartition("doc_id").groupBy("doc_id", "hub")
    )
    hub_order = [F.expr("doc_id = hub"), F.desc("count"), "hub"]
    top_hubs = top_per_group(
        cooccurrences.count(), ["doc_id"], hub_order, HUBS_PER_TEXT
    )
    top_hubs = materialize(top_hubs.drop("count"))
    hub_pairs = top_hubs.filter("doc_id != hub").selectExpr(
        "hub AS low", "doc_id AS high"
    )
    return top_hubs.filter("place = 1").select("doc_id"), hub_pairs


def _get_candidate_texts(
    texts: DataFrame, ids: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Materialize the texts and sketches for ``ids`` so later steps do not rescan the corpus."""
    candidates = (
        apply_bloom_filter(texts, ids, ["doc_id"])
        .join(ids, "doc_id", "left_semi")
        .distinct()
    )
    sketch_col = map_texts(
        lambda: likeness.sketches, "n_shingles bigint, sketch binary"
    )
    rows = candidates.select(
        "doc_id", sanitize_text().alias("text"), sketch_col.alias("sketched")
    )
    return materialize(rows.select("doc_id", "text", "sketched.*"))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Filter materialized (``low``, ``high``) pairs to those that meet the similarity threshold."""

    @F.arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        return likeness.are_alike(left_texts, right_texts)

    rows, hot_keys = pairs, HotKeys(pairs)
    for side in ("low", "high"):
        texts = candidates.selectExpr(f"doc_id AS {side}", f"text AS {side}_text")
        rows = lookup_join(rows, texts, side, "inner", hot_keys=hot_keys)
    return materialize(
        rows.filter(are_similar("low_text", "high_text")).select("low", "high")
    )


def _resolve_components(
    members: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    likeness: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Update the component labels until they cover all near-duplicate pairs within each bucket."""
    buckets, has_oversized = _find_unresolved_buckets(members, labels)
    if has_oversized:
        members = _split_oversized_buckets(
            members, buckets, candidates, labels, likeness
        )
        buckets, _ = _find_unresolved_buckets(members, labels)
    quota, hot_keys = QUOTA, HotKeys(members)
    while True:
        tiles = _build_block_pairs(
            members, buckets, candidates, labels, block_size, hot_keys
        )
        candidate_matches, totals = materialize_with_totals(
            _name_partners(tiles, likeness, quota),
            n=F.count("*"),
            has_more=F.max("has_more"),
        )
        logger.info("texts have named further partners %d times", totals["n"])
        if totals["n"]:
            pairs = candidate_matches.select(
                "low", F.explode("partners").alias("high")
            ).distinct()
            if not (
                edges := _verify_pairs(materialize(pairs), candidates, likeness)
            ).isEmpty():
                labels = label_components(
                    edges.union(labels.select("component", "node"))
                )
        if not totals["has_more"]:
            return labels
        pending_buckets = (
            candidate_matches.filter("has_more").select("bucket").distinct()
        )
        members = materialize(
            lookup_join(
                members, pending_buckets, "bucket", "left_semi", hot_keys=hot_keys
            )
        )
        buckets, _ = _find_unresolved_buckets(members, labels)
        quota *= QUOTA


def _find_unresolved_buckets(
    members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the buckets that span multiple components, and whether any of them is oversized.

    Each bucket has ``n_in_main`` texts in its largest component, ``main``, and ``n_others`` outside.
    """
    buckets, totals = materialize_with_totals(
        _with_component(members, labels)
        .groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("n"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter("n > largest.count")
        .selectExpr(
            "bucket",
            "largest.component AS main",
            "largest.count AS n_in_main",
            "n - largest.count AS n_others",
        ),
        most=F.zeroifnull(F.max("n_others")),
    )
    logger.info(
        "a bucket has up to %d texts outside its largest component", totals["most"]
    )
    return buckets, totals["most"] > CROWD


def _split_oversized_buckets(
    members: DataFrame,
    buckets: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Re-bucket members so that near duplicates sharing one of ``buckets`` still share a bucket.

    Texts in oversized buckets are reassigned to one bucket per rare shingle. If a shingle bucket is
    also oversized, its texts keep their original buckets, since a text has fewer bands than rare
    shingles.
    """
    members = lookup_join(
        members, buckets.select("bucket", "n_others"), "bucket", "inner"
    )
    members = materialize(
        members.selectExpr("doc_id", "bucket", f"n_others > {CROWD} AS crowded")
    )
    oversized_members = members.filter("crowded")
    texts = _with_component(
        candidates.join(oversized_members, "doc_id", "left_semi"), labels
    )
    prefix_entries = materialize(_select_prefix_shingles(texts, likeness))

    shingle_buckets = materialize(
        prefix_entries.groupBy("shingle")
        .agg(
            F.expr(
                "bool_or(is_rarest) AND min(component) < max(component) AS may_link"
            ),
            F.expr(f"count(*) > {CROWD} AS crowded"),
            # Shingles that occur in exactly the same texts map to the same bucket.
            F.expr("bit_xor(xxhash64(doc_id, text_hash)) AS bucket"),
        )
        .filter("may_link")
    )
    prefix_entries = materialize(
        lookup_join(prefix_entries, shingle_buckets, "shingle", "inner")
        .select(members.columns)
        .distinct()
    )
    fallback_members = oversized_members.join(
        prefix_entries.filter("crowded"), "doc_id", "left_semi"
    )
    return materialize(
        members.union(prefix_entries)
        .filter("NOT crowded")
        .union(fallback_members)
        .drop("crowded")
    )


def _select_prefix_shingles(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Select each text's ``shingle`` rows by prefix filtering (Bayardo, Ma and Srikant, 2007).

    With all sets sorted rarest first, the entire overlap of two near duplicates lies at or after
    their first shared shingle. The overlap is at least ``percent`` of either set, and a somewhat
    larger share of the smaller one, where that shingle is therefore flagged ``is_rarest``.
    """
    hashes = map_texts(lambda: likeness.shingle_hashes, "array<bigint>").alias("hashes")
    text_columns = ["doc_id", "text_hash", "component", "n_shingles"]
    shingle_sets = materialize(
        texts.withColumn("text_hash", F.xxhash64("text")).select(*text_columns, hashes)
    )
    shingles = shingle_sets.select(*text_columns, F.explode("hashes").alias("shingle"))
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )

    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.desc("count"), "shingle"
    )
    percent = likeness.percent
    return (
        lookup_join(shingles, shared_shingles, "shingle", "inner")
        .withColumn("n_behind", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * n_behind >= {percent} * n_shingles")
        .selectExpr(
            "*",
            f"{100 + percent} * n_behind >= {2 * percent} * n_shingles AS is_rarest",
        )
    )


def _build_block_pairs(
    members: DataFrame,
    buckets: DataFrame,
    candidates: DataFrame,
    labels: DataFrame,
    block_size: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Split the unresolved ``buckets`` into blocks and collect the ``members`` of each block pair.

    A bucket's largest component gets its own blocks, which are not paired with each other.
    """
    buckets = buckets.selectExpr(
        "bucket",
        "main",
        f"ceil(n_in_main / {block_size}) AS n_main",
        f"ceil(n_others / {block_size}) AS n_mixed",
    )
    block_expr = """CASE WHEN component = main THEN n_mixed + pmod(xxhash64(doc_id), n_main)
                        ELSE pmod(xxhash64(doc_id), n_mixed) END"""
    paired_blocks_expr = "sequence(0L, n_mixed + if(component = main, 0, n_main) - 1)"
    unresolved_members = lookup_join(
        members, buckets, "bucket", "inner", hot_keys=hot_keys
    )
    entries = (
        _with_component(unresolved_members, labels)
        .join(candidates.drop("text"), "doc_id")
        .withColumn("block", F.expr(block_expr))
        .withColumn("partner", F.explode(F.expr(paired_blocks_expr)))
        .select(
            "bucket",
            F.sort_array(F.array("block", "partner")).alias("tile"),
            F.struct("doc_id", "component", "block", "n_shingles", "sketch").alias(
                "member"
            ),
        )
    )
    grouped = repartition_for_compute(entries, "bucket", "tile").groupBy(
        "bucket", "tile"
    )
    return grouped.agg(F.collect_list("member").alias("members"))


def _name_partners(
    tiles: DataFrame, likeness: SimilarityConfig, quota: int
) -> DataFrame:
    """Find candidate matches (``partners``) for each text (``low``) in each tile of a ``bucket``.

    ``has_more`` marks texts with more candidates than ``quota`` allows.
    """
    column_names = ["bucket", "low", "partners", "has_more"]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_rows = [
                (bucket, *candidate)
                for bucket, tile in zip(batch["bucket"].to_pylist(), batch["members"])
                for candidate in likeness.plausible_pairs(tile.values, quota)
            ]
            if candidate_rows:
                yield pa.record_batch(list(zip(*candidate_rows)), names=column_names)

    schema = "bucket bigint, low bigint, partners array<bigint>, has_more boolean"
    return tiles.mapInArrow(find_candidates, schema)


def _with_component(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(labels.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))
