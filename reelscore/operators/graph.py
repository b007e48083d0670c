"""Graph algorithms on edge lists, including the bipartite user-item graph of ratings."""

import logging
import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.operators.skew import HotKeys, lookup_join
from reelscore.sources.scratch import (
    materialize,
    materialize_with_totals,
    drop_materialized,
)

logger = logging.getLogger(__name__)

# Scale the task count down as the graph contracts, so later passes don't write many small files.
EDGES_PER_TASK = 250_000


def k_core(ratings: DataFrame, k: int) -> DataFrame:
    """Find the largest subgraph in which every user and item has degree at least ``k``.

    Returns ``factor`` (``user`` or ``item``), ``entity_id`` and ``n_partners``. Nodes with a lower
    degree are pruned iteratively until none remain. Each pass keeps only the edges between the
    remaining nodes and drops the previous pass's materialized tables.
    """
    edges = materialize(ratings.select("user_id", "item_id").distinct())
    hot_keys = HotKeys(edges).found_for(["user_id"], ["item_id"])
    is_low_degree = F.col("n_partners") < k
    while True:
        endpoints = edges.selectExpr(
            "stack(2, 'user', user_id, 'item', item_id) AS (factor, entity_id)"
        )
        degrees = endpoints.groupBy("factor", "entity_id").agg(
            F.count("*").alias("n_partners")
        )
        low_degree_nodes, totals = materialize_with_totals(
            degrees.filter(is_low_degree), n_weak=F.count("*")
        )
        if not totals["n_weak"]:
            return degrees
        logger.info("peeling off %d members", totals["n_weak"])
        remaining = edges
        for factor in ("user", "item"):
            key = f"{factor}_id"
            pruned_ids = low_degree_nodes.filter(F.col("factor") == factor).selectExpr(
                f"entity_id AS {key}"
            )
            remaining = lookup_join(
                remaining, pruned_ids, key, "left_anti", hot_keys=hot_keys
            )
        remaining = materialize(remaining)
        drop_materialized(edges, low_degree_nodes)
        edges = remaining


def connected_components(ratings: DataFrame) -> DataFrame:
    """Return ``first_item_id``, ``n_users``, ``n_items`` and ``n_rated`` per connected component.

    Each user is first merged into their smallest item ID, leaving only item-item edges. The graph
    is then contracted until no edges remain, summing the counts of merged nodes.
    """
    users = materialize(
        ratings.groupBy("user_id").agg(
            F.min("item_id").alias("node"), F.count("*").alias("n_rated")
        )
    )
    ratings_with_node = lookup_join(
        ratings.select("user_id", "item_id"), users.drop("n_rated"), "user_id"
    )
    edges, totals = materialize_with_totals(
        ratings_with_node.selectExpr("node AS low", "item_id AS high").distinct(),
        n_links=F.count(F.when(F.expr("low < high"), 1)),
    )
    items = edges.select("high").distinct()
    nodes = items.selectExpr(
        "high AS node",
        "high AS first_item_id",
        "0L AS n_users",
        "1L AS n_items",
        "0L AS n_rated",
    ).union(users.selectExpr("node", "node", "1L", "0L", "n_rated"))

    nodes = _aggregate_by_node(nodes)
    for mapping in _contract_graph(edges.filter("low < high"), totals["n_links"]):
        relabeled = nodes.join(mapping, "node", "left").withColumn(
            "node", F.coalesce("target", "node")
        )
        nodes = _aggregate_by_node(relabeled)
    return nodes.drop("node")


def label_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, the smallest reachable node ID.

    ``edges`` must be materialized, with endpoints ``low`` and ``high`` in either order.
    """
    mappings = list(_contract_graph(edges, edges.count()))
    if not mappings:
        return edges.selectExpr("low AS node", "high AS component")
    labels, *later_mappings = mappings
    if later_mappings:
        roots = later_mappings.pop()
        while later_mappings:
            roots = _compose_mappings(later_mappings.pop(), roots)
        # The first pass maps a component's smallest node to itself, so it is still present here.
        min_nodes = roots.groupBy("target").agg(F.min("node")).toDF("node", "target")
        labels = _compose_mappings(labels, _compose_mappings(roots, min_nodes))
    return labels.toDF("node", "component")


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two ``node``-to-``target`` mappings, applying ``first`` and then ``second``."""
    joined = lookup_join(first, second.toDF("target", "further"), "target")
    return materialize(
        joined.select("node", F.coalesce("further", "target").alias("target"))
    )


def _aggregate_by_node(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("node").agg(
        F.min("first_item_id").alias("first_item_id"),
        *(F.sum(name).alias(name) for name in ("n_users", "n_items", "n_rated")),
    )


def _contract_graph(edges: DataFrame, n_edges: int) -> Iterator[DataFrame]:
    """Yield successive ``node``-to-``target`` mappings that contract each component to one node.

    Every node maps to the node with the smallest hash among itself and its neighbours. Reseeding
    the hash on each pass removes a roughly constant fraction of the nodes, so even a path graph
    needs only a logarithmic number of passes (Bögeholz, Brand and Todor, 2020).
    """
    for seed in count():
        if not n_edges:
            return
        logger.info("contracting %d links", n_edges)
        # The first pass uses raw IDs: edges are built towards small IDs, which makes them hubs.
        priority = F.xxhash64("other", F.lit(seed)) if seed else F.col("other")
        adjacency_sql = (
            "stack(4, low, high, high, low, low, low, high, high) AS (node, other)"
        )
        n_tasks = math.ceil(n_edges / EDGES_PER_TASK)
        target = F.min_by("other", priority).alias("target")
        mapping = materialize(
            edges.selectExpr(adjacency_sql)
            .groupBy("node")
            .agg(target)
            .coalesce(n_tasks)
        )
        yield mapping

        hot_keys = HotKeys(edges)
        for endpoint in ("low", "high"):
            edges = lookup_join(
                edges,
                mapping.toDF(endpoint, f"{endpoint}_target"),
                endpoint,
                hot_keys=hot_keys,
            )
        edges, totals = materialize_with_totals(
            edges.filter("low_target != high_target")
            .select(
                F.least("low_target", "high_target").alias("low"),
                F.greatest("low_target", "high_target").alias("high"),
            )
            .distinct()
            .coalesce(n_tasks),
            n_links=F.count("*"),
        )
        n_edges = totals["n_links"]
