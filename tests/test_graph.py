import math
import random
from collections import Counter

from reelscore.operators.graph import connected_components, k_core, label_components
from reelscore.plans.network import rating_components, rating_core
from tests.support import to_multiset, read_pandas, write_tables

EDGES_SCHEMA = "user_id bigint, item_id bigint"


def compute_reference_k_core(edges, k):
    edges = {(("user", user), ("item", item)) for user, item in edges}
    while True:
        degrees = Counter(node for edge in edges for node in edge)
        retained_edges = {
            edge for edge in edges if min(degrees[node] for node in edge) >= k
        }
        if retained_edges == edges:
            return [(*node, degree) for node, degree in degrees.items()]
        edges = retained_edges


def compute_reference_components(edges):
    components = []
    while edges:
        users, items = set(), {edges[0][1]}
        while frontier := {user for user, item in edges if item in items} - users:
            users |= frontier
            items |= {item for user, item in edges if user in frontier}
        remaining_edges = [(user, item) for user, item in edges if user not in users]
        components.append(
            (min(items), len(users), len(items), len(edges) - len(remaining_edges))
        )
        edges = remaining_edges
    return components


def test_k_core_prunes_iteratively_and_deduplicates_edges(table):
    core_edges = [(user, item) for user in range(3) for item in range(3)]
    chain_edges = [(0, 10), (10, 10), (10, 11), (11, 11), (11, 12)]
    edges = core_edges + chain_edges + [(20, 0)] * 5
    actual = to_multiset(k_core(table(edges, EDGES_SCHEMA), 2))
    assert actual == to_multiset(compute_reference_k_core(edges, 2))
    assert len(actual) == 6
    assert k_core(table(edges, EDGES_SCHEMA), 4).isEmpty()


def test_rating_core_matches_reference(spark, sample_dir):
    ratings = read_pandas(sample_dir, "ratings").dropna(subset="rating")
    expected = compute_reference_k_core(zip(ratings.user_id, ratings.item_id), 15)
    assert to_multiset(rating_core(spark, sample_dir)) == to_multiset(expected)


def test_connected_components_handles_long_chains(table):
    rng = random.Random(1)
    chain = [(n, n + step) for n in range(120) for step in (0, 1)]
    edges = chain + [
        (rng.randrange(200, 260), rng.randrange(-60, 0)) for _ in range(70)
    ]
    result_df = connected_components(table(edges, EDGES_SCHEMA))
    assert to_multiset(result_df) == to_multiset(compute_reference_components(edges))


def test_components_are_labelled_by_minimum_node_id(table):
    chain = random.Random(2).sample(range(100, 200), 40)
    edges = [*zip(chain, chain[1:]), (7, 3), (3, 7), (7, 9), (5, 5)]
    expected = {**dict.fromkeys(chain, min(chain)), 3: 3, 7: 3, 9: 3, 5: 5}
    assert (
        dict(label_components(table(edges, "low bigint, high bigint")).collect())
        == expected
    )
    assert label_components(table([], "low bigint, high bigint")).isEmpty()


def test_components_ignore_missing_ratings_and_distinguish_user_and_item_ids(
    spark, tmp_path
):
    rows = [
        (1, 2, 4.0, 0),
        (1, 2, 4.0, 0),
        (2, 1, 3.0, 0),
        (1, 1, None, 0),
        (2, 2, math.nan, 0),
    ]
    rows += [(3, 1, 1.0, None), (3, 7, 1.0, None)]
    result_df = rating_components(spark, write_tables(tmp_path, ratings=rows))
    assert to_multiset(result_df) == to_multiset([(2, 1, 1, 2), (1, 2, 2, 3)])
