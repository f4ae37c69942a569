import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from omicweave.operators import set_cover
from omicweave.operators.communities import detect_communities
from omicweave.operators.components import connected_components
from omicweave.operators.cycles import strongly_connected_components
from omicweave.operators.embedding import embed_nodes
from omicweave.operators.pagerank import pagerank
from omicweave.operators.propagation import forward_closure, find_nearest_sources
from omicweave.operators.set_cover import greedy_set_cover
from omicweave.operators.small_parts import MAX_PART_SIZE
from omicweave.plans.reactions import network
from tests import brute_force
from tests.builders import frame, make_reaction_import_view
from tests.comparison import assert_rows_equal

LINKS_SCHEMA = "src BIGINT, dst BIGINT"


def random_links(n_nodes, n_links, seed):
    rng = random.Random(seed)
    return sorted({tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_links)})


def ring_of_cliques(n_cliques, size):
    clique_links = [
        pair
        for start in range(0, n_cliques * size, size)
        for pair in combinations(range(start, start + size), 2)
    ]
    return clique_links + [
        (n * size, (n + 1) % n_cliques * size + 1) for n in range(n_cliques)
    ]


def test_long_chain_and_star_each_form_one_component(spark):
    links = [
        *pairwise(range(3_000)),
        *((-1, leaf) for leaf in range(-500, -1)),
        (9_000, 9_000),
        (0, 1),
    ]
    components = brute_force.partition(
        connected_components(frame(spark, LINKS_SCHEMA, links)).collect()
    )
    assert components == {frozenset(range(3_000)), frozenset(range(-500, 0))}


@pytest.mark.parametrize(
    "task_limit", [0, 10_000], ids=["all in parallel", "finished in tasks"]
)
def test_strongly_connected_components_of_random_graph_ring_and_chained_triangles(
    spark, configure, task_limit
):
    configure(MAX_PART_SIZE.key, task_limit)
    links = random_links(120, 170, seed=8) + [
        *pairwise([*range(1_000, 1_200), 1_000]),
        (1_000, 0),
    ]
    links += [
        *pairwise([1_000, *range(2_000, 2_018)]),
        *((n + 2, n) for n in range(2_000, 2_018, 3)),
    ]
    reachable = {
        node: set(brute_force.shortest_distances(links, node))
        for pair in links
        for node in pair
    }
    expected = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    actual = brute_force.partition(
        strongly_connected_components(frame(spark, LINKS_SCHEMA, links)).collect()
    )
    assert {group for group in actual if len(group) > 1} == {
        group for group in expected if len(group) > 1
    }
    assert actual <= expected


def test_nearest_sources_break_ties_by_key(spark):
    links = random_links(80, 130, seed=9) + list(pairwise([5, *range(100, 120)]))
    sources = [70, 5, 33, 999]
    distances_by_source = {
        source: brute_force.shortest_distances(links, source) for source in sources
    }
    expected = [
        (
            node,
            *min(
                (distances[node], source)
                for source, distances in distances_by_source.items()
                if node in distances
            ),
        )
        for node in set().union(*distances_by_source.values())
    ]
    weighted_links = frame(spark, LINKS_SCHEMA, links).selectExpr("*", "1 AS length")
    assert_rows_equal(
        find_nearest_sources(frame(spark, "node BIGINT", zip(sources)), weighted_links),
        expected,
    )


def test_forward_closure_fires_rule_only_when_all_inputs_are_available(spark):
    inputs = [(n, n) for n in range(9)] + [(20, 0), (20, 6), (21, 0), (21, 77), (23, 9)]
    outputs = [(n, n + 1) for n in range(9)] + [(20, 50), (21, 51), (22, 52), (23, 2)]
    rules = (
        frame(spark, "rule BIGINT, item BIGINT", rows) for rows in (inputs, outputs)
    )
    assert_rows_equal(
        forward_closure(frame(spark, "item BIGINT", [(0,)]), *rules),
        [(n, n) for n in range(10)] + [(50, 7)],
    )


def test_pagerank_matches_dense_power_iteration(spark):
    n, links = 30, random_links(25, 40, seed=10)
    matrix = np.zeros((n, n))
    matrix[tuple(zip(*links))] = 1
    degrees = matrix.sum(axis=1)
    matrix[degrees == 0] = 1
    scores = np.full(n, 1 / n)
    for _ in range(7):
        scores = 0.15 / n + 0.85 * scores @ (matrix / matrix.sum(axis=1, keepdims=True))
    ranks = pagerank(
        frame(spark, "node BIGINT", zip(range(n))),
        frame(spark, LINKS_SCHEMA, links),
        iterations=7,
    )
    assert_rows_equal(
        ranks, zip(range(n), degrees.astype(int).tolist(), scores.tolist())
    )


def test_community_modularity_is_close_to_planted_partition(spark):
    pairs = ring_of_cliques(8, 6)
    communities = dict(detect_communities(frame(spark, LINKS_SCHEMA, pairs)).collect())
    assert brute_force.modularity(pairs, communities) >= 0.8 * brute_force.modularity(
        pairs, {n: n // 6 for n in range(48)}
    )


@pytest.mark.parametrize(
    "pairs", [[(0, 1)], list(combinations(range(4), 2))], ids=["one pair", "clique"]
)
def test_complete_graph_forms_one_community(spark, pairs):
    assert (
        detect_communities(frame(spark, LINKS_SCHEMA, pairs))
        .select("community")
        .distinct()
        .count()
        == 1
    )


def test_nearest_embedding_neighbour_is_in_same_clique(spark):
    nodes = frame(spark, "node BIGINT", zip(range(61)))
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                embed_nodes(
                    nodes, frame(spark, LINKS_SCHEMA, ring_of_cliques(10, 6))
                ).collect()
            )
        ]
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(61), abs=1e-6)
    nearest = (vectors @ vectors.T - 2 * np.eye(61)).argmax(axis=1)
    assert (nearest[:60] // 6).tolist() == [node // 6 for node in range(60)]


@pytest.mark.parametrize(
    "task_limit", [0, 60, 10_000], ids=["all in parallel", "mixed", "all in tasks"]
)
def test_set_cover_matches_greedy_reference(spark, configure, task_limit):
    configure(MAX_PART_SIZE.key, task_limit)
    rng = random.Random(11)
    names = [*"abcdefghijklmnop", "ｚ", "𝒜"]
    blocks = [
        (problem, rng.sample(names, rng.randint(1, 2)), rng.sample(names, 2))
        for problem in "X" * 30 + "YYYZ"
    ]
    expected = []
    for problem in "XYZ":
        sets = {
            name: {
                item
                for p, ids, items in blocks
                if p == problem and name in ids
                for item in items
            }
            for name in names
        }
        expected += [(problem, *choice) for choice in brute_force.greedy_cover(sets)]
    assert_rows_equal(
        greedy_set_cover(
            frame(
                spark,
                "problem STRING, set_ids ARRAY<STRING>, items ARRAY<STRING>",
                blocks,
            )
        ),
        expected,
    )


def test_large_reaction_is_traversed_without_cross_joining_metabolites(spark):
    left, right = ([f"{side}{n:04d}" for n in range(3_000)] for side in "AB")
    reactions = {"forth": (left, right), "back": (right, left[1:])}
    nodes = [(1, "metabolites", key) for key in left + right] + [
        (1, "reactions", key) for key in reactions
    ]
    edges = [
        (1, "reaction_to_metabolite", reaction, key, role)
        for reaction, sides in reactions.items()
        for role, keys in zip(("substrate", "product"), sides)
        for key in keys
    ]
    pools = network.find_interconvertible_pools(
        make_reaction_import_view(spark, nodes, edges), n_currency=0
    )
    assert_rows_equal(
        pools,
        [("A0000", "A0000", 1)] + [(key, "A0001", 5_999) for key in left[1:] + right],
    )


@pytest.mark.parametrize("is_linked", [False, True])
def test_set_cover_round_count_does_not_scale_with_tied_chain_length(
    spark, configure, monkeypatch, is_linked
):
    configure(MAX_PART_SIZE.key, 200)
    sets = {
        f"{chain}{n:02}": {f"{chain}{n}", f"{chain}{n + 1}"}
        for chain in "abcdef"
        for n in range(60)
    }
    if is_linked:
        sets["hub"] = {f"{chain}30" for chain in "abcdef"}
    calls, original_fn = [], set_cover._unbeaten_sets
    monkeypatch.setattr(
        set_cover,
        "_unbeaten_sets",
        lambda members: calls.append(members) or original_fn(members),
    )
    blocks = [("X", [name], sorted(items)) for name, items in sets.items()]
    cover = greedy_set_cover(
        frame(
            spark, "problem STRING, set_ids ARRAY<STRING>, items ARRAY<STRING>", blocks
        )
    )
    assert_rows_equal(cover.drop("problem"), brute_force.greedy_cover(sets))
    assert len(calls) == is_linked
