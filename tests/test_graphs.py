"""Tests comparing graph operators with pure Python reference implementations on cyclic and very deep graphs."""

import random
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql.functions import collect_list

from planwright.operators.graphs import (
    resolve_chain_ends,
    label_connected_components,
    find_cycle_edges,
)
from planwright.operators.paths import (
    LONGEST,
    SHORTEST,
    SUM_OF_PRODUCTS,
    build_two_hop_edges,
    traverse_paths,
)
from tests.support import create_df, collect_sorted

EDGE_SCHEMA = "source int, target int"


def find_reachable_nodes(edges, start):
    visited, frontier = set(), {start}
    while frontier:
        frontier = {target for source, target in edges if source in frontier} - visited
        visited |= frontier
    return visited


def make_random_graph(seed):
    rng = random.Random(seed)
    return sorted({(rng.randrange(60), rng.randrange(60)) for _ in range(80)})


def make_shuffled_chain(length):
    return list(pairwise(random.Random(length).sample(range(length), length)))


def make_cycles_joined_at_min_node():
    return [(5, 6), (6, 5), (6, 0), (0, 3), (3, 4), (4, 3), (4, 1), (1, 1), (1, 9)]


def make_long_cycle_with_tail():
    chain = make_shuffled_chain(160)
    return [*chain, (chain[-1][1], chain[80][0])]


@pytest.mark.parametrize(
    "links",
    [
        make_random_graph(1),
        make_cycles_joined_at_min_node(),
        make_long_cycle_with_tail(),
    ],
)
def test_find_cycle_edges_matches_reference(spark, links):
    reachable = {
        node: find_reachable_nodes(links, node) for edge in links for node in edge
    }
    expected = [
        (
            source,
            target,
            min(node for node in reachable[source] if source in reachable[node]),
        )
        for source, target in sorted(links)
        if source in reachable[target]
    ]
    assert (
        collect_sorted(find_cycle_edges(create_df(spark, EDGE_SCHEMA, links)))
        == expected
    )


@pytest.mark.parametrize("links", [make_random_graph(2)[::2], make_shuffled_chain(300)])
def test_connected_nodes_share_component_label(spark, links):
    undirected_edges = [*links, *[(target, source) for source, target in links]]
    nodes_df = create_df(spark, "node int", [(node,) for node in range(303)])
    components = (
        label_connected_components(nodes_df, create_df(spark, EDGE_SCHEMA, links))
        .groupBy("label")
        .agg(collect_list("node"))
        .collect()
    )
    assert sorted(node for _, members in components for node in members) == list(
        range(303)
    )
    for _, members in components:
        assert set(members) == find_reachable_nodes(undirected_edges, members[0]) | {
            members[0]
        }


def test_resolve_chain_ends_returns_terminal_node_or_null_for_cycles(spark):
    long_chain = [(node, node + 1) for node in range(300)]
    cyclic_chains = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (1004, 1001),
    ]
    assert collect_sorted(
        resolve_chain_ends(create_df(spark, EDGE_SCHEMA, long_chain + cyclic_chains))
    ) == [
        *[(source, target, 300, 300 - source) for source, target in long_chain],
        *[(source, target, None, None) for source, target in cyclic_chains],
    ]


def test_traverse_paths_aggregates_without_enumerating_paths(spark):
    """Each node n has edges to n + 1 and n + 2, giving over 10**16 paths to node 80."""

    @cache
    def count_paths_to(node):
        return 1 if node < 2 else count_paths_to(node - 1) + count_paths_to(node - 2)

    schema = f"{EDGE_SCHEMA}, paths bigint, fewest int, most int"
    edges = [
        (node, node + step, 1, 1, 1)
        for node in range(80)
        for step in (1, 2)
        if node + step <= 80
    ]
    measures = {"paths": SUM_OF_PRODUCTS, "fewest": SHORTEST, "most": LONGEST}
    result_df = traverse_paths(
        create_df(spark, schema, [(0, 0, 1, 0, 0)]),
        create_df(spark, schema, edges),
        measures,
    )
    assert collect_sorted(result_df) == [
        (0, node, count_paths_to(node), (node + 1) // 2, node) for node in range(81)
    ]


def test_two_hop_expansion_is_skipped_for_high_degree_node(spark):
    hub_edges = [edge for node in range(1, 500) for edge in ((-node, 0), (0, node))]
    assert build_two_hop_edges(create_df(spark, EDGE_SCHEMA, hub_edges), {}) is None
