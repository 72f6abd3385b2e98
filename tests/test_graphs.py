import random

import pytest

from statmill.operators.graphs import (
    find_ancestors,
    connected_components,
    resolve_links,
)
from tests.builders import as_multiset


def trail(node, links: dict) -> list:
    """Return the path from ``node`` to a terminal node or the first repeated node, inclusive."""
    path = [node]
    while path[-1] in links and len(path) == len(set(path)):
        path.append(links[path[-1]])
    return path


@pytest.mark.parametrize("chain_length", [0, 3, 4, 16, 70])
def test_resolve_links_finds_terminal_nodes_and_detects_cycles(spark, chain_length):
    links = {f"c{i}": f"c{i + 1}" for i in range(chain_length)}
    links |= {
        "self": "self",
        "x": "y",
        "y": "z",
        "z": "x",
        "into": "x",
        "short": "nowhere",
    }
    paths = [trail(node, links) for node in links]
    expected = [
        (p[0], None, None) if p[-1] in links else (p[0], p[-1], len(p) - 1)
        for p in paths
    ]
    resolved = resolve_links(spark.createDataFrame(links.items(), ["node", "target"]))
    assert as_multiset(resolved) == as_multiset(expected)


def test_ancestors_are_deduplicated_in_cyclic_graphs(spark):
    parents = {f"n{i}": f"n{i + 1}" for i in range(20)} | {
        "n20": None,
        "orphan": "unknown",
    }
    parents |= {"self": "self", "into": "r0"} | {
        f"r{i}": f"r{(i + 1) % 6}" for i in range(6)
    }
    expected = {
        (node, ancestor)
        for node in parents
        for ancestor in trail(node, parents)
        if ancestor in parents
    }
    pairs = find_ancestors(spark.createDataFrame(parents.items(), ["node", "parent"]))
    assert as_multiset(pairs) == as_multiset(expected)


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(4)
    chain = rng.sample(range(100), 100)
    edges = (
        list(zip(chain, chain[1:]))
        + [(999, leaf) for leaf in range(500, 600)]
        + [(1000, 1000)]
    )
    edges += [
        (rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(150)
    ] * 2

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(members)) for node, members in components.items() if len(members) > 1
    ]
    assert as_multiset(
        connected_components(spark.createDataFrame(edges, ["a", "b"]))
    ) == as_multiset(expected)


def test_empty_graph_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a int, b int")).isEmpty()
