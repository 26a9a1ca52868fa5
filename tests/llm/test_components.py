"""Connected components against a plain search over small link tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm import components
from tessera.llm.components import connected_components, contract


def plain_components(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        open_nodes = [] if start in found else [start]
        while open_nodes:
            node = open_nodes.pop()
            if node not in found:
                found[node] = start
                open_nodes.extend(near[node])
    return found


SHUFFLED_CHAIN = [(i, i + 1) for i in range(-40, 160)]
random.Random(3).shuffle(SHUFFLED_CHAIN)


@pytest.mark.parametrize("links", [
    [],
    [(None, 1), (2, None), (3, 3)],
    [(2, 1), (1, 2), (1, 2), (2, 9), (-5, 9), (7, 8), (7, 7)],
    [(1000, i) for i in range(50)] + [(2000, i) for i in range(40, 90)],
    SHUFFLED_CHAIN,
    [(random.Random(i).randrange(300), random.Random(-i - 1).randrange(300)) for i in range(200)],
], ids=["none", "no real link", "repeats", "two hubs", "chain", "random"])
@pytest.mark.parametrize("block", [components.BLOCK_LINKS, 30])
def test_components_equal_a_plain_search(spark, monkeypatch, links, block):
    monkeypatch.setattr(components, "BLOCK_LINKS", block)
    table = spark.createDataFrame(links, "a long, b long").repartition(7)
    rows = connected_components(table).collect()
    expected = plain_components(links)
    assert sorted(r.node for r in rows) == sorted(expected)
    least = {}
    for r in rows:
        least[r.component] = min(r.node, least.get(r.component, r.node))
    assert {r.node: least[r.component] for r in rows} == expected


def test_a_task_contracts_its_links():
    nodes, roots = contract(np.array([1, 5, 7, 7]), np.array([2, 2, 8, 7]), seed=1)
    groups = dict(zip(nodes.tolist(), roots.tolist()))
    assert groups[1] == groups[2] == groups[5] and groups[7] == groups[8]
    assert groups[1] in (1, 2, 5) and groups[7] in (7, 8)
