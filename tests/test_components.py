"""Connected components: right for any shape of graph, in few rounds."""

from __future__ import annotations

import random

from starmart.operators.components import connected_components


def smallest(links: list[tuple]) -> dict:
    found = {x: x for link in links for x in link}
    for _ in found:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_random_graphs(spark):
    rng = random.Random(3)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(55)] + [(200, 200), (7, 7)]
    rows = connected_components(spark.createDataFrame(links + [(1, None)], "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows}) and {r.node: r.component for r in rows} == smallest(links)


def test_a_long_chain_needs_few_rounds(spark):
    names = [f"{(i * 7) % 24:02d}@x.org" for i in range(24)]
    rounds = []
    rows = connected_components(spark.createDataFrame(list(zip(names, names[1:])), "a string, b string"), rounds.append).collect()
    assert {r.component for r in rows} == {"00@x.org"} and len(rows) == 24
    assert max(rounds) <= 8


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
