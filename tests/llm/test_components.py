"""Components against a search from every id."""

from __future__ import annotations

import random

import pytest

from tessera.llm import components


def reached(links):
    near = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    out = {}
    for i in sorted(near):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = i
                todo += near[x]
    return sorted(out.items())


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_equals_search(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK", block)
    rng = random.Random(3)
    links = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(70)] + [(i, i + 1) for i in range(200, 260)] + [(5, 5), (7, 8), (8, 7), (7, 8)]
    rng.shuffle(links)
    found = components.components(spark, spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == reached(links)


def test_no_links(spark):
    assert components.components(spark, spark.createDataFrame([], "a long, b long")).count() == 0
