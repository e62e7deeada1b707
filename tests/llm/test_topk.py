"""Search results against brute force."""

from __future__ import annotations

import random

from tessera.llm import topk

VECTORS = "vec_id long, embedding array<double>, score string"


def brute(rows, k):
    sound = {}
    for i, v, _ in rows:
        if i is not None and v and all(x is not None and abs(x) < float("inf") for x in v):
            w = [int(x * 1024 // 1) for x in v]
            sound[i] = min(sound.get(i, w), w)
    out = []
    for q, a in sound.items():
        found = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in sound.items() if i != q)[:k]
        out += [(q, n, i, -s) for n, (s, i) in enumerate(found, 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_repeats_and_unsound_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(6)], "x") for i in range(150)]
    rows += [(i + 200, [rng.gauss(0, 1) for _ in range(6)], "x") for i in range(150)]
    rows += [rows[0], (1, [9.0] * 6, "x"), (500, None, "x"), (501, [], "x"), (502, [None, 1.0], "x"), (None, [1.0], "x"),
             (503, [float("nan")] * 6, "x"), (504, [float("inf")] * 6, "x"), (505, [0.0] * 6, "x"), (506, [0.7], "x")]
    vectors = topk.whole_vectors(spark.createDataFrame(rows, VECTORS))
    for shard_rows, query_rows in ((10_000, 10_000), (70, 90)):
        found = topk.top_k(vectors, vectors, 10, shard_rows, query_rows)
        assert sorted(map(tuple, found.collect())) == brute(rows, 10)


def test_fewer_vectors_than_k_and_none(spark):
    vectors = topk.whole_vectors(spark.createDataFrame([(1, [1.0], ""), (2, [2.0], "")], VECTORS))
    assert sorted(map(tuple, topk.top_k(vectors, vectors).collect())) == [(1, 1, 2, 2048 * 1024), (2, 1, 1, 2048 * 1024)]
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0
