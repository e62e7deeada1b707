"""Hard negatives against brute force, and a tree that passes over most rows."""

from __future__ import annotations

import numpy as np

from tessera.llm import hard_negatives as hard

SCHEMA = "vec_id long, embedding array<double>, label int, values string"


def plain(rows, anchors):
    """The answer by sorting all rows for every anchor."""
    width = max(len(v) for _, v, _ in rows)
    whole = {i: (np.array([np.floor(256 * x) for x in v] + [0] * (width - len(v))), label) for i, v, label in rows}
    out = set()
    for a in anchors:
        scores = sorted((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == whole[a][1]][:5]:
            near = [(i, -t) for t, i, label in scores if label != whole[a][1] and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out |= {(a, p, rank, i, -s, t) for rank, (i, t) in enumerate(near, 1)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 5))
    rows = [(i, (centres[i % 6] + rng.normal(size=5) * 0.4).round(2).tolist(), int(rng.integers(4))) for i in range(400)]
    rows += [(i, [0.5, 0.5, 0.25, 0.0, 0.0], i % 3) for i in range(400, 520)]  # one vector many times
    rows += [(600, [0.0] * 5, 1), (601, [1.0, 2.0], 1), (602, [3.0, 1.0, 0.0, 0.0, 0.0, 9.0], 2), (603, [-4.0] * 5, 9), (604, [1e5, 2e5, -3e7, 1.0, 1.0], 0)]
    odd = [(700, None, 1), (701, [1.0, None], 1), (702, [float("nan")], 1), (703, [float("inf"), 1.0], 1), (704, [1.0, 1.0], None), (None, [1.0] * 5, 1), (705, [], 1)]
    vectors = hard.labelled_vectors(spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:3]], SCHEMA)).cache()
    assert vectors.count() == len(rows)
    anchors = [i for i, _, _ in rows if i % 10 == 0 or i > 600]
    found = hard.hard_negatives(spark, vectors, vectors.filter("vec_id % 10 = 0 or vec_id > 600"), shard_rows=130).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain(rows, anchors)
    assert hard.hard_negatives(spark, vectors.limit(0), vectors.limit(0)).count() == 0


def test_ranges_pass_over_far_subtrees():
    rng = np.random.default_rng(1)
    labels = np.arange(20_000) % 40
    rows = np.floor(256 * (rng.normal(size=(40, 8))[labels] + rng.normal(size=(20_000, 8)) * 0.05))
    tree = hard.RangeTree(np.arange(20_000), labels, rows)
    asked = np.arange(0, 20_000, 400)
    full = np.full(len(asked), np.inf)
    _, scores = tree.search(rows[asked], asked, labels[asked], -full, full, True, 5)
    own = np.where((labels == labels[asked][:, None]) & (np.arange(20_000) != asked[:, None]), rows[asked] @ rows.T, -np.inf)
    assert (scores == -np.sort(-own, axis=1)[:, :5]).all()
    assert tree.seen < 0.5 * own.size
    # A window of scores below the best ones, among rows of other labels.
    low, high = 0.5 * scores[:, -1], 0.9 * scores[:, -1]
    _, near = tree.search(rows[asked], asked, labels[asked], low, high, False, 5)
    every = rows[asked] @ rows.T
    every[(labels == labels[asked][:, None]) | (every < low[:, None]) | (every > high[:, None])] = -np.inf
    assert (near == -np.sort(-every, axis=1)[:, :5]).all()
