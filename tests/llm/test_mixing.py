"""Targets against step-by-step resharing, and what the rounding promises."""

from __future__ import annotations

import random

import pytest

from tessera.llm import mixing


def reshared(sizes, share=1.5, most=2.0, weights=(3, 1, 2)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, target = share * sum(sizes.values()), set(names), {}
    while True:
        each = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if each[s] > most * sizes[s]}
        if not over:
            return target | each
        target |= {s: most * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over


@pytest.fixture(scope="module")
def mixed(spark, documents):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(0, 40)), rng.choice(["a", "a", "a", "a", "b", "c", "d", None])) for i in range(3000)]
    rows += [(9000, None, "a"), (None, "no id", "b"), *[(9001, "same row here", "a")] * 200]
    return rows, mixing.mix(spark, documents(rows)).collect()


def test_targets_follow_the_weights(mixed):
    rows, out = mixed
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = reshared(sizes)
    assert {r.source: r.source_size for r in out} == sizes
    for r in out:
        assert r.target == pytest.approx(expected[r.source])


def test_taken_words_meet_the_target_within_one_document(mixed):
    rows, out = mixed
    assert len(out) == len(rows)
    taken, target = {}, {}
    for r in out:
        assert r.taken == r.copies * r["size"] and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    for source, words in taken.items():
        assert abs(words - target[source]) <= 40


def test_reruns_agree_and_every_document_has_a_chance(spark, documents):
    df = documents([(i, "one two three", "a") for i in range(60)] + [(99, "w " * 400, "b")])
    run = lambda seed: {r.doc_id: r.copies for r in mixing.mix(spark, df, share=0.5, seed=seed).collect()}
    assert run(1) == run(1)
    runs = [run(seed) for seed in range(8)]
    expected = sum(sum(r[i] for i in range(60)) for r in runs) / 8 / 60
    counts = [sum(r[i] for r in runs) for i in range(60)]
    assert 0 < expected < 2 and len(set(counts)) > 1


def test_mixed_documents_hold_every_column_as_often_as_the_mix_says(spark, documents):
    df = documents([(i, f"text number {i}", "a" if i % 3 else "b") for i in range(100)] + [(5, "text number 5", "a")] * 3)
    copies = sum(r.copies for r in mixing.mix(spark, df).collect())
    out = mixing.mixed_documents(spark, df)
    assert out.columns == df.columns and out.count() == copies
    assert mixing.mixed_documents(spark, df.limit(0)).count() == 0
