"""Fingerprints of edited and reordered texts, and the row that follows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.llm import order_minhash as om


def test_likeness_follows_edits_and_order(spark, documents):
    rng = random.Random(9)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(600)]
    some = [w if rng.random() > 0.1 else "changed" for w in words]
    blocks = [words[i:i + 20] for i in range(0, 600, 20)]
    rng.shuffle(blocks)
    texts = [" ".join(x) for x in (words, words, some, words[:300], sum(blocks, []), words[::-1], ["the"] * 600, ["the"] * 500, ["the"] * 20_000)]
    texts += [None, "", "one", "漢字かな漢字", "x" * 100_000]
    rows = om.with_fingerprint(documents(list(enumerate(texts))), F.col("text"), "p")
    pairs = rows.alias("a").join(rows.alias("b"), F.lit(True)).select(F.col("a.doc_id"), F.col("b.doc_id"), om.likeness(F.col("a.p"), F.col("b.p")))
    near = {(a, b): x for a, b, x in pairs.collect()}
    assert all(near[i, i] == 1 for i in range(len(texts))) and near[0, 1] == 1 and near[9, 10] == 1
    # One changed word in ten leaves two pairs in three, and both of a bin in about 46%; 64 bins scatter by 6%.
    assert near[0, 2] > 0.28 and near[0, 2] > near[0, 3] > near[0, 5] and near[0, 4] < near[0, 1] * 0.8
    assert near[6, 7] > 0.4 and near[0, 11] == near[0, 9] == 0


def test_next_rows_go_around(spark, documents):
    ids = random.Random(1).sample(range(-500, 500), 300)
    df = documents([(i, f"t{i}") for i in ids]).select("doc_id", "text")
    for buckets in (1, 7, 40):
        found = {r.doc_id: r.next_text for r in om.with_next(spark, df, "doc_id", ["text"], buckets).collect()}
        ids.sort()
        assert found == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert om.with_next(spark, df.limit(0), "doc_id", ["text"]).count() == 0
    odd = om.with_next(spark, documents([(None, "n"), (5, "a"), (5, "a")]), "doc_id", ["text"])
    assert sorted(r.next_text for r in odd.collect()) == ["a", "a", "n"]


def test_next_rows_take_one_exchange(spark, documents):
    df = om.with_next(spark, documents([(i, f"text {i}") for i in range(50)]), "doc_id", ["text", "lang"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
