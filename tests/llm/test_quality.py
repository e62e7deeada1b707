"""Held-out accuracy on planted documents, and the gradients."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tessera.llm import quality


def text(rng, good):
    words = ["".join(rng.choice("aeiounrstl") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(20, 500))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_documents_are_told_apart(spark, documents):
    rng = random.Random(2)
    good = {i: int(i % 3 > 0) for i in range(400)}
    docs = documents([(i, text(rng, g)) for i, g in good.items()] + [(900, None), (901, ""), (902, "word " * 300_000), (5, "repeated id")])
    labels = spark.createDataFrame([(i, g) for i, g in good.items() if i < 300] + [(1, None), (None, 1), (77777, 0)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    rows = quality.score_quality(docs.withColumn("score", docs.text), model).collect()
    assert len(rows) == 404 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if 300 <= r.doc_id < 400]
    assert np.mean([(r.score >= 0.3) == good[r.doc_id] for r in held]) >= 0.97


def test_a_very_long_text_does_not_end_the_sample(spark, documents, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality.PassageClassifier, "fit", lambda self, bags, labels, **_: fitted.append(len(bags)))
    ids = [r.id for r in spark.range(20).orderBy(F.xxhash64("id", F.lit(7))).collect()]
    docs = documents([(i, "word " * (5_000 if i == ids[0] else 20)) for i in ids])
    quality.fit_quality(docs, spark.createDataFrame([(i, i % 2) for i in ids], "doc_id long, quality int"), most_bytes=10_000)
    assert fitted == [19]


def test_without_labels_or_rows(spark, documents):
    docs = documents([(1, "a text")])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, none)).first().score == 0.5
    assert quality.score_quality(docs.limit(0), quality.PassageClassifier()).count() == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = quality.PassageClassifier()
    model.weights = {k: (v + 0.1 * rng.standard_normal(v.shape)).astype(float) for k, v in model.weights.items()}
    x, bags, y = rng.random((7, quality.WIDTH)) / 10, np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model._forward(x, bags)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    found = model._gradients(x, bags, y)
    for name, w in model.weights.items():
        for at in [np.unravel_index(i, w.shape) for i in rng.integers(0, w.size, 5)]:
            old = w[at]
            w[at] = old + 1e-5
            up = loss()
            w[at] = old - 1e-5
            slope, w[at] = (up - loss()) / 2e-5, old
            assert abs(slope - found[name][at]) < 1e-5, name


def test_long_texts_count_like_short_ones():
    short = quality.count_passages(pa.array(["abc, " * 500, None]))
    passages, counts = next(short)
    assert passages.tolist() == [5, 1] and counts[-1].sum() == 0
    assert counts[:, :quality.PAIRS].sum() == 2500
