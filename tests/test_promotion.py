"""Boosting with patience, stored trials, and the gates that decide from them."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from tessera.operators import boosting
from tessera.operators import models as om
from tests.compare import assert_same_rows

DAY = dt.timedelta(days=1)


def test_trees_equal_distributed_ones(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 6, (600, 3)).astype(float)
    label = ((x[:, 0] > 2) ^ (rng.random(600) < 0.2) ^ (x[:, 1] > 4)).astype(float)
    rows = spark.createDataFrame([(*map(float, r), int(y)) for r, y in zip(x, label, strict=True)], "a double, b double, c double, target_label int")
    for depth in (1, 2):
        model = om.train_model(rows, ["a", "b", "c"], "target_label", depth, 0.1, 8)
        expected = [r.probability for r in om.score(rows, model, ["a", "b", "c"]).collect()]
        trees, _ = boosting.boost(x, label, np.where(label == 0, 5.0, 1.0), depth, 0.1, 8)
        assert np.allclose(boosting.probability(trees, x), expected, atol=1e-6)


def test_boosting_stops_after_rounds_without_gain():
    rng = np.random.default_rng(3)
    x, day = rng.normal(size=(3000, 4)), np.arange(3000) // 10
    clear, noise = (x[:, 0] > 0).astype(float), rng.integers(0, 2, 3000).astype(float)
    fit = lambda y: boosting.boost_with_patience(x, y, np.ones(3000), day, day + 20, 1, 0.05, 300, 25)
    assert fit(noise)[1] < 60
    trees, rounds = fit(clear)
    assert rounds > 100 and ((boosting.probability(trees, x) > 0.5) == clear).mean() > 0.97
    # Rows whose labels reach into the later dates take no part in choosing the rounds.
    late = np.where(day >= 220, rng.integers(0, 2, 3000), clear)
    assert boosting.boost_with_patience(x, late, np.ones(3000), day, day + 300, 1, 0.05)[1] == 25
