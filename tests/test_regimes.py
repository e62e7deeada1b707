"""Hidden regimes: probabilities against a sum over all paths, and planted regimes found."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd

from tessera.operators.regimes import fit_regimes, regime_performance, state_probabilities


def test_probabilities_equal_sum_over_paths():
    rng = np.random.default_rng(1)
    r, start, move = rng.normal(size=6), np.array([0.5, 0.3, 0.2]), rng.dirichlet(np.ones(3), 3)
    mean, variance = np.array([0.0, 0.5, -1.0]), np.array([0.3, 1.0, 2.0])
    on_day, moves = np.zeros((6, 3)), np.zeros((3, 3))
    for path in product(range(3), repeat=6):
        p = start[path[0]] * np.prod([move[a, b] for a, b in zip(path, path[1:])])
        p *= np.prod([np.exp(-(x - mean[s]) ** 2 / 2 / variance[s]) / np.sqrt(variance[s]) for x, s in zip(r, path)])
        for t, s in enumerate(path):
            on_day[t, s] += p
        for a, b in zip(path, path[1:]):
            moves[a, b] += p
    total = on_day[0].sum()
    found = state_probabilities(r, start, move, mean, variance)
    np.testing.assert_allclose(found[0], on_day / total, rtol=1e-9)
    np.testing.assert_allclose(found[1], moves / total, rtol=1e-9)


def test_finds_planted_regimes():
    rng = np.random.default_rng(2)
    spread = np.repeat([0.002, 0.01, 0.05] * 4, 150)
    _, variance, move, on_day = fit_regimes(rng.normal(size=len(spread)) * spread)
    np.testing.assert_allclose(np.sqrt(variance), [0.002, 0.01, 0.05], rtol=0.15)
    assert (on_day.argmax(axis=1) == np.searchsorted([0.002, 0.01, 0.05], spread)).mean() > 0.97
    assert (move.diagonal() > 0.95).all()


def test_flat_and_short_series(spark):
    days = pd.DataFrame({"sector": ["flat"] * 260 + ["short"] * 251, "date": list(range(260)) + list(range(251)), "ret": 0.0, "strategy_ret": 0.01})
    rows = regime_performance(spark.createDataFrame(days)).orderBy("regime").collect()
    assert [(r.sector, r.regime) for r in rows] == [("flat", 0), ("flat", 1), ("flat", 2)]
    assert abs(sum(r.days for r in rows) - 260) < 1e-6 and all(abs(r.volatility - 1e-4) < 1e-9 for r in rows)
