"""Expected maximum Sharpe and deflated Sharpe against a plain-Python
computation over the same daily series, and the normal functions against
the standard library."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import NormalDist, mean, pstdev, stdev

import pytest

from tessera.functions.normal import norm_cdf, norm_ppf
from tessera.plans import trials
from tests.compare import assert_same_rows

GAMMA = 0.5772156649


def _daily_series(con):
    rows = con.execute("""
        SELECT sector, trial_id, date, avg(ret) FROM trial_returns GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
    """).fetchall()
    out = defaultdict(list)
    for sector, trial, _, r in rows:
        out[(sector, trial)].append(r)
    return out


def _sharpe(xs, sd):
    s = sd(xs)
    return 0.0 if s == 0 else mean(xs) / s


def _expected(series):
    by_sector = defaultdict(dict)
    for (sector, trial), xs in series.items():
        by_sector[sector][trial] = xs
    out = {}
    z = NormalDist()
    for sector, ts in by_sector.items():
        srs = [_sharpe(xs, stdev) for xs in ts.values()]
        n = len(srs)
        v = pstdev(srs) ** 2
        s = math.sqrt(v) if v > 0 else 1e-9
        sr0 = 0.0 if n <= 1 else s * ((1 - GAMMA) * z.inv_cdf(1 - 1 / n) + GAMMA * z.inv_cdf(1 - 1 / (n * math.e)))
        out[sector] = (n, v, sr0)
    return out, by_sector


def test_expected_max_sharpe_matches_loop(spark, root, con):
    exp, _ = _expected(_daily_series(con))
    rows = [(s, n, v, sr0) for s, (n, v, sr0) in exp.items()]
    assert_same_rows(trials.expected_max_sharpe(spark, root), rows, keys=["sector"], rel=1e-6)


def test_deflated_sharpe_matches_loop(spark, root, con):
    exp, by_sector = _expected(_daily_series(con))
    rows = []
    for sector, ts in by_sector.items():
        best = max(ts, key=lambda t: (_sharpe(ts[t], pstdev), -t))
        xs = ts[best]
        n = len(xs)
        mu = mean(xs)
        m2 = sum((x - mu) ** 2 for x in xs) / n
        m3 = sum((x - mu) ** 3 for x in xs) / n
        m4 = sum((x - mu) ** 4 for x in xs) / n
        skew, kurt = m3 / m2 ** 1.5, m4 / m2 ** 2
        sr = _sharpe(xs, stdev)
        sr0 = exp[sector][2]
        arg = 1 - skew * sr + (kurt - 1) / 4 * sr * sr
        dsr = NormalDist().cdf((sr - sr0) * math.sqrt(n - 1) / math.sqrt(arg)) if arg > 0 else None
        rows.append((sector, best, sr, sr0, dsr))
    assert_same_rows(trials.deflated_sharpe(spark, root), rows, keys=["sector"], rel=1e-6)


@pytest.mark.parametrize("x", [-8.0, -3.1, -1.0, -1e-9, 0.0, 0.5, 1.96, 4.0, None])
def test_norm_cdf(spark, x):
    got = spark.createDataFrame([(x,)], "x double").select(norm_cdf("x")).first()[0]
    if x is None:
        assert got is None
    else:
        assert math.isclose(got, NormalDist().cdf(x), rel_tol=1e-12, abs_tol=1e-300)


@pytest.mark.parametrize("p", [1e-12, 0.01, 0.25, 0.5, 0.975, 1 - 1e-9, 0.0, 1.0, None])
def test_norm_ppf(spark, p):
    got = spark.createDataFrame([(p,)], "p double").select(norm_ppf("p")).first()[0]
    if p is None or p <= 0 or p >= 1:
        assert got is None
    else:
        assert math.isclose(got, NormalDist().inv_cdf(p), rel_tol=1e-12)
