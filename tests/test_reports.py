"""Rank correlation on small groups built here, against a plain-Python
Spearman with average ranks for ties."""

from __future__ import annotations

import math
import random

from tessera.operators.reports import spearman_by


def _avg_ranks(xs):
    order = sorted(range(len(xs)), key=lambda i: xs[i])
    ranks = [0.0] * len(xs)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and xs[order[j + 1]] == xs[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def _pearson(a, b):
    n = len(a)
    ma, mb = sum(a) / n, sum(b) / n
    cov = sum((x - ma) * (y - mb) for x, y in zip(a, b)) / (n - 1)
    sa = math.sqrt(sum((x - ma) ** 2 for x in a) / (n - 1))
    sb = math.sqrt(sum((y - mb) ** 2 for y in b) / (n - 1))
    return None if sa * sb == 0 else cov / (sa * sb)


def test_spearman_with_ties_nulls_and_small_groups(spark):
    rnd = random.Random(5)
    rows = []
    for g in range(6):
        for _ in range(25):
            rows.append((f"g{g}", float(rnd.randint(0, 4)), rnd.choice([rnd.gauss(0, 1), 0.0])))
    rows += [("g1", None, 1.0), ("g1", float("nan"), 2.0)]                # incomplete pairs are skipped
    rows += [("flat", 1.0, 0.5), ("flat", 1.0, 0.7), ("flat", 1.0, 0.1)]  # constant side
    rows += [("tiny", 1.0, 2.0), ("tiny", 2.0, 1.0)]                      # too few pairs
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: (r["pairs"], r["ic"]) for r in spearman_by(df, ["g"], "x", "y").collect()}
    groups = {}
    for g, x, y in rows:
        if x is not None and not math.isnan(x) and y is not None:
            groups.setdefault(g, []).append((x, y))
    for g, pairs in groups.items():
        xs, ys = [p[0] for p in pairs], [p[1] for p in pairs]
        want = _pearson(_avg_ranks(xs), _avg_ranks(ys)) if len(pairs) >= 3 else None
        n, ic = got[g]
        assert n == len(pairs)
        if want is None:
            assert ic is None
        else:
            assert math.isclose(ic, want, rel_tol=1e-9, abs_tol=1e-12)


def test_drawdown_episodes_hand_built(spark):
    import datetime as dt
    from tessera.operators.reports import drawdown_episodes
    day = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(10)]
    # Equity: 0.9, 0.99, 0.891, 1.0692, 1.0692, 0.5346, 0.5346, 1.0692, 0.8019, 0.8019.
    rets = [-0.1, 0.1, -0.1, 0.2, 0.0, -0.5, 0.0, 1.0, -0.25, 0.0]
    rows = [("S", 1, d, r) for d, r in zip(day, rets)]
    df = spark.createDataFrame(rows, "sector string, trial_id int, date date, ret double")
    got = [r.asDict() for r in drawdown_episodes(df).orderBy("episode").collect()]
    assert [g["episode"] for g in got] == [1, 2, 3]
    first, second, third = got
    # Under water from day 0 (first day already below the starting 1.0) until
    # equity 1.0692 on day 3.
    assert (first["start_date"], first["recovery_date"], first["days_under"]) == (day[0], day[3], 3)
    assert first["trough_date"] == day[2] and abs(first["depth"] - (0.891 - 1)) < 1e-12
    # Day 4 (zero return) stays at the peak; day 5 halves, day 6 ties the
    # trough, so the earlier date is the trough; day 7 doubles back to the peak.
    assert (second["start_date"], second["trough_date"], second["recovery_date"]) == (day[5], day[5], day[7])
    assert second["days_under"] == 2 and abs(second["depth"] + 0.5) < 1e-12
    # Still under water at the end.
    assert third["start_date"] == day[8] and third["recovery_date"] is None and not third["recovered"]
    assert third["days_under"] == 2
