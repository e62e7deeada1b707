"""Per-ticker features against expected-result SQL and against plain loops."""

from __future__ import annotations

import math

import pytest

from tessera.plans import bar_features as bf
from tests.compare import assert_same_rows

CASES = [
    (bf.daily_returns, bf.DAILY_RETURNS_SQL),
    (bf.average_true_range, bf.AVERAGE_TRUE_RANGE_SQL),
    (bf.average_volume, bf.AVERAGE_VOLUME_SQL),
    (bf.roll_spread, bf.ROLL_SPREAD_SQL),
    (bf.amihud_illiquidity, bf.AMIHUD_ILLIQUIDITY_SQL),
    (bf.crash_risk, bf.CRASH_RISK_SQL),
    (bf.barrier_labels, bf.BARRIER_LABELS_SQL),
    (bf.option_labels, bf.OPTION_LABELS_SQL),
    (bf.stop_loss_returns, bf.STOP_LOSS_RETURNS_SQL),
    (bf.signal_returns, bf.SIGNAL_RETURNS_SQL),
]

GROUPED = [
    (bf.label_balance, bf.LABEL_BALANCE_SQL, ["sector", "year"]),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_matches_sql(spark, root, con, job, sql):
    df = job(spark, root)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df, expected, keys=["ticker", "date"], rel=1e-6, abs_=1e-9)


@pytest.mark.parametrize("job,sql,keys", GROUPED, ids=[c[0].__name__ for c in GROUPED])
def test_grouped_feature_matches_sql(spark, root, con, job, sql, keys):
    df = job(spark, root)
    expected = con.execute(sql).fetchall()
    assert_same_rows(df, expected, keys=keys, rel=1e-6, abs_=1e-9)


def _drift_by_pandas(pdf, features):
    """Plain pandas statement of the drift table, for comparison."""
    import pandas as pd
    pdf = pdf.assign(month=pd.to_datetime(pdf["date"]).dt.to_period("M").dt.to_timestamp().dt.date)
    out = {}
    for c in features:
        vals = pdf[["sector", "month", c]].astype({c: float})
        for (sector, month), g in vals.groupby(["sector", "month"]):
            x = g[c].dropna()
            whole = vals.loc[vals["sector"] == sector, c].dropna()
            sd_all = whole.std(ddof=1) if len(whole) > 1 else None
            mean = x.mean() if len(x) else None
            sd = x.std(ddof=1) if len(x) > 1 else None
            shift = (mean - whole.mean()) / sd_all if sd_all and mean is not None else None
            out[(sector, month, c)] = (len(x), mean, sd, whole.mean() if len(whole) else None, sd_all, shift)
    return out


def _close(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_feature_drift_matches_pandas(spark, root):
    from tessera.operators.feature_store import FEATURE_COLUMNS, compile_features, feature_drift
    from tessera.operators import news as on
    from tessera.operators.universe import load_universe
    from tessera.sources.tables import Tables
    t = Tables(spark, root)
    feats = compile_features(t.bars, load_universe(t.constituents),
                             on.reply_scores_by_day(t.news, t.scorer_replies)).cache()
    want = _drift_by_pandas(feats.select("sector", "date", *FEATURE_COLUMNS).toPandas(), FEATURE_COLUMNS)
    got = feature_drift(feats).collect()
    assert len(got) == len(want)
    for r in got:
        exp = want[(r["sector"], r["month"], r["feature"])]
        assert r["rows"] == exp[0]
        for v, e in zip([r["mean"], r["stddev"], r["sector_mean"], r["sector_stddev"], r["shift_sd"]], exp[1:]):
            assert _close(v, e), (r, exp)
    feats.unpersist()


def test_feature_drift_odd_rows(spark):
    import datetime as dt
    from tessera.operators.feature_store import feature_drift
    d = dt.date
    rows = [("A", d(2020, 1, 2), 1.0, 5.0), ("A", d(2020, 1, 3), 3.0, 5.0),
            ("A", d(2020, 1, 6), float("nan"), 5.0), ("A", d(2020, 2, 3), None, 5.0),
            ("A", d(2020, 3, 2), 8.0, 5.0)]
    df = spark.createDataFrame(rows, "sector string, date date, x double, flat double")
    got = {(r["month"].month, r["feature"]): r for r in feature_drift(df, ["x", "flat"]).collect()}
    jan = got[(1, "x")]
    assert jan["rows"] == 2 and jan["mean"] == 2.0 and math.isclose(jan["stddev"], math.sqrt(2))
    assert math.isclose(jan["sector_mean"], 4.0)
    assert math.isclose(jan["sector_stddev"], math.sqrt(13.0))
    assert math.isclose(jan["shift_sd"], -2.0 / math.sqrt(13.0))
    feb = got[(2, "x")]
    assert feb["rows"] == 0 and feb["mean"] is None and feb["shift_sd"] is None
    mar = got[(3, "x")]
    assert mar["rows"] == 1 and mar["stddev"] is None and math.isclose(mar["shift_sd"], 4.0 / math.sqrt(13.0))
    assert got[(1, "flat")]["sector_stddev"] == 0.0 and got[(1, "flat")]["shift_sd"] is None


def test_crash_risk_gathers_each_window_once(spark):
    """Made-up closes of a moving and a flat ticker, against the formulas written out. The
    window's moments come from its gathered returns, not from aggregates over every frame."""
    import datetime as dt
    import random

    from tessera.operators.features import with_crash_risk
    rng, n = random.Random(8), 10
    closes = [100.0]
    for _ in range(40):
        closes.append(closes[-1] * (1 + rng.gauss(0, 0.02)))
    start = dt.date(2024, 1, 1)
    bars = [(t, start + dt.timedelta(days=i), c) for t, of in (("M", closes), ("F", [5.0] * 41)) for i, c in enumerate(of)]
    found = with_crash_risk(spark.createDataFrame(bars, "ticker string, date date, close double"), n)
    assert "skewness" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = {(r.ticker, (r.date - start).days): r for r in found.collect()}
    assert len(rows) == 82 and all(r.ncskew is None and r.duvol is None for (t, i), r in rows.items() if t == "F" or i < n)
    for i in range(n, 41):
        x = [closes[j] / closes[j - 1] - 1 for j in range(i - n + 1, i + 1)]
        m = sum(x) / n
        two, three = (sum((v - m) ** k for v in x) / n for k in (2, 3))
        assert rows["M", i].ncskew == pytest.approx(-three / two**1.5 * math.sqrt(n * (n - 1)) / (n - 2))
        up, down = [v for v in x if v > m], [v for v in x if v <= m]
        expected = None
        if min(len(up), len(down)) >= 2:
            expected = math.log((len(up) - 1) * sum((v - m) ** 2 for v in down) / ((len(down) - 1) * sum((v - m) ** 2 for v in up)))
        assert rows["M", i].duvol == (expected if expected is None else pytest.approx(expected))


def test_all_features_share_one_shuffle(spark, capsys):
    from tessera.operators.features import with_all_features
    bars = spark.createDataFrame([], "ticker string, date date, open double, high double, low double, close double, volume long")
    with_all_features(bars).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("collect_list(ret_raw") == 1
