"""A refreshed feature store equals a full computation, whatever the deliveries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import feature_refresh as fr
from tessera.operators import features as ft
from tessera.operators.bars import clean_bars
from tessera.plans.feature_refresh import read_features, refresh_feature_store, refresh_features
from tessera.sources.schemas import BARS
from tessera.sources.tables import Tables
from tests.compare import assert_same_rows

DAY = dt.timedelta(days=1)


def whole(bars):
    return ft.with_all_features(clean_bars(bars)).select("ticker", "date", *fr.FEATURES)


def test_store_equals_full_computation(spark, root):
    expected = whole(Tables(spark, root).bars).collect()
    assert_same_rows(refresh_feature_store(spark, root), expected, keys=["ticker", "date"])


def made_up_feed(seed=4, n=1300):
    """Bars of three tickers over ``n`` days, some bad, some delivered again with other values."""
    rng, rows = random.Random(seed), []
    for ticker in ("A", "B", "C"):
        close = 100.0
        for i in range(n if ticker != "C" else 30):
            close *= 1 + rng.gauss(0, 0.02)
            date = dt.date(2015, 1, 1) + i * DAY
            received = dt.datetime(2015, 1, 1, 22) + i * DAY
            for again in range(1 + (rng.random() < 0.01)):
                price = close * (1 + 0.3 * again * rng.random())
                usable = rng.random() > 0.02
                rows.append((ticker, date, price, price * 1.02, price * 0.97, price if usable else None, rng.randrange(0, 900), received + 5 * again * DAY))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_pieces_in_any_order_and_twice(spark, tmp_path, seed):
    rows, rng, path = made_up_feed(seed), random.Random(seed), str(tmp_path / "store")
    old, new = rows[:900], rows[900:]
    rng.shuffle(new)
    pieces = [old, new[:600], new[600:], old[:50]] if seed == 1 else [new[600:], new[:600], old, new[:40]]
    for piece in pieces:
        refresh_features(spark, spark.createDataFrame(piece, BARS), path)
    expected = whole(spark.createDataFrame(rows, BARS)).collect()
    assert_same_rows(read_features(spark, path), expected, keys=["ticker", "date"])


def test_only_touched_rows_are_computed(spark):
    rows = [r for r in made_up_feed(3) if r[0] == "A"]
    bars = clean_bars(spark.createDataFrame(rows, BARS)).cache()
    dates = [r.date for r in bars.orderBy("date").collect()]
    changed = spark.createDataFrame([("A", dates[40], True), ("A", dates[1100], True)], "ticker string, date date, clean boolean")
    spans = fr.touched_stretches(bars, changed).select("lo", "hi").distinct().collect()
    ahead = fr.forgotten_after(14)
    assert {(r.lo, r.hi) for r in spans} == {(21, 41 + ahead), (1081, 1101 + ahead)}
    reads = fr.touched_stretches(bars, changed).where(F.col("lo") == 1081)
    assert reads.agg(F.min("bar_no")).first()[0] == 1081 - 62


def test_withdrawn_bars_leave_the_store(spark, tmp_path):
    rows, path = [r for r in made_up_feed(5) if r[0] == "C"], str(tmp_path / "store")
    refresh_features(spark, spark.createDataFrame(rows, BARS), path)
    assert read_features(spark, path).count() > 20
    gone = [(*r[:5], None, r[6], r[7] + 90 * DAY) for r in rows]
    refresh_features(spark, spark.createDataFrame(gone, BARS), path)
    assert read_features(spark, path).count() == 0


def test_windows_share_one_shuffle_by_stretch(spark, capsys):
    """Crash risk leaves the windows' order, so it comes after all of them."""
    bars = clean_bars(spark.createDataFrame(made_up_feed(3, 300), BARS)).withColumn("bar_no", F.lit(1)).withColumn("lo", F.lit(1)).withColumn("hi", F.lit(9))
    fr.stretch_features(bars, spark.createDataFrame([], "ticker string, date date, atr double")).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Window" not in plan[:plan.index("ArrowEvalPython")]
