"""Rows that the given tables lack: odd white space, a sector without a
benchmark, a free share, a text that the scorer can't take. All are made up."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tessera.functions.columns import strip
from tessera.operators.accounts import fund_orders
from tessera.operators.news import score_texts, usable_headlines
from tessera.operators.reports import benchmark_relative
from tessera.plans.models import sector_splits
from tessera.plans.research import sector_stop_sharpe
from tessera.settings import DEFAULT
from tessera.sources.schemas import BARS


def test_every_kind_of_white_space_is_trimmed(spark):
    df = spark.createDataFrame([(1, "\t\n"), (2, "  a b \r\n"), (3, None), (4, "")], "headline_id long, headline string")
    assert [r[0] for r in usable_headlines(df).select(strip("headline")).collect()] == ["a b"]


def test_a_failing_text_leaves_other_scores_alone(spark):
    def scorer(texts):
        if (texts == "bad").any():
            raise ValueError("no score")
        return pd.Series([float(len(t)) if t != "word" else "n/a" for t in texts], index=texts.index)

    texts = [f"text {i}" for i in range(300)] + ["bad", "word"]
    got = score_texts(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), scorer)
    assert {r.text: r.score for r in got.collect()} == {t: 0.0 if t in ("bad", "word") else float(len(t)) for t in texts}


def test_a_sector_without_pairs_keeps_its_row(spark):
    day = dt.date(2024, 1, 2)
    df = spark.createDataFrame([("A", day, 0.1, None), ("A", day, None, 0.1), ("B", day, 0.1, 0.2)],
                               "sector string, date date, champion double, benchmark double")
    got = {r.sector: tuple(r)[1:] for r in benchmark_relative(df).collect()}
    assert got == {"A": (0, None, None, None, None), "B": (1, None, None, None, None)}


def test_bars_with_a_low_of_zero_count(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(25)]
    bars = [("AB-C", d, 10.0, 11.0, 0.0 if i == 22 else 9.0, 10.0 + i % 2, 100, dt.datetime(2024, 3, 1)) for i, d in enumerate(days)]
    spark.createDataFrame(bars, BARS).write.parquet(f"{tmp_path}/bars.parquet")
    spark.createDataFrame([(1, "AB.C", "Energy", "Made up")], "row_no long, symbol string, gics_sector string, security string") \
        .write.parquet(f"{tmp_path}/constituents.parquet")
    assert sector_stop_sharpe(spark, str(tmp_path)).select("sector", "rows").collect() == [("Energy", 6)]


def test_no_training_label_reaches_a_test_block(spark):
    days = [dt.date(2023, 1, 1) + dt.timedelta(i) for i in range(480)]
    rows = [("A", d, d + dt.timedelta(28)) for d in days]
    splits = sector_splits(spark.createDataFrame(rows, "sector string, date date, label_end_date date"), DEFAULT).collect()
    label_end = {d: e for _, d, e in rows}
    tests = {}
    for r in splits:
        if r.role == "test":
            tests.setdefault(r.split_id, set()).add(r.date)
    assert len(tests) == 15
    for r in splits:
        if r.role == "train":
            span = {r.date + dt.timedelta(i) for i in range((label_end[r.date] - r.date).days + 1)}
            assert not span & tests[r.split_id]
            # Nor do the labels of test rows reach a training row.
            assert not {r.date - dt.timedelta(i) for i in range(29)} & tests[r.split_id]


def test_orders_are_paid_one_after_the_other(spark):
    # Account 1 has 100 dollars a day: a refused order leaves them for later ones.
    at = lambda n: dt.datetime(2024, 1, 2, 10, n)
    day = dt.date(2024, 1, 2)
    orders = [(1, 1, day, at(1), 6.0, 10.0), (2, 1, day, at(2), 5.0, 10.0), (4, 1, day, at(3), 1.0, 39.99), (3, 1, day, at(3), 1.0, 0.01),
              (5, 1, dt.date(2024, 1, 3), at(0), 10.0, 10.0), (6, 1, day, at(9), 1.0, None), (7, 2, day, at(1), 1.0, 1.0), (8, 3, day, at(1), 1.0, 1.0)]
    orders = spark.createDataFrame(orders, "decision_id long, account_id long, date date, decided_at timestamp, qty double, limit_price double")
    accounts = spark.createDataFrame([(1, 100.0), (2, None), (3, -5.0)], "account_id long, buying_power double")
    found = {r.decision_id: (r.cost, r.available, r.funded) for r in fund_orders(orders, accounts).collect()}
    assert found == {1: (60.0, 100.0, True), 2: (50.0, 40.0, False), 3: (0.01, 40.0, True), 4: (39.99, 39.99, True), 5: (100.0, 100.0, True), 8: (1.0, -5.0, False)}
