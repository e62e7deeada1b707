"""Features as first known, against a computation that gives every bar a history of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators import known_features as kf
from tessera.operators.bars import clean_bars
from tessera.operators.features import with_all_features
from tessera.sources.schemas import BARS
from tests.compare import assert_same_rows
from tests.test_feature_refresh import DAY, made_up_feed


def known(bars):
    today = with_all_features(clean_bars(bars)).cache()
    return kf.point_in_time_features(bars, today, kf.late_arrivals(bars))


def one_history_per_bar(bars):
    """All versions delivered by each bar's first arrival, as a ticker of their own."""
    first = bars.groupBy("ticker", "date").agg(F.min("received_at").alias("known_at")).withColumnRenamed("date", "day")
    pairs = bars.distinct().join(first, "ticker").where("date <= day")
    late = pairs.groupBy("ticker", "day").agg(F.count_if(F.col("received_at") > F.col("known_at")).alias("late_versions"))
    past = pairs.where("received_at <= known_at").withColumn("ticker", F.struct("ticker", "day")).select(*BARS.fieldNames())
    found = with_all_features(clean_bars(past)).where("date = ticker.day").select("ticker.*", *kf.KNOWN_FEATURES)
    return found.join(late, ["ticker", "day"])


def test_equals_one_history_per_bar(spark):
    rows = made_up_feed(7, 150)
    start = dt.datetime(2015, 1, 1, 22)
    rows += [(*r[:2], 50.0, 52.0, 48.0, 51.0, 7, start + 90 * DAY) for r in rows[20:23]]  # restated much later, at once
    rows += [("B", dt.date(2014, 12, 30), 90.0, 91.0, 89.0, 90.5, 10, start + 40 * DAY)]  # a first bar that came late
    rows += [(*r[:5], None, r[6], start + 70 * DAY) for r in rows[60:61]] + rows[:30]
    bars = spark.createDataFrame(rows, BARS).cache()
    expected = one_history_per_bar(bars).collect()
    got = known(bars)
    assert got.where("late_versions > 20 or late_versions = 0").count() < got.count()
    assert_same_rows(got, expected, keys=["ticker", "date"], rel=1e-6)


def test_no_bars(spark):
    assert known(spark.createDataFrame([], BARS)).count() == 0
