"""Streaming jobs against their batch equivalents, across a stop and restart.

The feed is cut into files that arrive in two waves; the stream consumes the
first wave, stops, and resumes from its checkpoint when the second arrives.
The result must equal the batch computation over the whole feed.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.lexicon import lexicon_scorer
from tessera.functions.tickers import anonymize
from tessera.operators.bars import latest_bars
from tessera.operators.ledger import ledger_summary
from tessera.operators.news import score_texts
from tessera.sources.schemas import BARS, LEDGER, NEWS
from tessera.streaming.bars import ingest_bars
from tessera.streaming.ledger import monitor_ledger
from tessera.streaming.news import land_news, news_sentiment
from tests.compare import assert_same_rows


def _feed(spark, df, order_col, files=6):
    """Write ``df`` as ``files`` files in ``order_col`` order into two wave
    folders; return (feed folder, second-wave folder)."""
    base = tempfile.mkdtemp(prefix="feed-")
    staged = os.path.join(base, "staged")
    df.repartitionByRange(files, order_col).write.parquet(staged)
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    feed = os.path.join(base, "feed")
    os.makedirs(feed)
    return base, staged, parts, feed


def _arrive(staged, parts, feed):
    for p in parts:
        os.link(os.path.join(staged, p), os.path.join(feed, p))


def test_ledger_monitor_counts_each_decision_once(spark, small_root):
    ledger = spark.read.schema(LEDGER).parquet(f"{small_root}/ledger.parquet")
    base, staged, parts, feed = _feed(spark, ledger, "decided_at")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _arrive(staged, parts[:2], feed)
    monitor_ledger(spark, feed, out, ckpt)
    _arrive(staged, parts[2:], feed)
    got = monitor_ledger(spark, feed, out, ckpt)
    expected = ledger_summary(ledger).select("evaluations", "avg_sentiment", "vetoes").collect()
    assert_same_rows(got.select("evaluations", "avg_sentiment", "vetoes"), expected)


@pytest.mark.parametrize("newest_first", [False, True])
def test_news_landing_keeps_each_story_once(spark, small_root, newest_first):
    news = spark.read.schema(NEWS).parquet(f"{small_root}/news.parquet")
    base, staged, parts, feed = _feed(spark, news, "received_at")
    parts = parts[::-1] if newest_first else parts
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _arrive(staged, parts[:3], feed)
    land_news(spark, feed, out, ckpt)
    _arrive(staged, parts[3:], feed)
    got = land_news(spark, feed, out, ckpt).select("headline_id")
    assert got.count() == news.select("headline_id").distinct().count()
    assert got.distinct().count() == got.count()


def test_news_sentiment_stream_equals_batch(spark, small_root):
    news = spark.read.schema(NEWS).parquet(f"{small_root}/news.parquet")
    base, staged, parts, feed = _feed(spark, news, "received_at")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    _arrive(staged, parts[:3], feed)
    news_sentiment(spark, feed, out, ckpt)
    _arrive(staged, parts[3:], feed)
    got = news_sentiment(spark, feed, out, ckpt)

    stories = (news.dropDuplicates(["headline_id"])
               .where(F.col("headline").isNotNull() & (F.trim("headline") != ""))
               .select("ticker", F.to_date(F.col("published_at")).alias("date"),
                       F.trim(anonymize("headline", "ticker")).alias("text")))
    scored = stories.join(score_texts(stories.select("text").distinct(), lexicon_scorer), "text", "left")
    expected = (scored.groupBy("ticker", "date")
                .agg(F.count("*").alias("stories"), F.sum(F.coalesce("score", F.lit(0.0))).alias("score_sum"))
                .withColumn("sentiment_score", F.col("score_sum") / F.col("stories"))).collect()
    assert_same_rows(got.select("ticker", "date", "stories", "score_sum", "sentiment_score"), expected,
                     keys=["ticker", "date"], rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("newest_first", [False, True])
def test_stop_alerts_follow_restated_and_late_bars(spark, tmp_path, newest_first):
    import datetime as dt

    from tessera.streaming.stops import stop_alerts
    day = lambda i: dt.date(2024, 1, 1) + dt.timedelta(i)
    bar = lambda i, low, close=100.0, late=0: ("T", day(i), 100.0, 101.0, low, close, 10, dt.datetime(2024, 1, 1) + dt.timedelta(i + late))
    # Made-up bars with a true range of 2: the stop of day 15 is 96.
    calm = [bar(i, 99.0) for i in range(30)]
    feed, folder = str(tmp_path / "feed"), str(tmp_path / "work")
    orders = spark.createDataFrame([(1, 7, "T", day(15)), (2, 8, "T", day(15)), (3, 7, "T", day(5)), (4, 7, "U", day(15))],
                                   "decision_id long, account_id long, ticker string, date date")

    def run(*rows):
        if rows:
            spark.createDataFrame(rows, BARS).coalesce(1).write.mode("append").parquet(feed)
        return {(r.decision_id, r.stop, r.alert_date, r.low) for r in stop_alerts(spark, feed, orders, folder).collect()}

    if newest_first:
        assert run(*calm[15:]) == set()
        assert run(*calm[:15], calm[20]) == set()
    else:
        assert run(*calm, calm[20]) == set()
    hit = lambda i, low: {(1, 96.0, day(i), low), (2, 96.0, day(i), low)}
    assert run(bar(25, 90.0, late=1)) == hit(25, 90.0)
    assert run(bar(20, 95.0, late=9)) == hit(20, 95.0)  # moved
    assert run(bar(20, 94.0, late=3)) == hit(20, 95.0)  # an older version, late
    assert run(bar(20, 99.0, late=10)) == hit(25, 90.0)
    assert run(bar(25, 96.5, late=2)) == set()  # withdrawn
    assert run() == set()
    assert run(bar(15, 99.0, close=None, late=20), bar(26, 50.0, late=3)) == set()  # the entry bar is gone


def one_batch(progress) -> bool:
    """Whether the checkpoint folder ``progress`` records the first batch and no other."""
    return [p.name for p in (progress / "offsets").iterdir() if p.name.isdigit()] == ["0"]


def test_waiting_bars_are_merged_in_one_batch(spark, small_root, tmp_path):
    feed = str(tmp_path / "feed")
    spark.read.schema(BARS).parquet(f"{small_root}/bars.parquet").limit(200).repartition(4).write.parquet(feed)
    ingest_bars(spark, feed, str(tmp_path / "store"), str(tmp_path / "progress"))
    assert one_batch(tmp_path / "progress")


def test_waiting_bars_are_watched_in_one_batch(spark, small_root, tmp_path):
    from tessera.streaming.stops import stop_alerts
    feed = str(tmp_path / "feed")
    spark.read.schema(BARS).parquet(f"{small_root}/bars.parquet").limit(200).repartition(4).write.parquet(feed)
    orders = spark.createDataFrame([], "decision_id long, account_id long, ticker string, date date")
    stop_alerts(spark, feed, orders, str(tmp_path / "stops"))
    assert one_batch(tmp_path / "stops" / "checkpoint")
