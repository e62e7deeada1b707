"""Decisions with and without the day's news, and their record in the ledger."""

from __future__ import annotations

from tessera.operators.models import train_model
from tessera.plans.live import news_decision_effect, with_and_without_news


def test_only_news_changes_a_probability(spark):
    rows = [("S", float(i % 7), (i % 5 - 2) / 2.0, int(i % 5 > 2)) for i in range(200)]
    data = spark.createDataFrame(rows, "sector string, ret double, sentiment_score double, target_label int")
    names = ["ret", "sentiment_score"]
    out = with_and_without_news(data, {"S": (train_model(data, names, rounds=5), names)}).toPandas()
    assert len(out) == 200
    quiet = out["sentiment"] == 0
    assert (out["probability"] == out["neutral_probability"])[quiet].all()
    assert (out["probability"] > out["neutral_probability"])[out["sentiment"] > 0].all()
