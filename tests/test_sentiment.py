"""Scores from odd replies, and a score for every story across runs. Stories, replies
and scores are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd

from tessera.operators.news import parse_replies
from tessera.sources.schemas import TABLES

NOON = dt.datetime(2024, 3, 1, 12)


def reply(headline_id, score, hours=0, status=200):
    return headline_id, NOON + dt.timedelta(hours=hours), status, json.dumps({"response": json.dumps({"sentiment_score": score})})


def test_only_finite_numbers_are_scores(spark):
    good = [0.5, "0.25", -1, "1e-3", 7, 0, "-0.0", 2e3]
    bad = ["NaN", "Infinity", "-Infinity", "0.5d", "1f", "1e999", "0x10", "", " ", "high", True, None, [0.5], {"a": 1}, "1,5", ".5", "01"]
    rows = [reply(i, s) for i, s in enumerate(good + bad)] + [(99, NOON, 200, '{"response": "{\\"sentiment_score\\": NaN}"}')]
    found = {r.headline_id: (r.score, r.ok) for r in parse_replies(spark.createDataFrame(rows, TABLES["scorer_replies"])).collect()}
    assert [found[i] for i in range(len(good))] == [(float(s), True) for s in good]
    assert all(found[i] == (0.0, False) for i in found if i >= len(good))
