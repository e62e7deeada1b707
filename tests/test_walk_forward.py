"""Each year's model knows earlier labels only, and follows a planted signal."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tessera.operators import boosting
from tessera.operators.feature_store import FEATURE_COLUMNS


def made_up_rows(turn=None):
    """Rows of one sector over four years whose label follows ``ret``; from ``turn`` on, its opposite."""
    rng, days = np.random.default_rng(3), pd.bdate_range("2015-01-01", "2018-12-31")
    rows = pd.DataFrame({"date": np.repeat(days, 3), "ticker": ["A", "B", "C"] * len(days), "sector": "S"})
    for c in FEATURE_COLUMNS:
        rows[c] = rng.normal(size=len(rows))
    up = (rows["ret"] > 0.5) ^ (rows["date"].dt.year >= (turn or 9999))
    rows["target_label"], rows["label_end_date"] = up.astype("int32"), (rows["date"] + pd.Timedelta(days=28)).dt.date
    rows["stop_ret"] = rows["next_ret"] = np.where(up, 0.01, -0.01)
    return rows.assign(date=rows["date"].dt.date)


def test_weights_are_summed_once_for_all_trees(monkeypatch):
    """Of 1,000 rows with 8 columns, a tree of one cut reads each column once, then its leaves."""
    rng, read, count = np.random.default_rng(4), [], np.bincount
    x, label = rng.normal(size=(1000, 8)), rng.integers(0, 2, 1000).astype(float)
    monkeypatch.setattr(np, "bincount", lambda at, *rest: read.append(len(at)) or count(at, *rest))
    boosting.boost(x, label, np.ones(1000), 1, 0.1, 20)
    assert sum(read) <= 20 * (8 + 2) * 1000 + 8 * 1000


def test_trees_cut_the_telling_column():
    rng = np.random.default_rng(5)
    for width in (1, 3, 5):
        x = rng.normal(size=(2000, width))
        trees, _ = boosting.boost(x, (x[:, -1] > 0).astype(float), np.ones(2000), 2, 0.1, 5)
        assert trees.feature[0, 0] == width - 1
        assert ((boosting.probability(trees, x) > 0.5) == (x[:, -1] > 0)).mean() > 0.97
