"""Model operators on small frames built here: a planted signal is learned,
Ward clustering agrees with a centroid-distance brute force, shuffles are
permutations, indexes are dense, and the registry round-trips."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import models as om
from tessera.sources import registry as reg


def _planted(spark, n=1200, seed=3):
    """Two sectors; the label is 1 exactly when ``signal`` is positive, and
    ``noise`` is unrelated. Includes a row with a null feature."""
    rnd = random.Random(seed)
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(n):
        s = rnd.uniform(-1, 1)
        rows.append(("A" if i % 2 else "B", f"T{i % 7}", start + dt.timedelta(days=i // 7),
                     s, rnd.uniform(-1, 1), int(s > 0), rnd.gauss(0, 0.01)))
    rows.append(("A", "T0", start, None, 0.5, 1, 0.0))
    return spark.createDataFrame(rows, "sector string, ticker string, date date, signal double, "
                                       "noise double, target_label int, next_ret double")


def test_planted_signal_is_learned(spark):
    df = _planted(spark)
    model = om.train_model(df, ["signal", "noise"], "target_label", max_depth=2, step_size=0.3, rounds=10)
    scored = om.score(df, model, ["signal", "noise"])
    assert scored.count() == df.count() - 1
    err = om.error_rate(scored, ["sector"], "target_label", threshold=0.5).collect()
    assert all(r["error_rate"] < 0.05 for r in err)
    imp = model.stages[-1].featureImportances.toArray()
    assert imp[0] > 0.9


def test_class_weight_penalises_false_buys(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "label int")
    got = [r[0] for r in df.select(om.class_weight("label")).collect()]
    assert got[:2] == [5.0, 1.0]


def _ward_brute(points, cut):
    """Merge the pair of clusters with the smallest Ward distance
    sqrt(2|A||B|/(|A|+|B|)) * |centroid(A) - centroid(B)| until it exceeds ``cut``."""
    clusters = [[i] for i in range(len(points))]
    while len(clusters) > 1:
        best = None
        for a, b in itertools.combinations(range(len(clusters)), 2):
            A, B = clusters[a], clusters[b]
            ca, cb = points[A].mean(axis=0), points[B].mean(axis=0)
            h = math.sqrt(2 * len(A) * len(B) / (len(A) + len(B))) * np.linalg.norm(ca - cb)
            if best is None or h < best[0]:
                best = (h, a, b)
        h, a, b = best
        if h > cut:
            break
        clusters = [c for k, c in enumerate(clusters) if k not in (a, b)] + [clusters[a] + clusters[b]]
    labels = [0] * len(points)
    for cid, group in enumerate(sorted(clusters, key=min), start=1):
        for i in group:
            labels[i] = cid
    return labels


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_ward_clusters_match_brute_force(seed):
    rnd = np.random.default_rng(seed)
    pts = rnd.uniform(0, 0.45, size=(8, 3))
    d = np.linalg.norm(pts[:, None, :] - pts[None, :, :], axis=2)
    corr = 1 - 2 * d ** 2
    assert om.ward_clusters(corr, 0.5) == _ward_brute(pts, 0.5)


def test_ward_edge_cases():
    assert om.ward_clusters(np.eye(0), 0.5) == []
    assert om.ward_clusters(np.eye(1), 0.5) == [1]
    assert om.ward_clusters(np.ones((3, 3)), 0.5) == [1, 1, 1]
    assert om.ward_clusters(-np.ones((2, 2)) + 2 * np.eye(2), 0.5) == [1, 2]


def test_dense_index_is_dense_per_group(spark):
    df = _planted(spark, 300)
    idx = om.dense_index(df, "sector", [F.col("ticker"), F.col("date")], rows_per_bucket=20)
    per = idx.groupBy("sector").agg(F.count("*").alias("n"), F.min("_idx").alias("lo"),
                                    F.max("_idx").alias("hi"), F.count_distinct("_idx").alias("d")).collect()
    for r in per:
        assert (r["lo"], r["hi"], r["d"]) == (0, r["n"] - 1, r["n"])


def test_shuffle_moves_columns_together_within_sector(spark):
    df = _planted(spark, 300).where(F.col("signal").isNotNull()).withColumn("pair", F.col("signal") * 2)
    out = om.shuffle_columns(df, ["signal", "pair"], seed=11)
    assert out.count() == df.count()
    before = sorted(df.select("sector", "signal").collect())
    after = sorted(out.select("sector", "signal").collect())
    assert before == after
    assert out.where(F.col("pair") != F.col("signal") * 2).count() == 0
    keep = df.select("sector", "ticker", "date", "noise").exceptAll(out.select("sector", "ticker", "date", "noise"))
    assert keep.count() == 0
    moved = out.join(df.select("ticker", "date", F.col("signal").alias("orig")), ["ticker", "date"])
    assert moved.where(F.col("orig") != F.col("signal")).count() > 0
    again = om.shuffle_columns(df, ["signal", "pair"], seed=11)
    assert sorted(again.collect()) == sorted(out.collect())


def test_shuffles_can_share_their_positions(spark):
    df = _planted(spark, 300).where(F.col("signal").isNotNull())
    numbered = om.with_positions(df).cache()
    for seed, columns in ((11, ["signal"]), (12, {"A": ["noise"], "B": ["signal"]})):
        shared = om.shuffle_columns(numbered, columns, seed=seed)
        assert sorted(shared.drop("_pos").collect()) == sorted(om.shuffle_columns(df, columns, seed=seed).collect())


def test_bootstrap_is_seeded_and_zero_without_model(spark):
    df = _planted(spark, 600)
    # One fixed benchmark value per (sector, date): the lowest ticker's return,
    # so both runs see the same input rows.
    bench = df.groupBy("sector", "date").agg(F.min_by("next_ret", "ticker").alias("benchmark"))
    model = om.train_model(df, ["signal", "noise"], "target_label", 2, 0.3, 5)
    a = sorted(om.bootstrap_sharpe(df, bench, model, ["signal", "noise"], seed=9).collect())
    b = sorted(om.bootstrap_sharpe(df, bench, model, ["signal", "noise"], seed=9).collect())
    assert a == b and len(a) == 2
    zero = om.bootstrap_sharpe(df, bench, None, ["signal", "noise"]).collect()
    assert {r["bootstrap_sharpe"] for r in zero} == {0.0}


def test_registry_round_trip(spark, tmp_path):
    df = _planted(spark, 400)
    model = om.train_model(df, ["signal", "noise"], "target_label", 1, 0.3, 3)
    path = str(tmp_path / "registry")
    assert reg.load_models(spark, path) == {}
    r1 = reg.register_model(spark, path, "A", model, ["signal", "noise"])
    r2 = reg.register_model(spark, path, "A", model, ["signal"])
    assert (r1["version"], r2["version"]) == (1, 2)
    cand = reg.load_models(spark, path, reg.CANDIDATE)
    assert set(cand) == {"A"} and cand["A"][1] == ["signal"]
    assert reg.load_models(spark, path, reg.CHAMPION) == {}
    reg.promote(spark, path, [dict(r2, dsr=0.97, bootstrap_sharpe=0.1)])
    champ = reg.load_models(spark, path, reg.CHAMPION)
    assert set(champ) == {"A"}
    p1 = om.score(df, champ["A"][0], ["signal", "noise"]).select("probability").collect()
    p2 = om.score(df, model, ["signal", "noise"]).select("probability").collect()
    assert p1 == p2
