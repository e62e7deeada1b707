"""Fits that share their jobs, against fits of their own."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel

from tessera.operators import models as om
from tessera.operators.joint_boosting import Fit, as_model, fit_together

SCHEMA = "sector string, splits string, a double, b double, c double, target_label int"


def test_trees_equal_those_of_single_fits(spark, tmp_path):
    """Two sectors and two splits; sector B's rule is the opposite of sector A's."""
    rng, rows = np.random.default_rng(2), []
    for sector in "AB":
        x = rng.integers(0, 6, (600, 3)).astype(float)
        label = (x[:, 0] > 2) ^ (rng.random(600) < 0.2) ^ (x[:, 1] > 4) ^ (sector == "B")
        rows += [(sector, ["", "0", "1", "0,1"][s], *map(float, r), int(y)) for s, r, y in zip(rng.integers(0, 4, 600), x, label, strict=True)]
    rows += [("A", "0,1", None, 1.0, 1.0, 1), ("A", "0,1", 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    fits = [Fit(s, k, depth, 0.1, rounds) for s in "AB" for k in (0, 1) for depth, rounds in ((1, 8), (2, 5))]
    found = fit_together(df, [*fits, Fit("none", 0, 1, 0.1, 3)], ["a", "b", "c"], "target_label")
    assert found.pop() is None
    for i, (fit, trees) in enumerate(zip(fits, found, strict=True)):
        of = df.where((df.sector == fit.sector) & df.splits.contains(str(fit.split_id)))
        own = om.train_model(of, ["a", "b", "c"], "target_label", fit.depth, fit.rate, fit.rounds)
        as_model(trees, ["a", "b", "c"]).save(f"{tmp_path}/{i}")
        kept = PipelineModel.load(f"{tmp_path}/{i}")
        p, q = ([r.probability for r in om.score(df, m, ["a", "b", "c"]).collect()] for m in (own, kept))
        assert len(p) == len(df.where("a is not null").collect()) and np.allclose(p, q, atol=1e-5)


def test_rare_values_beside_a_common_one_are_told_apart(spark):
    rows = [("A", "0", x, 0.0, 0.0, int(x < 0)) for x in [0.0] * 960 + [-0.5] * 20 + [0.5] * 20]
    trees, = fit_together(spark.createDataFrame(rows, SCHEMA), [Fit("A", 0, 1, 0.1, 1)], ["a", "b", "c"], "target_label")
    assert trees.value.tolist() == [[1.0, -1.0]] and -0.5 <= trees.bound[0, 0] < 0


def test_more_fits_take_no_more_jobs(spark):
    rows = spark.createDataFrame([("A", "0,1,2", float(i % 9), float(i % 4), 0.0, int(i % 9 > 4)) for i in range(300)], SCHEMA)

    def jobs(n: int) -> int:
        spark.sparkContext.setJobGroup(group := f"{n} fits", group)
        fit_together(rows, [Fit("A", i % 3, 1 + i % 2, 0.01 * i, 2) for i in range(n)], ["a", "b", "c"], "target_label")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert 0 < jobs(40) == jobs(2)
