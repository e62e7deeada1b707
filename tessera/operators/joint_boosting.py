"""Boosted trees for many fits at once, each over all its rows.

A fit as a job of its own pays for several short jobs a round, so hundreds of fits take
as long as their jobs, however small. Here a round of all fits is one job, or two for
trees of depth 2: tasks sum the loss's pull by feature bin for every fit that a row
takes part in, and the best bounds follow from the sums. Loss, first tree and learning
rate follow MLlib's boosted trees.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.boosting import BINS, Trees, probability
from tessera.operators.models import FALSE_NEGATIVE_WEIGHT, FALSE_POSITIVE_WEIGHT, complete_rows
from tessera.session import run_path

#: Rows of a block, which tasks work on at once, and rows that a task sorts into blocks at once.
BLOCK, HELD = 1 << 14, 1 << 20
#: Rows, times the fits that they take part in, that are worth a task of their own.
TASK = 2_000_000
#: Pulls are summed as multiples of 1 / UNIT. Such sums are exact, so their order never changes a tree.
UNIT = float(1 << 20)


class Fit(NamedTuple):
    """Trees for the rows of ``sector`` whose ``splits`` name ``split_id``."""
    sector: str
    split_id: int
    depth: int
    rate: float
    rounds: int


def bin_bounds(rows: DataFrame, features: Sequence[str], sample: int = 20_000, bins: int = BINS) -> dict[str, list[np.ndarray]]:
    """Per sector and feature the bounds between ``bins`` bins: quantiles of about ``sample`` rows,
    and for a value that fills a bin also a bound just below it."""
    share = {r["sector"]: sample / r["count"] for r in rows.groupBy("sector").count().collect()}
    for sector, part in share.items():
        if part < 1:
            drawn = F.pmod(F.xxhash64(*features), F.lit(1 << 30)) < int(part * (1 << 30))
            rows = rows.where((F.col("sector") != sector) | drawn)
    at = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    found = {}
    for r in rows.groupBy("sector").agg(*[F.percentile(c, at).alias(c) for c in features]).collect():
        bounds = [np.array(r[c], float) for c in features]
        found[r["sector"]] = [np.unique(np.concatenate([b, np.nextafter(b[1:][b[1:] == b[:-1]], -np.inf)])) for b in bounds]
    return found


def _blocks(rows: DataFrame, bounds: dict[str, list[np.ndarray]], features: Sequence[str]) -> DataFrame:
    """The rows' bins and labels, in blocks of rows of one sector and the same splits."""
    def flush(held: dict) -> Iterator[pd.DataFrame]:
        for (sector, splits), parts in held.items():
            codes, labels = np.concatenate([c for c, _ in parts], axis=1), np.concatenate([y for _, y in parts])
            for i in range(0, len(labels), BLOCK):
                yield pd.DataFrame({"sector": [sector], "splits": [splits], "codes": [codes[:, i:i + BLOCK].tobytes()],
                                    "labels": [labels[i:i + BLOCK].tobytes()]})

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = defaultdict(list), 0
        for batch in batches:
            for key, part in batch.groupby(["sector", "splits"]):
                codes = [np.searchsorted(b, part[c].to_numpy()) for b, c in zip(bounds[key[0]], features, strict=True)]
                held[key].append((np.array(codes, np.uint8), part["label"].to_numpy(np.uint8)))
            n += len(batch)
            if n >= HELD:
                yield from flush(held)
                held, n = defaultdict(list), 0
        yield from flush(held)

    path = run_path(rows.sparkSession, "binned-rows")
    rows.mapInPandas(pack, "sector string, splits string, codes binary, labels binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _tables(trees: list[tuple]) -> dict[tuple[int, int], np.ndarray]:
    """What all ``trees`` together add to the margin, by the bins of two features: a tree
    of depth 2 asks for its first feature and one more on either side."""
    tables, bins = defaultdict(lambda: np.zeros((BINS, BINS))), np.arange(BINS)

    def add(f: int, g: int, values: np.ndarray) -> None:
        if f <= g:
            tables[f, g] += values
        else:
            tables[g, f] += values.T

    for feature, cut, value in trees:
        right = bins > cut[0]
        if len(feature) == 1:
            add(feature[0], feature[0], np.where(right, value[1], value[0])[:, None])
            continue
        for side, here in ((0, ~right), (1, right)):
            add(feature[0], feature[1 + side], here[:, None] * np.where(bins > cut[1 + side], value[2 * side + 1], value[2 * side]))
    return {pair: table.ravel() for pair, table in tables.items()}


def _level(blocks: DataFrame, fits: dict[int, Fit], grown: dict[int, list[tuple]], tops: dict[int, tuple], n_features: int) -> dict[int, tuple]:
    """(features, bins, leaf values) of the next level of the tree that every fit grows.
    ``grown`` has the fits' earlier trees, ``tops`` the first level of the current ones."""
    nodes = 2 if tops else 1
    of_sector = defaultdict(list)
    for i, fit in fits.items():
        of_sector[fit.sector].append((i, fit.split_id))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, tables = {}, {}
        for batch in batches:
            for sector, splits, codes, labels in batch[["sector", "splits", "codes", "labels"]].itertuples(index=False):
                codes = np.frombuffer(codes, np.uint8).reshape(n_features, -1).astype(np.intp)
                y = np.frombuffer(labels, np.uint8) * 2.0 - 1
                weight = np.where(y > 0, FALSE_NEGATIVE_WEIGHT, FALSE_POSITIVE_WEIGHT)
                pairs, scaled = {}, weight * y * UNIT
                trained = set(splits.split(","))
                for i, split_id in of_sector.get(sector, []):
                    if str(split_id) not in trained:
                        continue
                    if i not in tables:
                        tables[i], found[i] = _tables(grown[i]), np.zeros((2, n_features, nodes * BINS))
                    pull = scaled
                    if grown[i]:
                        margin = np.zeros(len(y))
                        for pair, table in tables[i].items():
                            if pair not in pairs:
                                pairs[pair] = codes[pair[0]] * BINS + codes[pair[1]]
                            margin += table[pairs[pair]]
                        pull = np.rint(4 * scaled / (1 + np.exp(2 * y * margin)))
                    at = codes
                    if tops:
                        feature, cut, _ = tops[i]
                        at = codes + BINS * (codes[feature[0]] > cut[0])
                    for f in range(n_features):
                        found[i][0, f] += np.bincount(at[f], pull, nodes * BINS)
                        found[i][1, f] += np.bincount(at[f], weight, nodes * BINS)
        yield pd.DataFrame({"fit": list(found), "sums": [s.tobytes() for s in found.values()]})

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = defaultdict(float)
        for batch in batches:
            for i, part in zip(batch["fit"], batch["sums"], strict=True):
                found[i] = found[i] + np.frombuffer(part).reshape(2, n_features, nodes, BINS)
        out = []
        for i, total in found.items():
            pull, mass = total.transpose(0, 2, 1, 3).cumsum(axis=3)
            pull = pull / UNIT
            all_pull, all_mass = pull[:, :, -1:], mass[:, :, -1:]
            rest = all_mass - mass
            fits_in = (mass > 0) & (rest > 0)
            gain = np.where(fits_in, pull**2 / np.where(fits_in, mass, 1) + (all_pull - pull)**2 / np.where(fits_in, rest, 1)
                            - all_pull**2 / np.maximum(all_mass, 1e-300), 0).reshape(nodes, -1)
            at = np.where(gain.max(axis=1) > 1e-12, gain.argmax(axis=1), BINS - 1)  # without a gain all rows go left
            left = np.stack([part.reshape(nodes, -1)[np.arange(nodes), at] for part in (pull, mass)])
            sides = np.stack([left, np.stack([all_pull[:, 0, 0], all_mass[:, 0, 0]]) - left], axis=2)
            value = np.where(sides[1] > 0, sides[0] / np.maximum(sides[1], 1e-300), 0)
            out.append((i, (at // BINS).tolist(), (at % BINS).tolist(), value.ravel().tolist()))
        yield pd.DataFrame(out, columns=["fit", "feature", "cut", "value"])

    rows = blocks.mapInPandas(sums, "fit int, sums binary")
    rows = rows.repartition("fit") if blocks.rdd.getNumPartitions() > 1 else rows
    return {r.fit: (r.feature, r.cut, r.value) for r in rows.mapInPandas(best, "fit int, feature array<int>, cut array<int>, value array<double>").collect()}


def fit_together(rows: DataFrame, fits: Sequence[Fit], features: Sequence[str], label: str) -> list[Trees | None]:
    """The trees of every fit, of depth 1 or 2, over all its complete rows with a label;
    None for a fit without rows. ``splits`` of a row lists the splits that train on it,
    with commas between. Bins are those of the sector's rows, whatever their split."""
    known = complete_rows(rows, features).where(F.col(label).isNotNull() & (F.col("splits") != ""))
    known = known.where(F.col("sector").isin(sorted({fit.sector for fit in fits})))
    known = known.select("sector", "splits", F.col(label).cast("int").alias("label"), *[F.col(c).cast("double") for c in features])
    bounds = bin_bounds(known, features)
    packed = _blocks(known, bounds, features)
    # A task gets blocks of few sectors, so it sums for few fits; a small input gets few tasks.
    work = packed.agg(F.sum(F.length("labels") * F.size(F.split("splits", ",")))).first()[0] or 0
    tasks = min(2 * rows.sparkSession.sparkContext.defaultParallelism, 1 + work * len(fits) // len({fit[:2] for fit in fits} or {0}) // TASK)
    blocks = (packed.repartitionByRange(tasks, "sector", F.xxhash64("codes")) if tasks > 1 else packed.coalesce(1)).persist()
    grown = {i: [] for i in range(len(fits))}
    try:
        for t in range(max((fit.rounds for fit in fits), default=0)):
            going = {i: fit for i, fit in enumerate(fits) if fit.rounds > t and len(grown[i]) == t}
            tops = _level(blocks, going, grown, {}, len(features))
            deeper = {i: fit for i, fit in going.items() if fit.depth > 1 and i in tops}
            lower = _level(blocks, deeper, grown, tops, len(features)) if deeper else {}
            for i, (feature, cut, value) in tops.items():
                if i in lower:
                    feature, cut, value = feature + lower[i][0], cut + lower[i][1], lower[i][2]
                grown[i].append((feature, cut, np.array(value) * (fits[i].rate if t else 1)))
    finally:
        blocks.unpersist()
    return [_with_bounds(grown[i], bounds[fit.sector]) if grown[i] else None for i, fit in enumerate(fits)]


def _with_bounds(trees: list[tuple], bounds: list[np.ndarray]) -> Trees:
    above = np.full((len(bounds), BINS), np.inf)
    for row, b in zip(above, bounds, strict=True):
        row[:len(b)] = b
    feature = np.array([f for f, _, _ in trees])
    return Trees(feature, above[feature, np.array([c for _, c, _ in trees])], np.array([v for _, _, v in trees]))


def score_together(rows: DataFrame, trees: dict[str, Trees], features: Sequence[str], key: str = "sector") -> DataFrame:
    """Complete rows with ``probability`` of label 1 from the trees of their ``key``. Rows
    without trees are left out."""
    @F.pandas_udf("double")
    def of_label_1(names: pd.Series, columns: pd.DataFrame) -> pd.Series:
        found = np.zeros(len(names))
        for name, at in names.groupby(names).indices.items():
            found[at] = probability(trees[name], columns.to_numpy(float)[at])
        return pd.Series(found)

    inputs = F.struct(*[F.col(c).cast("double") for c in features])
    return complete_rows(rows, features).where(F.col(key).isin(sorted(trees))).withColumn("probability", of_label_1(key, inputs))


class TreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees as a stage that adds ``probability``, a vector as MLlib's classifiers give."""
    inputCols = Param(Params._dummy(), "inputCols", "model inputs, in order", TypeConverters.toListString)
    feature = Param(Params._dummy(), "feature", "feature of every inner node", TypeConverters.toListInt)
    bound = Param(Params._dummy(), "bound", "bound above which a row goes right", TypeConverters.toListFloat)
    value = Param(Params._dummy(), "value", "what each leaf adds to the margin", TypeConverters.toListFloat)
    rounds = Param(Params._dummy(), "rounds", "number of trees", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, feature=None, bound=None, value=None, rounds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def trees(self) -> Trees:
        parts = (np.array(self.getOrDefault(p)) for p in (self.feature, self.bound, self.value))
        return Trees(*(part.reshape(self.getOrDefault(self.rounds), -1) for part in parts))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.trees()

        @F.pandas_udf("double")
        def of_label_1(columns: pd.DataFrame) -> pd.Series:
            return pd.Series(probability(trees, columns.to_numpy(float)))

        p = of_label_1(F.struct(*[F.col(c).cast("double") for c in self.getOrDefault(self.inputCols)]))
        return dataset.withColumn("probability", p).withColumn("probability", array_to_vector(F.array(1 - F.col("probability"), "probability")))


def as_model(trees: Trees, features: Sequence[str]) -> PipelineModel:
    """``trees`` as a pipeline that can be saved, loaded and applied like any other."""
    return PipelineModel([TreesModel(inputCols=list(features), rounds=len(trees.feature),
                                     **{name: part.ravel().tolist() for name, part in trees._asdict().items()})])
