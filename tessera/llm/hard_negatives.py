"""Hard negatives for contrastive training: rows of another label that score almost as
high against an anchor as the rows of its own label do.

Vectors are dealt into shards, and each shard is held as a multiway hyperplane tree: a
node has a few split points, every row belongs to the nearest one, and each split point
stores the least and greatest distance to the rows of every sibling's subtree. Asking for
scores within a window is asking for distances within an annulus around the anchor; a
subtree whose ranges no such row can meet is passed over. Leaves are scored exactly.

A score is an inner product. One more component that gives all rows the same length
makes a higher score a smaller distance, so that the triangle inequality applies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import _written

#: Vectors of a shard, split points of a node, and rows up to which a node is a leaf.
SHARD_ROWS, SPLITS, LEAF_ROWS = 10_000, 16, 100
#: A negative scores at least this share of the positive's score, in percent.
LEAST_PERCENT = 80


def labelled_vectors(vectors: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, label, values) with each component x as floor(factor * x). Rows without
    id, label or vector and those with a null or non-finite component are left out; of
    rows with one id, the one with the smallest vector and label stays."""
    sound = ("vec_id is not null and label is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) "
             "or abs(x) = double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    row = F.struct(scaled.alias("values"), F.col("label").cast("long").alias("label"))
    return vectors.filter(sound).groupBy("vec_id").agg(F.min(row).alias("r")).select("vec_id", "r.label", "r.values")


class RangeTree:
    """Rows under split points with their ranges of distance. ``seen`` counts scores of rows in leaves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, splits: int = SPLITS, leaf_rows: int = LEAF_ROWS):
        self.ids, self.labels, self.rows, self.splits, self.leaf_rows, self.seen = ids, labels, rows, splits, leaf_rows, 0
        lengths = (rows.astype(float) ** 2).sum(axis=1)
        self.square = lengths.max()
        self.lift = np.sqrt(self.square - lengths)
        #: Rounding never hides a row: ranges count as this much wider.
        self.slack = 1e-6 * math.sqrt(self.square) + 1e-9
        self.root = self._node(np.arange(len(ids)))

    def _distances(self, some: np.ndarray, split: np.ndarray) -> np.ndarray:
        inner = (self.rows[some] @ self.rows[split].T).astype(float) + np.outer(self.lift[some], self.lift[split])
        return np.sqrt(np.maximum(2 * (self.square - inner), 0))

    def _node(self, some: np.ndarray) -> tuple | np.ndarray:
        if len(some) <= self.leaf_rows:
            return some
        # Of evenly spaced candidates, each next split point is the one farthest from those before.
        candidates = some[np.linspace(0, len(some) - 1, min(len(some), 3 * self.splits)).astype(int)]
        apart = self._distances(candidates, candidates)
        chosen = [0]
        while len(chosen) < self.splits and (nearest := apart[:, chosen].min(axis=1)).max() > self.slack:
            chosen.append(int(nearest.argmax()))
        split = candidates[chosen]
        distances = self._distances(some, split)
        home = distances.argmin(axis=1)
        parts = [home == j for j in range(len(split))]
        if any(p.all() for p in parts):
            return some
        low, high = (np.stack([f(distances[p], axis=0) for p in parts], axis=1) for f in (np.min, np.max))
        return split, low, high, [self._node(some[p]) for p in parts]

    def search(self, asked: np.ndarray, own: np.ndarray, label: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores), each k wide: for every asked vector the k highest scores from
        ``low`` to ``high`` among rows of its label, or of other labels, without the row
        ``own``. Ties go to smaller ids; free places score -inf."""
        ids, scores = np.zeros((len(asked), k), np.int64), np.full((len(asked), k), -np.inf)
        length = (asked.astype(float) ** 2).sum(axis=1) + self.square

        def score(leaf: np.ndarray, who: np.ndarray) -> None:
            found = (asked[who] @ self.rows[leaf].T).astype(float)
            self.seen += found.size
            fits = ((self.labels[leaf] == label[who, None]) == same) & (self.ids[leaf] != own[who, None])
            fits &= (found >= np.maximum(low[who], scores[who, -1])[:, None]) & (found <= high[who, None])
            better = fits.any(axis=1)
            who, found = who[better], np.where(fits, found, -np.inf)[better]
            all_scores = np.concatenate([scores[who], found], axis=1)
            all_ids = np.concatenate([ids[who], np.broadcast_to(self.ids[leaf], found.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :k]
            ids[who], scores[who] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_scores, best, 1)

        def visit(node: tuple | np.ndarray, who: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                return score(node, who)
            split, least, greatest, children = node
            away = np.sqrt(np.maximum(length[who, None] - 2 * (asked[who] @ self.rows[split].T).astype(float), 0))
            home = away.argmin(axis=1)
            inner = np.sqrt(np.maximum(length[who] - 2 * high[who], 0))[:, None] - self.slack
            # The nearest subtree first: what it holds narrows the annulus for its siblings.
            for nearest in (True, False):
                for j, child in enumerate(children):
                    part = np.flatnonzero((home == j) == nearest)
                    outer = np.sqrt(np.maximum(length[who[part]] - 2 * np.maximum(low[who[part]], scores[who[part], -1]), 0))[:, None] + self.slack
                    d = away[part]
                    meets = (least[:, j] <= d + outer) & (greatest[:, j] >= d - outer) & (greatest[:, j] + d >= inner[part])
                    part = part[meets.all(axis=1)]
                    if len(part):
                        visit(child, who[part])

        visit(self.root, np.arange(len(asked)))
        return ids, scores


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of ``width``, zeros after short ones. Floats while every sum of
    products of two such rows is exact in them, else integers."""
    lengths = np.diff(values.offsets.to_numpy())
    flat = values.flatten().to_numpy()
    if (lengths == width).all():
        out = flat.reshape(-1, width)
    else:
        column = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out = np.zeros((len(lengths), width), np.int64)
        inside = column < width
        out[np.repeat(np.arange(len(lengths)), lengths)[inside], column[inside]] = flat[inside]
    return out.astype(float) if width * float(np.abs(out).max(initial=0)) ** 2 < 2**52 else out


def best_rows(vectors: DataFrame, questions: DataFrame, same: bool, k: int, shards: int) -> DataFrame:
    """(anchor_id, positive_id, rank, vec_id, score): for every question (anchor_id,
    positive_id, label, values, low, high) the k highest scores within its bounds,
    null for none, among rows of its label or of other labels.

    Each shard's tree is built once by the task that has the shard; all questions
    then pass through it, a batch at a time."""
    number = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    none = F.lit(None).cast("long")
    rows = vectors.select(number.alias("shard"), F.lit(False).alias("asks"), "vec_id", none.alias("positive_id"), "label", "values", none.alias("low"), none.alias("high"))
    asking = questions.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("asks"),
                              F.col("anchor_id").alias("vec_id"), "positive_id", "label", "values", "low", "high")
    schema = pa.schema([(c, pa.int64()) for c in ("anchor_id", "positive_id", "vec_id", "score")])

    def answer(tree: RangeTree, asked: pa.RecordBatch) -> pa.RecordBatch:
        column = lambda name, missing=0: asked[name].fill_null(missing).to_numpy(zero_copy_only=False)
        low, high = (np.where(asked[c].is_null().to_numpy(zero_copy_only=False), none, column(c)) for c, none in (("low", -np.inf), ("high", np.inf)))
        ids, scores = tree.search(_matrix(asked["values"], tree.rows.shape[1]), column("vec_id"), column("label"), low, high, same, k)
        row, place = np.nonzero(scores > -np.inf)
        of = asked.select(["vec_id", "positive_id"]).take(pa.array(row))
        return pa.RecordBatch.from_arrays([of["vec_id"], of["positive_id"], pa.array(ids[row, place]), pa.array(scores[row, place].astype(np.int64))], schema=schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, tree = None, [], None
        for batch in batches:
            numbers, asks = batch["shard"].to_numpy(), batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if numbers[a] != shard:
                    shard, held, tree = numbers[a], [], None
                if not asks[a]:
                    held.append(part)
                    continue
                if held:
                    data = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                    width = int(np.diff(data["values"].offsets.to_numpy()).max())
                    tree, held = RangeTree(data["vec_id"].to_numpy(), data["label"].to_numpy(), _matrix(data["values"], width)), []
                if tree:
                    yield answer(tree, part)

    found = (rows.unionByName(asking).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(search, "anchor_id long, positive_id long, vec_id long, score long"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("anchor_id", "positive_id", "rank", "vec_id", "score")


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for
    every anchor and each of its ``positives`` best rows of the same label, the best rows
    of other labels that score from ``LEAST_PERCENT`` of the positive's score up to it.

    Both inputs are (vec_id, label, values) as ``labelled_vectors`` gives them; vectors of
    unequal length are compared as if zeros followed. Scores are integer inner products,
    ties go to smaller ids. A positive with a negative score has no negatives. An anchor
    without others of its label has no rows."""
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    none = F.lit(None).cast("long")
    anchors = anchors.select(F.col("vec_id").alias("anchor_id"), "label", "values")
    first = best_rows(vectors, anchors.select("*", none.alias("positive_id"), none.alias("low"), none.alias("high")), True, positives, shards)
    first = _written(spark, first.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    least = F.ceil(F.col("positive_score") * LEAST_PERCENT / 100)
    asked = first.filter("positive_score >= 0").join(anchors, "anchor_id").withColumns({"low": least, "high": F.col("positive_score")})
    found = best_rows(vectors, asked, False, negatives, shards).toDF("anchor_id", "positive_id", "rank", "negative_id", "negative_score")
    return found.join(first, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
