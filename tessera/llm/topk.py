"""Exact top-k search by inner product with the threshold algorithm.

Vectors are dealt into shards. A shard keeps one list per dimension, sorted by
value. A query walks all lists side by side from the end that favours it, scores
every vector it meets, and stops when the best score that a vector not met yet
could have, the sum of the values the walk has reached, is below its k-th best.
The shards' results for a query are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, and queries that visit a shard together.
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000


def whole_vectors(vectors: DataFrame, factor: int = 1024) -> DataFrame:
    """(vec_id, values) with each component x as floor(factor * x). Vectors that
    are null, empty or hold a null or non-finite component, and rows without an
    id, are left out; of rows with one id the smallest vector stays."""
    sound = ("vec_id is not null and size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) "
             "or abs(x) = double('infinity'))")
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    return vectors.filter(sound).groupBy("vec_id").agg(F.min(scaled).alias("values"))


class SortedLists:
    """The vectors of a shard with a list per dimension, ascending by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def search(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (ids, scores) for a query, without the vector ``own``;
        ties go to smaller ids."""
        n = len(self.ids)
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(n, bool)
        at, step = 0, max(16, k)
        ids, scores = np.empty(0, np.int64), np.empty(0, query.dtype)
        while at < n:
            to = min(n, at + step)
            before = seen.copy()
            seen[self.order[n - to:n - at, up]] = True
            seen[self.order[at:to, down]] = True
            if to == n:
                seen[:] = True  # a query of zeros walks no list
            new = np.flatnonzero(seen & ~before)
            ids = np.concatenate([ids, self.ids[new]])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            ids, scores = ids[ids != own], scores[ids != own]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            bound = query[up] @ self.values[n - to, up] + query[down] @ self.values[to - 1, down]
            if len(ids) == k and bound < scores[-1]:
                break
            at, step = to, step * 4
        return ids, scores


def _exact(rows: list, width: int) -> np.ndarray:
    """Rows of equal width, zeros after short ones. Floats while every sum of
    products is exact in them, else integers."""
    out = np.zeros((len(rows), width), np.int64)
    for row, values in zip(out, rows, strict=True):
        row[:len(values)] = values
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = SHARD_ROWS,
          query_rows: int = QUERY_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best vectors by integer
    inner product, itself excluded, ties to the smaller id; all, if fewer.

    Both inputs are (vec_id, values) as ``whole_vectors`` gives them. Vectors of
    unequal length are compared as if zeros followed. Every block of queries
    meets every shard of vectors; a task holds one of each."""
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / query_rows))
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = vectors.select("vec_id", "values", number(shards, 1).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("vec_id", "values", number(blocks, 2).alias("block"), every(shards).alias("shard"))

    def search(_, shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            width = max(shard["values"].map(len).max(), block["values"].map(len).max())
            rows, questions = _exact(list(shard["values"]), width), _exact(list(block["values"]), width)
            if float(np.abs(rows).max()) * float(np.abs(questions).max()) * width < 2**53:
                rows, questions = rows.astype(float), questions.astype(float)
            lists = SortedLists(shard["vec_id"].to_numpy(), rows)
            for own, question in zip(block["vec_id"], questions, strict=True):
                ids, scores = lists.search(question, own, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = (data.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
