"""Connected components of links between long ids: trees of each block of links
first, then star contraction of what the blocks leave over."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_path

#: Links that one task joins at once.
BLOCK = 1_000_000


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b): every id of a block of links with the smallest id that it reaches by them."""
    root: dict[int, int] = {}
    left = BLOCK

    def top(i: int) -> int:
        while (above := root.setdefault(i, i)) != i:
            root[i] = root[above]
            i = above
        return i

    def found() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(root, pa.int64()), pa.array([top(i) for i in root], pa.int64())], ["a", "b"])

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((top(a), top(b)))
            root[high] = low
        left -= batch.num_rows
        if left <= 0:
            yield found()
            root.clear()
            left = BLOCK
    yield found()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that it
    reaches. A block of links becomes stars in one task. Where there are more
    blocks, every round points neighbours at the smallest id near them, first
    larger neighbours, then all smaller ones, until nothing changes; a written
    table ends each round's lineage."""
    edges = _written(spark, links.filter("a != b").select("a", "b"), "links")
    blocks = math.ceil(edges.count() / BLOCK)
    edges = _written(spark, edges.coalesce(max(1, blocks)).mapInArrow(_stars, "a long, b long"), "stars")
    if blocks < 2:
        return edges.toDF("id", "component")
    edges = edges.filter("a != b").distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = _written(spark, large.filter("a != b"), "large")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select("b", "least").toDF("a", "b").unionByName(least.toDF("a", "b")).filter("a != b").distinct()
        edges = _written(spark, small, "small")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select("b").distinct()
            return edges.toDF("id", "component").unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("component")))
        state = now
