"""The prefix trie of conversations, and what sharing prefixes would save.

Conversations that open with the same turns share a path from the root. To sum over
subtrees without walking the tree, an Euler tour is laid around it: every node has
an arc that enters it and one that leaves it, and each arc names the next. Ranking
that list gives every arc its position; running sums over the positions then hold,
between a node's two arcs, all that its subtree adds up to.

Children stand in the order of ``_place``, and arcs are stored in the same order, so
most arcs lie near the next one. Ranking first joins runs of neighbouring arcs within
chunks, then lets random arcs absorb the next until one task can rank the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import _written

WORD = r"[^\x20\x09-\x0D]+"
#: Turns and tour positions that running sums take as one block.
TURN_BLOCK, TOUR_BLOCK = 1024, 65_536
#: Parts into which the children of one node are dealt, so that no task links all of them.
PARTS = 1024
#: Arcs that are joined together at once, and arcs that one task may rank.
CHUNK, LAST = 100_000, 1_000_000
#: A parent is crowded with more than this share of all nodes as children.
CROWDED = 1 / 1000
LOW = (1 << 32) - 1


def running_sums(df: DataFrame, group: Column, block: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``df`` with running sums over each group, the row itself included. ``block``
    rises with ``order`` and cuts a group into parts that different tasks can take."""
    df = df.withColumns({"_group": group, "_block": block, **{f"_{name}": value for name, value in sums.items()}})
    totals = df.groupBy("_group", "_block").agg(*[F.sum(f"_{name}").alias(name) for name in sums])
    before = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_group", "_block", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_start_{name}") for name in sums])
    here = Window.partitionBy("_group", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumns({f"_{name}": F.sum(f"_{name}").over(here) for name in sums}).join(starts, ["_group", "_block"])
    out = out.withColumns({name: F.col(f"_{name}") + F.col(f"_start_{name}") for name in sums})
    return out.drop("_group", "_block", *[f"_{name}" for name in sums], *[f"_start_{name}" for name in sums])


def _keyed_turns(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent_key, words) for every turn. A key stands for the
    whole prefix: the sum of 128-bit hashes of its turns, each with its depth."""
    content = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.xxhash64(F.lit(1), *content).alias("x"),
        F.xxhash64(F.lit(2), *content).alias("y"), F.regexp_count(content[1], F.lit(WORD)).cast("long").alias("words"))
    rows = _written(spark, rows, "turns")
    block = F.coalesce(F.floor(F.col("turn") / TURN_BLOCK), F.lit(-(1 << 62)))
    rows = running_sums(rows, F.col("conv_id"), block, [F.asc_nulls_first("turn"), F.col("x"), F.col("y")], {"depth": F.lit(1)})
    rows = _written(spark, rows.drop("turn"), "numbered")
    lanes = {}
    for i in (1, 2):
        mixed = F.xxhash64("depth", "x", "y", F.lit(i))
        lanes |= {f"high{i}": F.shiftrightunsigned(mixed, 32), f"low{i}": mixed.bitwiseAND(F.lit(LOW))}
    rows = rows.select("conv_id", "depth", "words", *[lane.alias(f"own_{name}") for name, lane in lanes.items()])
    rows = running_sums(rows, F.col("conv_id"), F.floor(F.col("depth") / TURN_BLOCK), [F.col("depth")], {n: F.col(f"own_{n}") for n in lanes})
    half = lambda high, low: F.shiftleft(high.bitwiseAND(F.lit(LOW)), 32).bitwiseOR(low.bitwiseAND(F.lit(LOW)))
    key = lambda lane: F.struct(half(lane("high1"), lane("low1")).alias("a"), half(lane("high2"), lane("low2")).alias("b"))
    return rows.select("conv_id", "depth", key(F.col).alias("key"), key(lambda n: F.col(n) - F.col(f"own_{n}")).alias("parent_key"), "words")


def _place() -> list[Column]:
    """The order of conversations along the tour: dealt into ``PARTS``, then by id."""
    return [F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)).alias("part"), F.col("conv_id")]


def _nodes(spark: SparkSession, keyed: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node once, numbered by ``node``, with its parent's number and conv_id."""
    nodes = keyed.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_key").alias("parent_key"),
                                     F.count(F.lit(1)).alias("n_convs"), F.min("words").alias("words"))
    zero = F.lit(0).cast("long")
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        F.struct(zero.alias("a"), zero.alias("b")).alias("key"), "conv_id", zero.alias("depth"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent_key"),
        "n_convs", zero.alias("words"))
    children = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.unionByName(root).join(children, "key", "left").withColumn("n_children", F.coalesce("n_children", zero))
    nodes = _written(spark, nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(parents.filter(F.col("n_children") > CROWDED * nodes.count()).drop("n_children"))  # fewer than 1 / CROWDED rows
    found = nodes.join(crowded, "parent_key").unionByName(
        nodes.join(crowded, "parent_key", "left_anti").join(parents.drop("n_children"), "parent_key", "left"))
    return _written(spark, found.drop("parent_key"), "nodes")


def tour(nodes: DataFrame) -> DataFrame:
    """(arc, next, part, conv_id) for all arcs of the tour, next -1 after the last. Arc
    2 * node enters a node and 2 * node + 1 leaves it."""
    enter, leave = lambda c: 2 * F.col(c), lambda c: 2 * F.col(c) + 1
    children = nodes.filter("parent is not null").select("node", "parent", *_place())
    siblings = children.withColumn("after", F.lead("node").over(Window.partitionBy("parent", "part").orderBy("conv_id"))).filter("after is not null")
    ends = children.groupBy("parent", "part").agg(F.min_by("node", "conv_id").alias("first"), F.max_by("node", "conv_id").alias("last"), F.max("conv_id").alias("conv_id"))
    parts = Window.partitionBy("parent").orderBy("part")
    ends = ends.withColumns({"after": F.lead("first").over(parts), "before": F.lag("part").over(parts)})
    link = lambda df, arc, to: df.select(arc.alias("arc"), to.alias("next"), "part", "conv_id")
    return reduce(DataFrame.unionByName, [
        link(siblings, leave("node"), enter("after")),
        link(ends, leave("last"), F.coalesce(enter("after"), leave("parent"))),
        link(ends.filter("before is null"), enter("parent"), enter("first")),
        link(nodes.filter("n_children = 0").select("node", *_place()), enter("node"), leave("node")),
        link(nodes.filter("parent is null").select("node", *_place()), leave("node"), F.lit(-1).cast("long"))])


def join_runs(arc: np.ndarray, after: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For arcs of which some follow each other: the index of the first arc of each
    one's run, its distance from there, and the indices of the runs' last arcs."""
    order = np.argsort(arc)
    at = np.minimum(np.searchsorted(arc, after, sorter=order), len(arc) - 1)
    follows = order[at]
    inside = arc[follows] == after
    first, distance = np.arange(len(arc)), np.zeros(len(arc), np.int64)
    first[follows[inside]] = np.flatnonzero(inside)
    distance[follows[inside]] = length[inside]
    while (first[first] != first).any():
        distance += distance[first]
        first = first[first]
    return first, distance, np.flatnonzero(~inside)


def _join_chunks(rows: DataFrame, chunk: int) -> DataFrame:
    """(arc, first, distance, next, length) for (arc, next, length) rows, joined within
    chunks of neighbouring rows. Only a run's first arc has a next and a length: those of its run."""
    schema = pa.schema([(c, pa.int64()) for c in ("arc", "first", "distance", "next", "length")])

    def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        arc, after, length = (np.concatenate([b[c].to_numpy(zero_copy_only=False) for b in batches]) for c in ("arc", "next", "length"))
        first, distance, last = join_runs(arc, after, length)
        to, total = np.full(len(arc), -1), np.zeros(len(arc), np.int64)
        to[first[last]], total[first[last]] = after[last], distance[last] + length[last]
        starts = first == np.arange(len(arc))
        return pa.RecordBatch.from_arrays([pa.array(arc), pa.array(arc[first]), pa.array(distance), pa.array(to, mask=~starts), pa.array(total, mask=~starts)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= chunk:
                yield joined(held)
                held = []
        if sum(b.num_rows for b in held):
            yield joined(held)

    return rows.mapInArrow(run, "arc long, first long, distance long, next long, length long")


def rank_list(spark: SparkSession, links: DataFrame, order: list[str], chunk: int = CHUNK, last: int = LAST) -> DataFrame:
    """(arc, position) for a list given as (arc, next) rows, the last arc with next -1;
    positions start at 0. ``order`` names columns by which neighbours in the list
    tend to be near each other; any order gives the same ranks."""
    near = links.repartitionByRange(*order).sortWithinPartitions(*order).select("arc", "next", F.lit(1).cast("long").alias("length"))
    joined = _written(spark, _join_chunks(near, chunk), "runs")
    state, absorbed, turn = joined.filter("next is not null").select("arc", "next", "length"), [], 0
    while state.count() > last:
        turn += 1
        heads = F.pmod(F.xxhash64("arc", F.lit(turn)), F.lit(2)) == 1
        taking, given = state.filter(heads), state.filter(~heads)
        taking = taking.join(given.toDF("gone", "gone_next", "gone_length"), F.col("next") == F.col("gone"), "left")
        taking = _written(spark, taking, "taking")
        absorbed.append(taking.filter("gone is not null").select(F.col("gone").alias("arc"), F.col("arc").alias("first"), F.col("length").alias("distance")))
        rest = given.join(absorbed[-1], "arc", "left_anti")
        grown = taking.select("arc", F.coalesce("gone_next", "next").alias("next"), (F.col("length") + F.coalesce("gone_length", F.lit(0))).alias("length"))
        state = _written(spark, grown.unionByName(rest), "state")
    ranks = _join_chunks(state.repartition(1), last + 1).select("arc", F.col("distance").alias("position"))
    placed = lambda rows: rows.join(ranks.toDF("first", "start"), "first").select("arc", (F.col("start") + F.col("distance")).alias("position"))
    for step in reversed(absorbed):
        ranks = _written(spark, ranks.unionByName(placed(step)), "ranks")
    return placed(joined)


def subtree_sums(spark: SparkSession, nodes: DataFrame, sums: dict[str, Column], chunk: int = CHUNK, last: int = LAST) -> DataFrame:
    """(node, one column for each of ``sums``): what the values of a node and all
    nodes below it add up to."""
    ranks = rank_list(spark, tour(nodes), ["part", "conv_id", "arc"], chunk, last)
    entering = F.col("arc") % 2 == 0
    own = nodes.select("node", *[value.alias(f"own_{name}") for name, value in sums.items()])
    arcs = ranks.withColumn("node", F.shiftright("arc", 1)).join(own, "node")
    arcs = _written(spark, arcs.select("node", "position", entering.alias("entering"), *[f"own_{name}" for name in sums]), "arcs")
    seen = running_sums(arcs, F.lit(0), F.floor(F.col("position") / TOUR_BLOCK), [F.col("position")],
                        {name: F.when(F.col("entering"), F.col(f"own_{name}")).otherwise(0) for name in sums})
    return seen.groupBy("node").agg(*[F.sum(F.when(F.col("entering"), F.col(f"own_{name}") - F.col(name)).otherwise(F.col(name))).alias(name) for name in sums])


def _id_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of a node's conversation ids, ascending, joined by
    commas. Pieces of a list are joined where a sort by range leaves them; then a node's
    pieces are hashed one after the other, so a list of any length is never held whole."""
    names = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("least", pa.int64()), ("ids", pa.binary())])
    digests = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("a", "b", "conv_id")), strict=True)
            lists = [(key, [str(r[2]) for r in of_key]) for key, of_key in groupby(rows, lambda r: r[:2])]
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b, "least": int(ids[0]), "ids": ",".join(ids).encode()} for (a, b), ids in lists], names)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == current:
                    digest.update(b"," + ids)
                    continue
                if digest:
                    out.append({"a": current[0], "b": current[1], "ends_sha256": digest.hexdigest()})
                current, digest = (a, b), hashlib.sha256(ids)
            yield pa.RecordBatch.from_pylist(out, digests)
        if digest:
            yield pa.RecordBatch.from_pylist([{"a": current[0], "b": current[1], "ends_sha256": digest.hexdigest()}], digests)

    rows = ends.select("key.a", "key.b", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    pieces = rows.mapInArrow(joined, "a long, b long, least long, ids binary").repartition("a", "b").sortWithinPartitions("a", "b", "least")
    return pieces.mapInArrow(hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("key"), "ends_sha256")


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, chunk: int = CHUNK, last: int = LAST) -> DataFrame:
    """A row for every distinct opening of the conversations in ``turns`` (conv_id, turn,
    role, text), the empty one included: conv_id and depth (the node is the first ``depth``
    turns of conversation ``conv_id``, the smallest that opens so), parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (words that a cache of prefixes would not process
    again, below and at the node) and ends_sha256 (a digest of the ids that end there).

    Turns are ordered by ``turn``, null first, ties by content; every row is a turn, repeated
    ones too. Null roles and texts count as empty; rows without conv_id are left out.
    ``conversations`` (conv_id) adds conversations without turns. No conversations, no rows."""
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = _written(spark, ids.filter("conv_id is not null").distinct(), "ids")
    keyed = _written(spark, _keyed_turns(spark, turns), "keyed")
    nodes = _nodes(spark, keyed, ids)
    sums = subtree_sums(spark, nodes, {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}, chunk, last)
    zero = F.lit(0).cast("long")
    ends = ids.join(keyed.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")), "conv_id", "left")
    ends = _id_digests(ends.select(F.coalesce("key", F.struct(zero.alias("a"), zero.alias("b"))).alias("key"), "conv_id"))
    return (nodes.join(sums, "node").join(ends, "key", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
