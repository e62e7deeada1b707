"""Near-duplicate documents by an exact Jaccard join of their word shingles.

The join skips work by relations between sets. Equal sets are joined as one. Sets
that look alike are compared with a few leaders first; a set that links to a
leader shares the leader's answer, so pairs inside a class are never compared.
An index then finds every link between classes: each set lists its rarest
shingles with their positions, a shingle's list is cut into blocks of equal set
size ordered by position, and a probing set skips blocks of other sizes and the
rest of a block from the position on at which too few shingles are left.
Before whole sets are compared, their parity bits are: two to four bits a shingle
that show how many shingles two sets differ in at least.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import _written, components

WORDS = 5
#: Two sets link when PERCENT of their union is shared.
PERCENT = 75
#: Counters for the frequency order of shingles: a fixed 4 MB, whatever the input.
COUNTERS = 1 << 20
#: Combined minima that propose a leader, and the minima in each.
LEADER_KEYS, MINIMA = 6, 3
#: Members of a group that a set is held against after its leader's no, and those it asks: the nearest by their bits.
HEADS, ASKED = 64, 2
#: Sets per part of the index, and candidate pairs held at once.
SETS_PER_PART, PAIRS_AT_ONCE = 8_000, 2_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * ODD
    return h ^ (h >> np.uint64(32))


#: Powers of ODD and of its inverse modulo 2^64, for texts of up to so many bytes.
TABLE = 1 << 16
INVERSE = np.uint64(pow(int(ODD), -1, 1 << 64))
POWERS, INVERSES = (np.cumprod(np.full(TABLE, x, np.uint64)) for x in (ODD, INVERSE))
#: What a byte counts in a word's hash: A-Z as lower case, white space nothing.
VALUES = np.arange(1, 257, dtype=np.uint64)
VALUES[65:91] += np.uint64(32)
VALUES[[0x20, *range(0x09, 0x0E)]] = 0


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of a text, given as a number for each
    of its bytes, 0 for white space."""
    inside = np.concatenate([[False], data != 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, end = edges[::2], edges[1::2]
    if not len(first):
        return np.empty(0, np.uint64), first, end
    powers, inverses = (t if len(data) <= TABLE else np.cumprod(np.full(len(data), t[0])) for t in (POWERS, INVERSES))
    # Every byte weighs a power by its place in the text; the inverse at the word's start makes that its place in the word.
    return _mix(np.add.reduceat(data * powers[:len(data)], first) * inverses[first] + (end - first).astype(np.uint64)), first, end


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text. A-Z count
    as lower case; a text of fewer words is one shingle, one without words none."""
    hashed, _, _ = word_hashes(VALUES[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)])
    if not len(hashed):
        return hashed
    n = max(1, len(hashed) - words + 1)
    total = np.full(n, min(len(hashed), words), np.uint64)
    for i in range(min(len(hashed), words)):
        total = _mix(total * ODD + hashed[i:i + n])
    return np.unique(total)


def parity_bits(s: np.ndarray) -> np.ndarray:
    """For each value of the lowest bits of a shingle's hash, whether an odd number of shingles has it."""
    width = 1 << max(6, (2 * len(s)).bit_length())
    return np.packbits(np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1 == 1)


def least_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many shingles two sets differ in at least, by their bits: one shingle
    changes one bit. The longer bits are folded to the length of the shorter."""
    n = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, n), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def _over_texts(df: DataFrame, made: Callable[[int, np.ndarray], dict | None], schema: str, arrow: pa.Schema) -> DataFrame:
    """One row or none per (id, text), made from the text's shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = [made(i.as_py(), shingles(t.as_py())) for i, t in zip(part["doc_id"], part["text"], strict=True)]
                yield pa.RecordBatch.from_pylist([r for r in rows if r], arrow)
    return df.select("doc_id", "text").mapInArrow(run, schema)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How often the shingles of each of ``COUNTERS`` hash classes occur."""
    chunk = 1 << 16

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for t in batch["text"]:
                np.add.at(found, (shingles(t.as_py()) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array(range(COUNTERS // chunk), pa.int32()), "counts": pa.array(
            [c.astype("<u4").tobytes() for c in found.reshape(-1, chunk)], pa.binary())})

    def add(key, table):
        total = sum(np.frombuffer(c.as_py(), "<u4").astype(np.int64) for c in table["counts"])
        return pa.table({"chunk": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.astype("<i8").tobytes()], pa.binary())})

    kind = "chunk int, counts binary"
    rows = documents.select("text").mapInArrow(count, kind).groupBy("chunk").applyInArrow(add, kind).collect()
    return np.concatenate([np.frombuffer(r.counts, "<i8") for r in sorted(rows)]) if rows else np.zeros(COUNTERS, np.int64)


def describe_sets(documents: DataFrame, counts: np.ndarray) -> DataFrame:
    """Per document: size and key of its set (equal sets, equal keys), keys that
    alike sets are likely to share, parity bits, and the rarest shingles, enough of
    them that linked sets have one in common."""
    arrow = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("set_key", pa.int64()), ("alike", pa.list_(pa.int64())), ("bits", pa.binary()), ("rare", pa.binary())])

    # The shingles are hashes already, so the one nearest to a random number is as good as any other minimum.
    spread = _mix(np.arange(1, LEADER_KEYS * MINIMA + 1, dtype=np.uint64))

    def made(doc_id: int, s: np.ndarray) -> dict:
        if not len(s):
            return {"doc_id": doc_id, "size": 0}
        lows = np.array([(s ^ x).min() for x in spread]).reshape(-1, MINIMA)
        alike = _mix((lows * POWERS[:MINIMA]).sum(axis=1, dtype=np.uint64) + np.arange(LEADER_KEYS, dtype=np.uint64))
        n = len(s) - math.ceil(len(s) * PERCENT / 100) + 1
        order = np.argsort(counts[(s & np.uint64(COUNTERS - 1)).astype(np.int64)], kind="stable")[:n]
        return {"doc_id": doc_id, "size": len(s), "set_key": int(_mix(s).sum(dtype=np.uint64).astype(np.int64)),
                "alike": alike.view(np.int64).tolist(), "bits": parity_bits(s).tobytes(), "rare": s[order].tobytes()}

    return _over_texts(documents, made, "doc_id long, size long, set_key long, alike array<long>, bits binary, rare binary", arrow)


def likely(spark: SparkSession, pairs: DataFrame, bits: DataFrame, name: str) -> DataFrame:
    """``pairs`` (a, b) of set keys without those whose bits rule out a link, and
    ``apart``, the share of both sets that differs at least. ``bits`` has set_key,
    size and bits of every set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.frombuffer(x.as_py(), np.uint8) for x in batch[c]] for c in ("a_bits", "b_bits")]
            least = pa.array([least_difference(a, b) for a, b in zip(*columns, strict=True)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["sizes"], least], ["a", "b", "sizes", "least"])

    both = pairs.join(bits.toDF("a", "a_size", "a_bits"), "a").join(bits.toDF("b", "b_size", "b_bits"), "b")
    both = both.select("a", "b", (F.col("a_size") + F.col("b_size")).alias("sizes"), "a_bits", "b_bits")
    near = both.mapInArrow(run, "a long, b long, sizes long, least long").filter(F.col("least") * (100 + PERCENT) <= F.col("sizes") * (100 - PERCENT))
    return _written(spark, near.select("a", "b", (F.col("least") / F.col("sizes")).alias("apart")), name)


def verified(spark: SparkSession, documents: DataFrame, holders: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) of set keys that link, by their whole sets.
    ``holders`` names a document for each key; only asked ones are read again."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(holders, "set_key")
    asked = _written(spark, asked.select("set_key", F.col("holder").alias("doc_id")), "asked")
    arrow = pa.schema([("doc_id", pa.int64()), ("items", pa.list_(pa.int64()))])
    made = lambda i, s: {"doc_id": i, "items": s.view(np.int64)}
    texts = documents.select("doc_id", "text").join(asked.select("doc_id"), "doc_id", "left_semi")
    sets = _over_texts(texts, made, "doc_id long, items array<long>", arrow).join(asked, "doc_id")
    sets = _written(spark, sets.select("set_key", "items"), "sets")
    both = (pairs.join(sets.toDF("b", "b_items"), "b").join(sets.toDF("a", "a_items"), "a")
            .withColumn("shared", F.size(F.array_intersect("a_items", "b_items"))))
    union = F.size("a_items") + F.size("b_items") - F.col("shared")
    return both.filter(100 * F.col("shared") >= PERCENT * union).select("a", "b").distinct()


def crossing_pairs(token: np.ndarray, key: np.ndarray, group: np.ndarray, size: np.ndarray, position: np.ndarray) -> Iterator[np.ndarray]:
    """Pairs of keys from different groups that may link, from index entries."""
    order = np.lexsort((position, size, token))
    token, key, group, size, position = (x[order] for x in (token, key, group, size, position))
    fresh = np.append(True, token[1:] != token[:-1])[:len(token)]
    lists = np.cumsum(fresh) - 1
    starts = np.flatnonzero(fresh)
    # Pairs within a list's main group are never asked for: its members don't probe.
    by_group = np.lexsort((group, lists))
    main = group[by_group][(starts + np.append(starts[1:], len(token))) // 2] if len(token) else group
    probing = np.flatnonzero(group != main[lists]) if len(token) else np.empty(0, int)
    new_block = fresh | np.append(True, size[1:] != size[:-1])[:len(token)]
    block = np.cumsum(new_block) - 1
    block_start = np.flatnonzero(new_block)
    block_size = size[block_start]
    place = lists[block_start] << 32 | block_size
    entry = block << 32 | position
    low = np.searchsorted(place, lists[probing] << 32 | -(-size[probing] * PERCENT // 100), "left")
    high = np.searchsorted(place, lists[probing] << 32 | size[probing] * 100 // PERCENT, "right")

    def spread(who: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every (who, number from start up to end), so many at once."""
        n = np.maximum(end - start, 0)
        if not n.sum():
            return
        cut = np.searchsorted(np.cumsum(n), np.arange(PAIRS_AT_ONCE, n.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), "left") + 1
        for a, b in zip(np.append(0, cut[:-1]), cut, strict=True):
            m = n[a:b]
            yield np.repeat(who[a:b], m), np.repeat(start[a:b] - np.cumsum(m) + m, m) + np.arange(m.sum())

    for who, blocks in spread(probing, low, high):
        needed = -(-PERCENT * (size[who] + block_size[blocks]) // (100 + PERCENT))
        fits = size[who] - position[who] >= needed
        who, blocks, needed = who[fits], blocks[fits], needed[fits]
        end = np.searchsorted(entry, blocks << 32 | np.maximum(block_size[blocks] - needed, 0), "right")
        for x, y in spread(who, block_start[blocks], end):
            differ = group[x] != group[y]
            pair = np.sort(np.stack([key[x][differ], key[y][differ]], axis=1), axis=1)
            yield np.unique(pair, axis=0)


def index_pairs(sets: DataFrame, parts: int) -> DataFrame:
    """(a, b): candidates between different groups. ``sets`` has set_key, group,
    size and rare. Each task packs its entries by part of the shingles' hash range."""
    names = ["token", "key", "group", "size", "position"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rare = [np.frombuffer(r.as_py(), np.uint64) for r in batch["rare"]]
            n = np.array([len(r) for r in rare])
            token = np.concatenate(rare) if rare else np.empty(0, np.uint64)
            columns = [token.view(np.int64), *(np.repeat(batch[c].to_numpy(zero_copy_only=False), n) for c in ("set_key", "group", "size")),
                       np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            part = ((token >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            rows = [{"part": p, **{c: v[order[ends[p]:ends[p + 1]]].astype("<i8").tobytes() for c, v in zip(names, columns, strict=True)}}
                    for p in range(parts) if ends[p] < ends[p + 1]]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in names)]))

    def search(table):
        columns = [np.frombuffer(b"".join(c.as_py() for c in table[name]), "<i8") for name in names]
        found = list(crossing_pairs(*columns))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    packed = sets.mapInArrow(pack, "part int, " + ", ".join(f"{c} binary" for c in names))
    return packed.groupBy("part").applyInArrow(search, "a long, b long").distinct()


def _groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    return components(spark, links).toDF("set_key", "group")


def near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id,
    text): the smallest doc_id that links lead to, its own included. Texts that
    are null or without words link with nothing; rows that share an id share its
    texts' links; a row without id gets the component of equal texts, if any."""
    counts = shingle_counts(documents)
    rows = _written(spark, describe_sets(documents, counts), "described")
    sets = rows.filter("size > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("holder"))
    sets = _written(spark, sets, "holders")
    held = rows.join(sets, (rows.set_key == sets.set_key) & (rows.doc_id == sets.holder), "left_semi").dropDuplicates(["set_key"])
    bits = _written(spark, held.select("set_key", "size", "bits"), "bits")

    # A leader is the set that shares the most keys with the most others: edited copies
    # resemble their original more than one another, so one near it links to most.
    keys = held.select("set_key", F.explode("alike").alias("alike"))
    crowds = keys.groupBy("alike").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = keys.join(crowds, "alike").groupBy("set_key").agg(F.sum("n").alias("n"), F.collect_list("alike").alias("alike"))
    met = _written(spark, met.select("set_key", "n", F.explode("alike").alias("alike")), "met")
    leaders = met.groupBy("alike").agg(F.max_by("set_key", F.struct("n", "set_key")).alias("leader"))
    asked = met.join(leaders, "alike").filter("leader != set_key").select(F.col("leader").alias("a"), F.col("set_key").alias("b")).distinct()
    led = _written(spark, verified(spark, documents, sets, likely(spark, asked, bits, "asked")), "led")
    # Two edited copies can be further apart than either is from their original, so a
    # set left out asks more members of the foremost group that it meets: the nearest
    # of the most central ones of HEADS parts.
    placed = met.join(_groups(spark, led), "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    placed = _written(spark, placed, "placed")
    heads = placed.groupBy(F.col("group").alias("first"), F.pmod("set_key", F.lit(HEADS))).agg(F.max_by("set_key", F.struct("n", "set_key")).alias("a"))
    tops = placed.groupBy("group").agg(F.max("n").alias("top"))
    foremost = placed.join(tops, "group").groupBy("alike").agg(F.max_by("group", F.struct("top", "group")).alias("first"))
    again = placed.join(foremost, "alike").filter("first != group").select("first", F.col("set_key").alias("b")).distinct().join(heads, "first").select("a", "b")
    near = likely(spark, again.join(asked, ["a", "b"], "left_anti"), bits, "again").groupBy("b").agg(F.sort_array(F.collect_list(F.struct("apart", "a"))).alias("heads"))
    near = near.select("b", F.explode(F.slice("heads", 1, ASKED)["a"]).alias("a"))
    led = led.unionByName(_written(spark, verified(spark, documents, sets, near), "led_again"))
    groups = _groups(spark, led)

    grouped = held.select("set_key", "size", "rare").join(groups, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    pairs = likely(spark, index_pairs(grouped, max(1, math.ceil(sets.count() / SETS_PER_PART))), bits, "pairs")
    links = led.unionByName(verified(spark, documents, sets, pairs))

    # Ids that several texts carry tie those texts' sets together.
    shared = rows.filter("size > 0 and doc_id is not null").groupBy("doc_id").agg(F.min("set_key").alias("a"), F.max("set_key").alias("b")).filter("a != b")
    classes = components(spark, links.unionByName(shared.select("a", "b"))).toDF("set_key", "class")
    of_set = sets.join(classes, "set_key", "left").withColumn("class", F.coalesce("class", "set_key"))
    least = of_set.groupBy("class").agg(F.min("holder").alias("component_id"))
    answers = of_set.join(least, "class").select(F.col("set_key").alias("_key"), "component_id")
    return (rows.join(answers, rows.set_key == F.col("_key"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_duplicates(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every class of near duplicates, the one with
    the smallest doc_id, in all its columns. Texts without words stay, as do rows
    without an id; of rows that share an id one stays."""
    found = _written(spark, near_duplicates(spark, documents), "classes")
    gone = _written(spark, found.filter("doc_id != component_id").select("doc_id").distinct(), "gone")
    repeated = _written(spark, found.groupBy("doc_id").count().filter("doc_id is not null and count > 1").select("doc_id"), "repeated")
    kept = documents.join(gone, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(documents.columns)
