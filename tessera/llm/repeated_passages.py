"""Removal of byte strings that occur more than once in a collection.

Every string of ``LENGTH`` bytes has an anchor: the position in it whose next
bytes have the smallest hash. Equal strings have equal anchors, so only strings
with one anchor meet in a task. There, the suffixes of their surroundings are ranked
by their first ``LENGTH`` bytes, and equal ranks tell which strings have a copy.
Equal surroundings are sorted once, however many texts hold them. An anchor with
more surroundings than a task should sort has its strings told apart by their hashes
instead, which are counted all over the cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import _written

LENGTH = 400
#: Bytes whose hash makes an anchor, and surroundings that are sorted together.
GRAM, PLACES_PER_PART = 32, 1_000
#: Neighbouring strings that are compared at once where an anchor has many surroundings:
#: first so many, then fewer where they differ, then each alone.
NEIGHBOURS = (25, 5, 1)
PLACE = np.uint64((1 << 28) - 1)


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    return np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,)).copy()


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    eight, n = _eights(data), len(data) - GRAM + 1
    h = np.zeros(n, np.uint64)
    for i in range(0, GRAM, 8):
        h = (h ^ eight[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
    return h


def places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, strings, anchor): runs of strings with one anchor, by the start
    of the first, their number, and the hash at the anchor."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    h = _gram_hashes(data)
    least, width, span = (h & ~PLACE) | np.arange(len(h), dtype=np.uint64), 1, LENGTH - GRAM + 1  # ties go to the first
    while width < span:
        step = min(width, span - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    at = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    return first, np.diff(np.append(first, len(at))), h[at[first]].view(np.int64)


def _ranks(keys: np.ndarray, bits: int) -> np.ndarray:
    """The rank of each of some numbers of so many ``bits``; equal ones share it."""
    place = len(keys).bit_length()
    if bits + place <= 64:  # number and place sorted as one are several times faster
        both = np.sort(keys << np.uint64(place) | np.arange(len(keys), dtype=np.uint64))
        order, keys = (both & np.uint64((1 << place) - 1)).view(np.int64), both >> np.uint64(place)
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(False, keys[1:] != keys[:-1]))
    return ranks


def _prefix_ranks(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the suffixes at ``starts`` in suffix order by their first
    ``LENGTH`` bytes; equal prefixes have equal places. Ranks of short prefixes,
    two or more side by side, make those of a longer one."""
    length, bits, rank = 1, 8, text.astype(np.uint64)
    while length < LENGTH:
        together = min(max(2, (64 - len(text).bit_length()) // bits), -(-LENGTH // length))
        longer = min(together * length, LENGTH)
        n = len(rank) - longer + length
        keys = np.zeros(n, np.uint64)
        for i in range(together):
            at = min(i * length, longer - length)
            keys = keys << np.uint64(bits) | rank[at:at + n]
        rank = _ranks(keys[starts] if longer == LENGTH else keys, together * bits)
        length, bits = longer, max(1, int(rank.max()).bit_length())
    return rank


def previous_factors(surroundings: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of some surroundings, in the order of the collection: the starts
    whose longest previous factor reaches ``LENGTH`` bytes, and the starts that
    only have a later copy. The lengths of the factors are not computed: one
    reaches ``LENGTH`` bytes exactly if an earlier suffix has an equal prefix of
    that length, so ranks of such prefixes are enough, and cheaper than a whole
    suffix order. Equal prefixes stand by position; the first has no earlier copy."""
    sizes = np.array([len(s) for s in surroundings])
    text = np.frombuffer(b"".join(surroundings) + bytes(LENGTH + 8), np.uint8)
    ends = np.cumsum(sizes)
    starts = np.concatenate([np.arange(e - n, e - LENGTH + 1) for e, n in zip(ends, sizes, strict=True)])
    rank = _prefix_ranks(text, starts)
    order = np.argsort(rank, kind="stable")
    reaches = rank[order[1:]] == rank[order[:-1]]
    later, source = np.zeros(len(text), bool), np.zeros(len(text), bool)
    later[starts[order[1:][reaches]]] = True
    source[starts[order[:-1][reaches]]] = True
    source &= ~later
    return [(np.flatnonzero(later[e - n:e]), np.flatnonzero(source[e - n:e])) for e, n in zip(ends, sizes, strict=True)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cut = np.flatnonzero(np.diff(starts) > 1)
    return starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)]


def _digests(surroundings: DataFrame, width: int, wider: int | None) -> DataFrame:
    """128-bit hashes of ``width`` neighbouring strings of some surroundings: of the bytes
    that all of them share (``common``) and of all their bytes (``whole``). Strings count by
    their distance from the anchor, which equal ones share. ``asked`` maps the groups of
    ``wider`` strings to look into to their weights; without ``wider``, all are."""
    columns = ["anchor", "same", "doc_id", "row_key", "first"]
    numbers = ["part", "weight", "low", "high"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, common, whole = [], [], [], []
            for i, (anchor, raw) in enumerate(zip(batch["anchor"].to_numpy().view(np.uint64), batch["bytes"].to_pylist(), strict=True)):
                at = int(np.argmax(_gram_hashes(np.frombuffer(raw, np.uint8)) == anchor))
                asked = dict(batch["asked"][i].as_py()) if wider else {}
                for n in range(max(0, at - len(raw) + LENGTH) // width, at // width + 1):
                    weight = asked.get(n * width // wider) if wider else 1
                    if weight:
                        last, before = at - n * width, at - (n + 1) * width + 1
                        low, high = max(0, before), min(last, len(raw) - LENGTH)
                        rows.append(i)
                        found.append((n, weight, low, high))
                        common.append(hashlib.blake2b(raw[last:before + LENGTH], digest_size=16, person=n.to_bytes(2, "little")).digest())
                        whole.append(hashlib.blake2b(raw[low:high + LENGTH], digest_size=16, person=(at - low).to_bytes(2, "little")).digest())
            values = np.array(found, np.int64).reshape(-1, len(numbers))
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(rows, pa.int64())) for c in columns), *(pa.array(v) for v in values.T),
                                              pa.array(common, pa.binary()), pa.array(whole, pa.binary())], [*columns, *numbers, "common", "whole"])

    return surroundings.mapInArrow(digest, ", ".join(f"{c} long" for c in [*columns, *numbers]) + ", common binary, whole binary")


def _factors_by_digest(spark: SparkSession, surroundings: DataFrame) -> DataFrame:
    """What ``previous_factors`` finds, as (anchor, same, low, high, later), with no
    task that holds all surroundings of an anchor. Neighbours that are equal as a whole to
    earlier ones are settled by one hash. Of each kind of neighbours, only the earliest
    are looked into further, and only if others have their common bytes."""
    surroundings = _written(spark, surroundings, "surroundings")
    place, span = F.struct("doc_id", "row_key", "first"), ["anchor", "same", "low", "high", "later"]
    asked, wider, found = surroundings, None, []
    for width in NEIGHBOURS:
        groups = _written(spark, _digests(asked, width, wider), "neighbours")
        shared = groups.groupBy("common").agg(F.sum("weight").alias("holders")).filter("holders > 1")
        groups = groups.join(shared, "common", "left_semi")
        kinds = groups.groupBy("whole").agg(F.sum("weight").alias("holders"), F.min(place).alias("earliest"))
        groups = _written(spark, groups.join(kinds, "whole").withColumn("later", ~place.eqNullSafe(F.col("earliest"))), "kinds-of-neighbours")
        found.append(groups.filter("later" if width > 1 else "holders > 1").select(*span))
        further = groups.filter("not later").groupBy("anchor", "same").agg(F.map_from_entries(F.collect_set(F.struct("part", "holders"))).alias("asked"))
        asked, wider = surroundings.join(further, ["anchor", "same"]), width
    return found[0].unionByName(found[1]).unionByName(found[2])


def repeated_spans(spark: SparkSession, documents: DataFrame, keep_first: bool) -> DataFrame:
    """(row_key, spans) of the ``documents`` (doc_id, row_key, text) that hold
    strings to remove: arrays of the first and last start of each run. These are
    the strings with an earlier copy and, unless ``keep_first``, the first copies."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["row_key"].to_pylist(), batch["text"], strict=True):
                data = _data(text.as_py())
                first, strings, anchor = places(data)
                raw = data.tobytes()
                same = [int.from_bytes(hashlib.blake2b(raw[f:f + n + LENGTH - 1], digest_size=8).digest(), "little", signed=True)
                        for f, n in zip(first.tolist(), strings.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.repeat(doc_id, len(first)), pa.array(np.full(len(first), key, np.int64)), pa.array(first), pa.array(strings),
                                                  pa.array(anchor), pa.array(same, pa.int64())], ["doc_id", "row_key", "first", "strings", "anchor", "same"])

    found = _written(spark, documents.select("doc_id", "row_key", "text").mapInArrow(
        find, "doc_id long, row_key long, first long, strings long, anchor long, same long"), "places")
    kinds = found.groupBy("anchor", "same").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "row_key", "first", "strings")).alias("at"))
    kinds = _written(spark, kinds, "kinds")
    mixed = kinds.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > PLACES_PER_PART).alias("many"))
    asked = _written(spark, kinds.join(mixed, "anchor").select("anchor", "same", "at.*", "many"), "asked")
    few, many = asked.filter(~F.col("many")), asked.filter("many")
    parts = max(1, math.ceil(few.count() / PLACES_PER_PART))

    kind = {"part": pa.int64(), "doc_id": pa.int64(), "row_key": pa.int64(), "first": pa.int64(), "anchor": pa.int64(), "same": pa.int64(), "bytes": pa.binary()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, asked in zip(batch["row_key"].to_pylist(), batch["text"], batch["asked"], strict=True):
                raw = _data(text.as_py()).tobytes()
                yield pa.RecordBatch.from_pylist([{**a, "part": a["anchor"] % parts, "row_key": key, "bytes": raw[a["first"]:a["first"] + a["strings"] + LENGTH - 1]}
                                                  for a in asked.as_py()], pa.schema(kind))

    def surroundings(asked: DataFrame) -> DataFrame:
        wanted = asked.groupBy("row_key").agg(F.collect_list(F.struct("doc_id", "anchor", "same", "first", "strings")).alias("asked"))
        return documents.select("row_key", "text").join(wanted, "row_key").mapInArrow(cut, ", ".join(f"{c} {'binary' if c == 'bytes' else 'long'}" for c in kind))

    def compare(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [(c, "ascending") for c in ("doc_id", "row_key", "first")], null_placement="at_start"))
        out = {"anchor": [], "same": [], "low": [], "high": [], "later": []}
        rows = dict(zip(zip(table["anchor"].to_pylist(), table["same"].to_pylist(), strict=True), table["bytes"].to_pylist(), strict=True))
        for (anchor, same), found in zip(rows, previous_factors(list(rows.values())), strict=True):
            for starts, later in zip(found, (True, False), strict=True):
                for low, high in zip(*_runs(starts), strict=True) if len(starts) else ():
                    for c, v in zip(out, (anchor, same, int(low), int(high), later), strict=True):
                        out[c].append(v)
        return pa.table({c: pa.array(v, pa.bool_() if c == "later" else pa.int64()) for c, v in out.items()})

    partly = surroundings(few).groupBy("part").applyInArrow(compare, "anchor long, same long, low long, high long, later boolean")
    if not many.isEmpty():
        partly = partly.unionByName(_factors_by_digest(spark, surroundings(many)))
    none = F.lit(None).cast("long")
    kept = (F.col("at.row_key"), F.col("at.first")) if keep_first else (none, none)
    wholly = kinds.filter("n > 1").select("anchor", "same", F.lit(0).cast("long").alias("low"), (F.col("at.strings") - 1).alias("high"),
                                          kept[0].alias("kept_key"), kept[1].alias("kept_first"))
    partly = partly.filter(F.col("later") | F.lit(not keep_first)).select("anchor", "same", "low", "high", none.alias("kept_key"), none.alias("kept_first"))
    again = _written(spark, wholly.unionByName(partly), "again")
    stays = F.col("row_key").eqNullSafe(F.col("kept_key")) & F.col("first").eqNullSafe(F.col("kept_first"))
    return (found.join(again, ["anchor", "same"]).filter(~stays).groupBy("row_key")
            .agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("spans")))


def without_repeated(spark: SparkSession, documents: DataFrame, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``documents``
    (doc_id, text): what stays of its UTF-8 bytes when each byte goes that lies
    in a string of ``LENGTH`` bytes which also starts earlier, in this text or one
    with a smaller doc_id (null first). Without ``keep_first``, first copies go too.
    Null texts count as empty. Rows that repeat both id and text are copies of each
    other, but no row of them is first: what one keeps, all keep."""
    rows = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = _written(spark, repeated_spans(spark, rows, keep_first), "spans").toDF("_key", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"], strict=True):
                data = _data(text.as_py())
                edge = np.zeros(len(data) + 1, np.int64)
                for span in spans.as_py() or []:
                    edge[span["low"]] += 1
                    edge[span["high"] + LENGTH] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append({"doc_id": doc_id.as_py(), "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": runs, "kept": data[~gone].tobytes()})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return (rows.join(spans, F.col("row_key") == F.col("_key"), "left").select("doc_id", "text", "spans")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
