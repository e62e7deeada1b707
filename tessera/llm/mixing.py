"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document's expected number of
copies is its source's target over the source's size: some whole copies and a
fractional one. The fractional copies are rounded in pairs: of two documents,
one takes as much of the pair's words from the other as it can, and a coin
weighted so that nobody's expectation changes says which. That leaves at most
one of the two fractional and the pair's words unchanged. Small groups are
folded this way side by side, and what each group leaves over meets in the next,
smaller level of a reduction tree, so a source's words end within one document
of its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import run_path

WORD = r"[^\x20\x09-\x0D]+"
#: Fractional documents that one group of the reduction tree folds, on average.
FAN_IN = 64
#: A source's target is at most so many times its size.
MOST_COPIES = 2.0
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix as a share of all words.
SHARE = 1.5


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Each source's size and its target in words, one row per source.

    ``share`` times all words are dealt out by weight; no source gets more than
    ``most`` times its size, and what it can't take goes to the others by
    weight. Sorted by the level at which a source is full, a source is full
    exactly when its level is within what is left for it and those after it.
    The windows see one row per source."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    ranked = sources.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", most * F.col("source_size"))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    ranked = ranked.withColumn(
        "level", (share * total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    ranked = ranked.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    first_open = F.when(~F.col("full"), F.col("most") / F.col("weight"))
    level = F.min_by("level", first_open).over(Window.partitionBy())
    return ranked.select("source", "source_size", "documents", F.when(
        F.col("full"), F.col("most")).otherwise(F.least(level * F.col("weight"), F.col("most"))).alias("target"))


def _fold(units: Column, seed: int) -> Column:
    """Rounds a sorted array of (key, size, words): gives ``done``, the decided
    ones with words 0 or size, and ``open``, the one left over, if any."""
    kind = "struct<key:bigint,size:bigint,words:double>"

    def unit(of: Column, words: Column) -> Column:
        return F.struct(of["key"].alias("key"), of["size"].alias("size"), words.alias("words"))

    def step(state: Column, b: Column) -> Column:
        a = state["open"]
        both = a["words"] + b["words"]
        a_most, b_most = F.least(a["size"].cast("double"), both), F.least(b["size"].cast("double"), both)
        a_least = both - b_most
        # Uniform in [0, 1), by the pair and the seed.
        coin = F.pmod(F.xxhash64(a["key"], b["key"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        to_a = coin * (a_most - a_least) < a["words"] - a_least
        a_words = F.when(to_a, a_most).otherwise(a_least)
        new_a, new_b = unit(a, a_words), unit(b, both - a_words)
        whole = lambda x: (x["words"] <= 0) | (x["words"] >= x["size"])
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), b.alias("open"))).otherwise(F.struct(
            F.concat(state["done"], F.filter(F.array(new_a, new_b), whole)).alias("done"),
            F.element_at(F.concat(F.filter(F.array(new_a, new_b), lambda x: ~whole(x)), F.array(F.lit(None).cast(kind))), 1).alias("open")))

    start = F.struct(F.array().cast(f"array<{kind}>").alias("done"), F.lit(None).cast(kind).alias("open"))
    return F.aggregate(units, start, step)


def round_copies(spark: SparkSession, units: DataFrame, largest: int, seed: int) -> DataFrame:
    """Rounds the fractional copies in ``units`` (source, key, size, words with
    0 < words < size). Returns (source, key, extra), extra 0 or 1. ``largest``
    is the number of units of the largest source; it sets the tree's height."""
    groups = max(1, math.ceil(largest / FAN_IN))
    level, decided = 0, None
    while True:
        last = groups == 1
        spread = F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(groups))
        folded = (units.groupBy("source", spread.alias("_group"))
                  .agg(F.sort_array(F.collect_list(F.struct("key", "size", "words"))).alias("units"))
                  .select("source", _fold(F.col("units"), seed + level).alias("state")))
        path = run_path(spark, "rounded")
        folded.write.parquet(path)  # the next level reads what this one decided, once
        folded = spark.read.parquet(path)
        done = folded.select("source", F.explode("state.done").alias("unit"))
        left = folded.filter("state.open is not null").select("source", "state.open.*")
        done = done.select("source", "unit.key", (F.col("unit.words") > 0).cast("long").alias("extra"))
        decided = done if decided is None else decided.unionByName(done)
        if last:
            chance = F.pmod(F.xxhash64("key", F.lit(seed - 1)), F.lit(1 << 52)) / float(1 << 52)
            return decided.unionByName(left.select(
                "source", "key", (chance * F.col("size") < F.col("words")).cast("long").alias("extra")))
        units, level, groups = left, level + 1, max(1, math.ceil(groups / FAN_IN))


def mix(spark: SparkSession, documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        most: float = MOST_COPIES, seed: int = 20) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` has doc_id, text and source; other columns are ignored.
    Returns doc_id, source, key, size (words of the text; 0 for null),
    source_size, target, copies and taken (words taken), one row per input row.
    A null source is a source of its own, after all others. Rows that are equal
    in doc_id, source and text share their copies as evenly as whole numbers
    allow. Documents without words take part in nothing and get 0 copies."""
    path = run_path(spark, "sizes")
    documents.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("key"),
                     F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    targets_path = run_path(spark, "targets")
    source_targets(sizes, weights, share, most).write.parquet(targets_path)
    targets = spark.read.parquet(targets_path)
    largest = targets.agg(F.max("documents")).first()[0] or 0

    rows = sizes.groupBy("doc_id", "source", "key", "size").agg(F.count(F.lit(1)).alias("rows"))
    wanted = (rows.join(targets, rows.source.eqNullSafe(targets.source)).drop(targets.source)
              .withColumn("each", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
              .withColumn("whole", F.floor("each"))
              .withColumn("part", (F.col("each") - F.col("whole")) * F.col("rows"))
              .withColumn("more", F.floor("part")))
    units = wanted.filter("size > 0 and part > more").select(
        "source", "key", "size", ((F.col("part") - F.col("more")) * F.col("size")).alias("words")).filter("words > 0 and words < size")
    rounded = round_copies(spark, units, largest, seed).select(F.col("source").alias("_source"), F.col("key").alias("_key"), "extra")
    # Of equal rows, the first ``more`` and, if the rounding says so, one further take an extra copy.
    settled = wanted.join(rounded, (wanted.key == F.col("_key")) & wanted.source.eqNullSafe(F.col("_source")), "left")
    row = F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))).alias("row")
    copies = F.when(F.col("size") == 0, 0).otherwise(
        F.col("whole") + (F.col("row") <= F.col("more") + F.coalesce("extra", F.lit(0))).cast("long"))
    return (settled.select("*", row).withColumn("copies", copies.cast("long"))
            .select("doc_id", "source", "key", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(spark: SparkSession, documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as ``mix`` takes it, with all
    its columns. Settings are those of ``mix``."""
    copies = (mix(spark, documents, **settings).groupBy(F.col("key").alias("_key"))
              .agg(F.sort_array(F.collect_list("copies")).alias("_copies")))
    joined = documents.withColumn("_key", F.xxhash64("doc_id", "source", "text")).join(copies, "_key")
    row = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return (joined.withColumn("_times", F.element_at("_copies", row).cast("int"))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_times"))))
            .select(*[F.col(f"`{c}`") for c in documents.columns]))
