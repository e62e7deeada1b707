"""Document fingerprints that follow edit distance: order MinHash.

A text is a row of tokens; its k-mers are pairs of neighbours, the n-th copy of a
pair counting as a pair of its own. Hashes deal the k-mers into bins. Of each bin
the two k-mers with the smallest hashes are taken in the order in which the text
has them and hashed together, so a fingerprint changes with moved passages as
well as with replaced ones. All of it is built-in array functions on one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Scripts written without spaces count by character, other text by word (long runs are cut).
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
TOKEN = rf"[{UNSPACED}]|[^\s{UNSPACED}]{{1,16}}"
#: A k-mer is packed in 64 bits: its hash above, its place in the text below.
PLACE = (1 << 28) - 1
#: The top bits of a hash name its bin: 64 bins.
BIN_BITS = 6


def _bin(x: Column) -> Column:
    return F.shiftrightunsigned(x, 64 - BIN_BITS)


def with_fingerprint(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Adds ``name``: the fingerprint as an array, a number for each bin that has
    k-mers, its bin in the upper half. Null texts count as empty. Steps are
    columns of their own, since each looks things up in the one before."""
    pack = lambda h, i: h.bitwiseAND(F.lit(~PLACE)).bitwiseOR(i.cast("long"))
    hash_of = lambda x: x.bitwiseAND(F.lit(~PLACE))
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda w: F.xxhash64(w))
    df = df.withColumn("_words", words)
    pairs = F.zip_with("_words", F.concat(F.array(F.lit(0).cast("long")), "_words"), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_sorted", F.sort_array(F.transform(pairs, pack)))
    same = lambda x, i: F.coalesce(hash_of(F.get("_sorted", i)) == hash_of(x), F.lit(False))
    # Equal k-mers stand side by side: the number before this one by halving steps.
    steps = F.array(*[F.lit(1 << b) for b in range(27, -1, -1)])
    copies = lambda x, i: F.when(same(x, i - 1), F.aggregate(
        steps, F.lit(0), lambda t, s: F.when((i - t - s >= 0) & same(x, i - t - s), t + s).otherwise(t))).otherwise(F.lit(0))
    numbered = F.transform("_sorted", lambda x, i: pack(F.xxhash64(hash_of(x), copies(x, i)), x.bitwiseAND(F.lit(PLACE))))
    df = df.withColumn("_numbered", F.sort_array(numbered))
    df = df.withColumn("_least", F.filter("_numbered", lambda x, i: (i < 2) | (_bin(F.get("_numbered", i - 2)) != _bin(x))))

    def together(x: Column, i: Column) -> Column:
        after, before = F.get("_least", i + 1), F.get("_least", i - 1)
        place = lambda y: y.bitwiseAND(F.lit(PLACE))
        both = F.when(place(x) < place(after), F.xxhash64(hash_of(x), hash_of(after))).otherwise(F.xxhash64(hash_of(after), hash_of(x)))
        value = F.when(F.coalesce(_bin(after) == _bin(x), F.lit(False)), both).otherwise(F.xxhash64(hash_of(x)))
        packed = F.shiftleft(_bin(x), 32).bitwiseOR(value.bitwiseAND(F.lit((1 << 32) - 1)))
        return F.when(F.coalesce(_bin(before) != _bin(x), F.lit(True)), packed)

    return (df.withColumn(name, F.filter(F.transform("_least", together), lambda x: x.isNotNull()))
            .drop("_words", "_sorted", "_numbered", "_least"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint in which both agree."""
    bins = lambda x: F.transform(x, lambda v: F.shiftright(v, 32))
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def written(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), " ")


def with_next(spark: SparkSession, df: DataFrame, order: str, columns: list[str], buckets: int | None = None) -> DataFrame:
    """Adds next_<column> for the given columns: those of the row that follows in
    ascending ``order`` (long; null first, ties by the columns' hash); after the
    last row comes the first. Rows go to buckets between quantiles of ``order``,
    and the first row of each also to the end of the one before."""
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(order), F.lit(-(1 << 63)))
    shares = [i / buckets for i in range(1, buckets)] or [0.5]
    least, cuts = df.select(place.alias("p")).agg(F.min("p"), F.percentile_approx("p", shares, 100 * buckets)).first()
    bounds = sorted({least, *(cuts or [])} - {None})
    starts = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << b) for b in range(len(bounds).bit_length(), -1, -1)])
    bucket = F.aggregate(steps, F.lit(0), lambda i, s: F.when(
        F.coalesce(F.get(starts, i + s - 1) <= F.col("_place"), F.lit(False)), i + s).otherwise(i)) - 1
    rows = df.withColumn("_place", place).withColumn("_bucket", bucket)
    before = F.pmod(F.col("_bucket") - 1, F.lit(max(1, len(bounds))))
    first = F.get(starts, F.col("_bucket")) == F.col("_place")
    # Twice the bucket, plus 1 for a copy that only ends the bucket before.
    seats = F.when(first, F.array(2 * F.col("_bucket"), 2 * before + 1)).otherwise(F.array(2 * F.col("_bucket")))
    rows = rows.withColumn("_seat", F.explode(seats)).withColumn("_tie", F.xxhash64(*columns))
    rows = rows.withColumns({"_bucket": F.floor(F.col("_seat") / 2), "_guard": F.col("_seat") % 2})
    # One window over plain columns: Spark then moves every row once for all of them.
    in_order = Window.partitionBy("_bucket").orderBy("_guard", "_place", "_tie")
    rows = rows.select("*", *[F.lead(c).over(in_order).alias(f"next_{c}") for c in columns])
    return rows.where("_guard = 0").drop("_seat", "_tie", "_guard", "_bucket", "_place")
