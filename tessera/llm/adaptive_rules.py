"""Quality rules whose limits follow each language and source.

Every document is measured once: word length, symbols, repeated lines, repeated
words. For each language and source, a sketch of each measure counts documents in
bins whose bounds grow by a fixed factor, so sketches merge by adding counts, the
quantiles read from them are off by 1% of the value at most, and a rerun gives the
same ones. A source with few documents uses the merged sketch of its language, a
language with few that of all documents. A document outside the limits that follow
from the quantiles is not kept.

Limits lie ``REACH`` times a half spread from the median. The half spread is taken
on the other side of the median, where the outliers to catch are not, so up to half
of a source can be junk without widening its limits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tessera.llm.components import _written
from tessera.llm.similar_sets import ODD, _mix, word_hashes

#: Fewer words, or a higher share of repeated words in percent, always fail.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Half spreads between the median and a limit.
REACH = 7
#: Documents that a sketch needs before limits follow from it.
LEAST_DOCUMENTS = 200
#: Bounds of neighbouring bins differ by this factor.
FACTOR = 1.02
#: The measures, and the spread below which differences of each don't count.
MEASURES = {"word_length": 0.2, "symbols_per_word": 0.02, "repeated_lines": 0.08, "repeated_words": 0.05}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
#: A number for every byte of a word; white space (space and 9 to 13) counts 0.
VALUES = np.arange(1, 257, dtype=np.uint64)
VALUES[[0x20, *range(0x09, 0x0E)]] = 0
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The ``COUNTS`` of a whole text: words, code points in words, symbols, lines
    with a word, such lines equal to an earlier one, and words in windows of three
    that the text holds twice or more. A null text counts as empty."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    data = VALUES[raw]
    words, first, end = word_hashes(data)
    if not len(words):
        return (0, 0, int(SYMBOLS[raw].sum()), 0, 0, 0)
    chars = int(((data != 0) & (raw & 0xC0 != 0x80)).sum())
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    repeated = 0
    if len(words) > 2:
        windows = _mix(_mix(words[:-2] * ODD + words[1:-1]) * ODD + words[2:])
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        again = np.zeros(len(words), bool)
        for i in range(3):
            again[order[1:][same] + i] = True
            again[order[:-1][same] + i] = True
        repeated = int(again.sum())
    return len(words), chars, int(SYMBOLS[raw].sum()), len(lines), len(lines) - len(set(lines)), repeated


def with_counts(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """``documents`` with the ``COUNTS`` of ``text`` as long columns, which take the
    place of columns of the same names. Texts are left out unless ``keep_text``."""
    rest = [c for c in documents.columns if c not in COUNTS]
    rows = documents.select(*[F.col(f"`{c}`") for c in rest])
    kept = [f for f in to_arrow_schema(rows.schema) if keep_text or f.name != "text"]
    schema = pa.schema([*kept, *((c, pa.int64()) for c in COUNTS)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([text_counts(t.as_py()) for t in batch["text"]], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *(pa.array(c) for c in found.T)], schema.names)

    return rows.mapInArrow(count, from_arrow_schema(schema))


def _measures() -> dict[str, Column]:
    """The ``MEASURES`` of a document from its counts; each has at least a word."""
    return {"word_length": F.col("word_chars") / F.col("n_words"), "symbols_per_word": F.col("n_symbols") / F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), "repeated_words": F.col("n_repeat_words") / F.col("n_words")}


def base_failed() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def sketches(counted: DataFrame) -> DataFrame:
    """(lang, source, measure, bin, n): the sketches of the documents that pass the
    fixed rules. Those of two deliveries merge by adding n. Bin b holds values up
    to ``FACTOR`` to the power b; the null bin holds zeros."""
    bins = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.when(value > 0, F.ceil(F.log(value) / F.log(F.lit(FACTOR)))).cast("int").alias("bin"))
                               for name, value in _measures().items()]))
    return (counted.filter(~base_failed()).select("lang", "source", bins.alias("b")).groupBy("lang", "source", "b.measure", "b.bin")
            .agg(F.count(F.lit(1)).alias("n")))


def _limits(sketch: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and ``limits``, a map from each measure to its lowest and highest
    value, where the merged sketches hold enough documents."""
    merged = sketch.groupBy(*by, "measure", "bin").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*by, "measure")
    merged = merged.withColumn("total", F.sum("n").over(group)).withColumn("up_to", F.sum("n").over(group.orderBy(F.asc_nulls_first("bin"))))
    value = F.when(F.col("bin").isNull(), 0.0).otherwise(F.pow(F.lit(FACTOR), F.col("bin") - 0.5))
    quantile = lambda q: F.min(F.when(F.col("up_to") >= q * F.col("total"), value))
    quartiles = (merged.filter(F.col("total") >= LEAST_DOCUMENTS).groupBy(*by, "measure")
                 .agg(quantile(0.25).alias("low"), quantile(0.5).alias("mid"), quantile(0.75).alias("high")))
    least = F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])[F.col("measure")]
    limits = F.struct((F.col("mid") - REACH * F.greatest(F.col("high") - F.col("mid"), least)).alias("low"),
                      (F.col("mid") + REACH * F.greatest(F.col("mid") - F.col("low"), least)).alias("high"))
    return quartiles.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("measure", limits.alias("limits")))).alias("limits"))


def limits(sketch: DataFrame) -> DataFrame:
    """(lang, source, limits) for every language and source in the sketches: its own
    limits, else those of its language, else those of all documents, else null."""
    groups = sketch.select("lang", "source").distinct().alias("g")
    own, language, every = _limits(sketch, ["lang", "source"]).alias("o"), _limits(sketch, ["lang"]).alias("l"), _limits(sketch, [])
    same = lambda side, *names: [F.col(f"g.{c}").eqNullSafe(F.col(f"{side}.{c}")) for c in names]
    return (groups.join(own, same("o", "lang", "source"), "left").join(language, same("l", "lang"), "left")
            .join(F.broadcast(every.toDF("every")), F.lit(True), "left")  # one row at most
            .select("g.lang", "g.source", F.coalesce("o.limits", "l.limits", "every").alias("limits")))


def judge_documents(spark: SparkSession, documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """``documents`` (text, lang, source and more) with their ``COUNTS``,
    ``base_failed`` and ``kept``; texts are left out unless ``keep_text``.

    Null texts and texts without words fail the fixed rules. A null language or
    source is a group of its own. With fewer than ``LEAST_DOCUMENTS`` documents in
    the whole table, only the fixed rules decide. Repeated rows count each time."""
    counted = _written(spark, with_counts(documents, keep_text), "counted")
    found = _written(spark, limits(_written(spark, sketches(counted), "sketches")), "limits").toDF("_lang", "_source", "_limits")
    joined = counted.join(found, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    inside = F.lit(True)
    for name, value in _measures().items():
        limit = F.col("_limits")[name]
        inside = inside & F.coalesce(value.between(limit["low"], limit["high"]), F.lit(True))
    columns = [F.col(f"`{c}`") for c in counted.columns if c not in ("base_failed", "kept")]
    return joined.select(*columns, base_failed().alias("base_failed"), F.when(base_failed(), False).otherwise(inside).alias("kept"))
