"""Headline feed as a stream: landing each story once, and a running daily
sentiment per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.columns import strip, utc_date
from tessera.functions.lexicon import lexicon_scorer
from tessera.functions.tickers import anonymize
from tessera.operators.news import score_texts
from tessera.sources.schemas import NEWS
from tessera.sources.store import write_table
from tessera.sources.tables import read_if_written
from tessera.streaming.common import file_stream, run_to_completion

#: Tasks that share the stories of one publication date.
DATE_TASKS = 4
TOTALS_SCHEMA = "ticker string, date date, stories long, score_sum double, last_batch long, month date"


def start_news_landing(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land each story once, partitioned by its UTC publication date.

    A story counts however late it arrives, so the ids seen are kept without an
    age limit: state grows by one id a story, so give long
    feeds the RocksDB state store, which holds it on disk. Syndicated copies have new ids and stay. The Parquet file sink commits each batch exactly once
    through its metadata log, so a restart writes no duplicate.
    """
    stream = file_stream(spark, source, NEWS, glob, max_files_per_trigger)
    unique = stream.dropDuplicates(["headline_id"]).withColumn("date", utc_date("published_at"))
    # Gather a publication date into a few tasks: a micro-batch then adds few
    # files per date folder, and no task holds the whole of a busy day.
    unique = unique.repartition("date", F.pmod("headline_id", F.lit(DATE_TASKS)))
    return (unique.writeStream.format("parquet").partitionBy("date").option("path", out)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start())


def land_news(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_completion(start_news_landing(spark, source, out, checkpoint, glob, max_files_per_trigger))
    return spark.read.parquet(out)


def start_news_sentiment(spark: SparkSession, source: str, out: str, checkpoint: str, scorer=lexicon_scorer,
                         glob: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running daily sentiment per ticker from arriving headlines.

    Stories are deduplicated by id, however late they arrive; each new story is anonymised, trimmed and scored by ``scorer`` inside the
    micro-batch, and its (ticker, UTC date) count and score sum are added to
    the totals table at ``out``.

    The totals are partitioned by month and a micro-batch rewrites only the
    months it touches (staged, then a dynamic partition overwrite), so the
    cost of a batch follows the span of dates it covers, not the table's. Each total row
    records the last batch that added to it; ``foreachBatch`` may replay a
    batch after a failure, and a replay leaves rows already carrying its id
    unchanged, so every story counts once.
    """
    stream = file_stream(spark, source, NEWS, glob, max_files_per_trigger)
    stories = (stream.dropDuplicates(["headline_id"])
               .where(F.col("headline").isNotNull() & (strip("headline") != ""))
               .select("headline_id", "ticker", utc_date("published_at").alias("date"),
                       strip(anonymize("headline", "ticker")).alias("text")))

    def fold(batch, batch_id):
        texts = batch.select("text").distinct()
        scored = batch.join(score_texts(texts, scorer), "text", "left").withColumn(
            "score", F.coalesce("score", F.lit(0.0)))
        delta = (scored.groupBy("ticker", "date")
                 .agg(F.count("*").alias("_d_stories"), F.sum("score").alias("_d_sum"))
                 .withColumn("month", F.trunc("date", "month"))
                 .persist())
        try:
            if delta.isEmpty():
                return
            current = _read_totals(spark, out)
            touched = current.join(delta.select("month").distinct(), "month", "left_semi")
            both = touched.join(delta, ["ticker", "date", "month"], "full_outer")
            seen = F.coalesce(F.col("last_batch") == batch_id, F.lit(False))
            add = F.col("_d_stories").isNotNull() & ~seen
            merged = both.select(
                "ticker", "date", "month",
                F.when(add, F.coalesce("stories", F.lit(0)) + F.col("_d_stories"))
                .otherwise(F.col("stories")).alias("stories"),
                F.when(add, F.coalesce("score_sum", F.lit(0.0)) + F.col("_d_sum"))
                .otherwise(F.col("score_sum")).alias("score_sum"),
                F.when(F.col("_d_stories").isNotNull(), F.lit(batch_id).cast("long"))
                .otherwise(F.col("last_batch")).alias("last_batch"))
            stage = f"{out.rstrip('/')}-stage/batch={batch_id}"
            write_table(merged, stage, "month")
            write_table(spark.read.schema(TOTALS_SCHEMA).parquet(stage), out, "month", dynamic=True,
                        rebalance=False)
        finally:
            delta.unpersist()

    return (stories.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _read_totals(spark: SparkSession, out: str) -> DataFrame:
    found = read_if_written(spark, out, TOTALS_SCHEMA)
    return spark.createDataFrame([], TOTALS_SCHEMA) if found is None else found


def read_news_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """Current daily sentiment table (empty before the first batch)."""
    return (_read_totals(spark, out)
            .select("ticker", "date", "stories", "score_sum",
                    (F.col("score_sum") / F.col("stories")).alias("sentiment_score")))


def news_sentiment(spark: SparkSession, source: str, out: str, checkpoint: str, scorer=lexicon_scorer,
                   glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_completion(start_news_sentiment(spark, source, out, checkpoint, scorer, glob, max_files_per_trigger))
    return read_news_sentiment(spark, out)
