"""Ledger monitoring as a stream: the dashboard figures kept current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.schemas import LEDGER
from tessera.streaming.common import file_stream, run_to_completion

SUMMARY_SCHEMA = "evaluations long, avg_sentiment double, vetoes long"


def start_ledger_monitor(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                         max_files_per_trigger: int | None = None,
                         dedup_watermark: str | None = None) -> StreamingQuery:
    """Maintain (evaluations, avg_sentiment, vetoes) over distinct decisions.

    Replayed batches repeat a ``decision_id``; ``dropDuplicates`` keeps one
    key per decision in the state store, so replays count once however late
    they come. With ``dedup_watermark`` (e.g. ``"7 days"`` on
    ``decided_at``) the keys expire after that delay instead, bounding the
    state when replays are known to arrive within it. After each
    micro-batch the complete result replaces the table at ``out``.
    """
    stream = file_stream(spark, source, LEDGER, glob, max_files_per_trigger)
    if dedup_watermark:
        unique = stream.withWatermark("decided_at", dedup_watermark).dropDuplicatesWithinWatermark(["decision_id"])
    else:
        unique = stream.dropDuplicates(["decision_id"])
    summary = unique.agg(F.count("*").alias("evaluations"), F.avg("sentiment").alias("avg_sentiment"),
                         F.count_if(F.col("signal") == "VETO").alias("vetoes"))

    def publish(batch, batch_id):
        batch.coalesce(1).write.mode("overwrite").parquet(out)

    return (summary.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_summary(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(out)


def monitor_ledger(spark: SparkSession, source: str, out: str, checkpoint: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    run_to_completion(start_ledger_monitor(spark, source, out, checkpoint, glob, max_files_per_trigger))
    return read_summary(spark, out)
