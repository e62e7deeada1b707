"""Bar feed ingestion as a stream into the upserted bar store."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.schemas import BARS
from tessera.sources.store import merge_bars
from tessera.streaming.common import file_stream, run_to_completion


def start_bars_ingest(spark: SparkSession, source: str, store: str, checkpoint: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch of delivered bars into ``store`` by (ticker,
    date), keeping the newest ``received_at``.

    The merge is idempotent, so a micro-batch replayed after a failure (the
    at-least-once part of ``foreachBatch``) leaves the store unchanged; the
    checkpoint records which files were consumed, so a restart neither
    skips nor re-counts input. A merge rewrites every month that its batch touches,
    so all waiting files are merged at once unless ``max_files_per_trigger`` is given.
    """
    stream = file_stream(spark, source, BARS, glob, max_files_per_trigger)

    def upsert(batch, batch_id):
        merge_bars(spark, batch, store)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_bars(spark: SparkSession, source: str, store: str, checkpoint: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> None:
    """Consume everything currently in ``source`` and stop."""
    run_to_completion(start_bars_ingest(spark, source, store, checkpoint, glob, max_files_per_trigger))
