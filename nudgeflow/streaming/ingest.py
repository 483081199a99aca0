"""Continuous ingestion of telemetry deliveries and of the interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import ingest
from ..sources.tables import INTERACTIONS, TELEMETRY
from .common import file_stream, run_batches


def stream_telemetry_ingest(spark: SparkSession, source: str, accepted: str, quarantine: str, checkpoint: str, files_per_batch: int | None = None):
    """Ingest telemetry files as they arrive into the accepted and quarantine tables.

    Each micro-batch keeps the earliest delivery of each reading, turns NaN
    into NULL, and appends only reading ids not stored yet (checked against the
    sample-date partitions it touches), so a re-delivery days later, a replayed
    micro-batch or a restart adds nothing.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_telemetry_batch(spark, batch, accepted, quarantine)

    return run_batches(file_stream(spark, source, TELEMETRY, files_per_batch), handle, checkpoint)


def stream_interactions_ingest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None):
    """Append newly seen normalised interactions as the log's files arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_interactions(spark, batch, table)

    return run_batches(file_stream(spark, source, INTERACTIONS, files_per_batch), handle, checkpoint)
