"""Checkpointed streaming queries, including change log ingestion into an entity's tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from plantroom.operators.changes import DELETED
from plantroom.operators.quality import REJECT
from plantroom.plans.current import SilverTables
from plantroom.runtime.session import MICRO_BATCH_SETTINGS, apply_default_settings
from plantroom.sources.logs import ChangeLog

TRIGGER_INTERVAL = "10 seconds"
QUALITY_METRICS_NAME = "quality_gate"


def start_stream(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    continuous: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch, resuming from ``checkpoint`` if it exists.

    With ``continuous``, the query triggers every `TRIGGER_INTERVAL` until stopped; otherwise it
    terminates after processing the input available at its start. After a failure, the last
    micro-batch is replayed with the same batch id, so ``batch_handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_default_settings(batch_df.sparkSession, MICRO_BATCH_SETTINGS)
        batch_handler(batch_df, batch_id)

    trigger = (
        {"processingTime": TRIGGER_INTERVAL} if continuous else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).trigger(**trigger)
    return writer.foreachBatch(process_batch).start(checkpointLocation=checkpoint)


def start_ingest(
    source: ChangeLog,
    tables: SilverTables,
    continuous: bool = False,
    write_receipts: bool = False,
) -> StreamingQuery:
    """Stream an entity's change log into its tables, with one checkpoint per entity.

    Each progress report includes the micro-batch's ``messages``, ``rejects`` and ``deletes`` counts
    as observed metrics under `QUALITY_METRICS_NAME`, which a query listener can send to monitoring.
    With ``write_receipts``, the processing outcome of every message is also stored.
    """
    checkpoint = tables.lake.checkpoint(tables.name)
    log_df = source.stream(tables.lake.spark, tables.entity, checkpoint)
    validated_df = tables.screen(log_df).observe(
        QUALITY_METRICS_NAME,
        expr("count(*) AS messages"),
        expr(f"count({REJECT}) AS rejects"),
        expr(f"count_if({DELETED} AND {REJECT} IS NULL) AS deletes"),
    )
    batch_handler = tables.apply_with_receipts if write_receipts else tables.apply
    return start_stream(validated_df, batch_handler, checkpoint, continuous)


def ingest_available(source: ChangeLog, tables: SilverTables) -> None:
    """Ingest all available messages since the checkpoint, blocking until complete."""
    start_ingest(source, tables).awaitTermination()
