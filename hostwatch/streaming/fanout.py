"""Deliver each micro-batch of one streaming computation to several sinks.

Separate queries per sink recompute the whole pipeline (and re-read the
source) once per sink. ``fan_out`` computes it once: the batch is
persisted, handed to every sink function in order, then released. Delivery
is at-least-once, so sink functions key their output by batch id (the
keyed table and the spool folders here overwrite ``batch_id=N``), which
makes a replayed batch rewrite the same output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

Sink = Callable[[DataFrame, int], None]


def fan_out_batch(sinks: Sequence[Sink], storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Sink:
    """A ``foreachBatch`` function running every sink on one persisted batch."""

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(storage)
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return deliver


def fan_out(df: DataFrame, sinks: Sequence[Sink], checkpoint: str, output_mode: str = "update",
            trigger: dict | None = None, query_name: str | None = None):
    """Start one query whose micro-batches go to every sink in ``sinks``."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(fan_out_batch(sinks)).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
