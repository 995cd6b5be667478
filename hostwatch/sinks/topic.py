"""Publish rows as JSON messages to a Kafka topic or to a spool folder.

A message is one JSON object of the row's fields (NULL fields omitted)
with no message key. The spool folder holds the same ``value`` column a
topic source yields, so a downstream job reads it like a topic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.sinks import fs


def as_messages(df: DataFrame, columns=None) -> DataFrame:
    """Rows as ``value`` holding one JSON object of ``columns`` (default all), NULLs omitted."""
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"))


def _spooled(df: DataFrame) -> DataFrame:
    """``value`` with the other columns that a topic source yields."""
    return df.select(F.lit(None).cast("bigint").alias("msg_offset"), F.lit(None).cast("int").alias("msg_partition"),
                     F.current_timestamp().alias("broker_ts"), F.col("value").cast("binary").alias("value"))


def publish_batch(df: DataFrame, target: str, topic: str | None = None, servers: str | None = None) -> None:
    """Append the ``value`` column of ``df``: to Kafka when ``servers`` is given, else to spool folder ``target``."""
    if servers:
        df.select(F.col("value").cast("binary")).write.format("kafka").options(
            **{"kafka.bootstrap.servers": servers, "topic": topic}).save()
        return
    _spooled(df).write.mode("append").parquet(target)


def write_once(df: DataFrame, target: str, batch_id: int) -> None:
    """Write a micro-batch to its own folder ``batch_id=N`` below ``target``.

    A batch that is replayed once complete writes nothing, since new files
    would look like new rows to the next job; it is only consumed, so that
    its state commits.
    """
    folder = f"{target}/batch_id={batch_id}"
    if fs.exists(df.sparkSession, f"{folder}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
    else:
        df.write.mode("overwrite").parquet(folder)


def stream_publish(df: DataFrame, checkpoint: str, target: str | None = None, topic: str | None = None,
                   servers: str | None = None, output_mode: str = "append", trigger: dict | None = None):
    """Start a streaming publish of ``value`` to Kafka, or to spool folder ``target``.

    The spool is written per micro-batch, so update mode (which file sinks
    reject) works too.
    """
    if servers:
        writer = (df.select(F.col("value").cast("binary")).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("topic", topic))
    else:
        writer = df.writeStream.foreachBatch(lambda batch, batch_id: write_once(_spooled(batch), target, batch_id))
    writer = writer.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
