"""Topic sources: a Kafka topic, or a spool folder with the same ``value`` column.

Jobs only read ``value`` (and, for ordering, partition, offset and broker
time), so a folder of Parquet files holding those columns stands in for a
topic wherever no broker is reachable; the transforms are identical.
"""

from pyspark.sql import DataFrame, SparkSession

from hostwatch.schemas import MESSAGE_SCHEMA


def kafka_options(servers: str, topic: str, **extra) -> dict:
    """Options subscribing to ``topic``; a new query starts at the latest offsets."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    opts.update(extra)
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, stream: bool = True, **extra) -> DataFrame:
    """Messages of a Kafka topic as ``msg_partition``, ``msg_offset``, ``broker_ts``, ``value``.

    Requires the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").options(**kafka_options(servers, topic, **extra)).load()
    return raw.selectExpr("offset AS msg_offset", "partition AS msg_partition", "timestamp AS broker_ts", "value")


def read_spool(spark: SparkSession, path: str, stream: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages spooled as Parquet under ``path`` (a folder, or one file in batch mode)."""
    if not stream:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
