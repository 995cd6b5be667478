"""Batch reports built on the decoded topics and the alert jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from hostwatch.operators import reports as R
from hostwatch.session import run_folder
from hostwatch.sinks.topic import as_messages, publish_batch
from hostwatch.functions.json import json_field_text
from hostwatch.sources.tables import read_table


def _typed(spark, tables_dir, keep=()):
    return D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=keep)


def _access(spark, tables_dir):
    return D.access_flatten(read_table(spark, tables_dir, "access_msgs"), keep=())


def late_arrival_report(spark: SparkSession, tables_dir: str, allowed_seconds: float = 180.0) -> DataFrame:
    """Per host, metric messages reaching the broker later than the alert watermark allows."""
    return R.late_arrival_report(_typed(spark, tables_dir, keep=("broker_ts",)), allowed_seconds)


def host_daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and day: disk-write alert windows and the highest mean write."""
    return R.host_daily_alert_counts(A.disk_write_alerts(_typed(spark, tables_dir)))


def burst_client_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address: its 404 bursts, 404s within them, paths, first and last minute."""
    return R.burst_client_summary(A.status_bursts(_access(spark, tables_dir)))


def top_not_found_paths_daily(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each day, the ``k`` request paths with the most 404 responses."""
    return R.top_not_found_paths_daily(_access(spark, tables_dir), k)


def approx_hourly_write_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of disk write per host and hour."""
    return R.hourly_quantiles(_typed(spark, tables_dir))


def approx_distinct_clients_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and distinct client addresses per request path and hour."""
    return R.distinct_clients_per_path(_access(spark, tables_dir))


def disk_alert_messages(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Disk-write alerts as the JSON messages the alert topic carries, published and read back.

    Each message holds the eight alert fields as text (times
    ``yyyy-MM-dd HH:mm:ss``, averages in Spark's shortest round-trip form),
    NULL fields omitted, with no message key.
    """
    topic = out or f"{run_folder(spark, 'alert-topic')}/topic/{config.ALERT_TOPIC}"
    alerts = A.disk_write_alerts(_typed(spark, tables_dir))
    publish_batch(as_messages(A.stringify(alerts.select(*schemas.ALERT_FIELDS))), topic)
    value = spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(topic).select(F.col("value").cast("string").alias("value"))
    return value.select(json_field_text(F.col("value"), "key").alias("key"), "value")


def host_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and hour: sample count, CPU busy mean and peak, disk means, memory peak."""
    return R.host_hourly_summary(_typed(spark, tables_dir))


def client_status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client address and hour: requests by status class, to spot scanners and failing clients."""
    return R.client_status_mix(_access(spark, tables_dir))
