"""Batch jobs over the metrics topic table: decode, window, alert.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver. Alert jobs also deliver what
they find.
"""

from pyspark.sql import DataFrame, SparkSession

from hostwatch import config
from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from hostwatch.operators.quarantine import metric_payload_rejects as rejects
from hostwatch.plans.common import materialize
from hostwatch.plans.tables import deliver_alerts
from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table


def metric_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_msgs")


def metrics_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metrics message as host, time and 18 leaf columns, text as sent."""
    return D.metrics_flatten(metric_messages(spark, tables_dir))


def metrics_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metrics message as typed rows with event time and CPU busy total."""
    typed = D.metrics_typed(metric_messages(spark, tables_dir))
    return typed.select("msg_partition", "msg_offset", "hostname", "time", "event_time",
                        "cpu_usage_usr", "cpu_usage_sys", "cpu_usage_wai", "cpu_usage_hiq", "cpu_usage_siq",
                        "dsk_total_writ", "dsk_total_read", "mem_usage_used", "cpu_usage_total")


def metrics_window_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean CPU busy, disk write, disk read and memory used per host, 2-minute windows every minute."""
    return A.metrics_window_avg(D.metrics_typed(metric_messages(spark, tables_dir), keep=()))


def disk_write_alerts(spark: SparkSession, tables_dir: str, threshold=config.DISK_WRITE_THRESHOLD, out: str | None = None,
                      servers: str | None = None) -> DataFrame:
    """Host windows whose mean disk write exceeds the threshold, upserted into the alert table and published."""
    alerts = A.disk_write_alerts(D.metrics_typed(metric_messages(spark, tables_dir), keep=()), threshold)
    return deliver_alerts(spark, alerts, "disk-write-alerts", out, publish=True, servers=servers)


def cpu_alerts(spark: SparkSession, tables_dir: str, threshold=config.CPU_THRESHOLD, out: str | None = None) -> DataFrame:
    """Host windows whose mean CPU busy share exceeds the threshold, upserted into an alert table."""
    alerts = A.cpu_alerts(D.metrics_typed(metric_messages(spark, tables_dir), keep=()), threshold)
    return deliver_alerts(spark, alerts, "cpu-alerts", out)


def metric_payload_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantined metric messages with the first failing check, written then read back."""
    folder = quarantine or f"{run_folder(spark, 'metric-rejects')}/quarantine"
    return materialize(spark, rejects(metric_messages(spark, tables_dir)), folder)
