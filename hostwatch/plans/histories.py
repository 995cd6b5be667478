"""Batch jobs that follow hosts, clients and alerts over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import config
from hostwatch.functions.casts import to_float
from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from hostwatch.operators import reports
from hostwatch.operators import runs as R
from hostwatch.plans.tables import alert_latest_by_key
from hostwatch.sources.tables import read_table


def client_sessions(spark: SparkSession, tables_dir: str, pause_seconds: int = 1800) -> DataFrame:
    """Web requests grouped into client sessions, which shows visits, crawls and scans that minute counts split up."""
    return R.client_sessions(D.access_flatten(read_table(spark, tables_dir, "access_msgs"), keep=()), pause_seconds)


def host_reporting_gaps(spark: SparkSession, tables_dir: str, longest_seconds: int = 120) -> DataFrame:
    """When hosts stopped sending metric samples, hosts that are still silent included."""
    return R.reporting_gaps(D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=()), longest_seconds)


def disk_alert_incidents(spark: SparkSession, tables_dir: str, threshold=config.DISK_WRITE_THRESHOLD) -> DataFrame:
    """Adjoining disk-write alert windows of each host as incidents with start, end and peak."""
    typed = D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=())
    return R.alert_incidents(A.disk_write_alerts(typed, threshold))


def alert_topic_audit(spark: SparkSession, tables_dir: str, threshold=config.DISK_WRITE_THRESHOLD) -> DataFrame:
    """Published disk-write alerts against the metrics: alerts that no longer hold, and ones never published."""
    published = alert_latest_by_key(spark, tables_dir).withColumn("avg_dsk_total_writ", to_float(F.col("avg_dsk_total_writ"), "double"))
    typed = D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=())
    windows = A.with_key(A.metrics_window_avg(typed), "hostname", "window_start")
    return R.audit_alerts(published, windows, threshold).toDF("key", "status", "published_writ", "current_writ")


def host_baseline_anomalies(spark: SparkSession, tables_dir: str, limit: float = 3.5) -> DataFrame:
    """Windows in which a host's load is unusual for that host."""
    typed = D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=())
    return reports.baseline_anomalies(A.metrics_window_avg(typed), limit)


def host_traffic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which hosts' CPU load follows web traffic, and how much each request adds."""
    typed = D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=())
    return reports.traffic_correlation(typed, D.access_flatten(read_table(spark, tables_dir, "access_msgs"), keep=()))
