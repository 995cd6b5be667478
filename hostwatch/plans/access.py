"""Batch jobs over the web-access topic table."""

from pyspark.sql import DataFrame, SparkSession

from hostwatch import config
from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from hostwatch.operators import reports as R
from hostwatch.operators.quarantine import access_payload_rejects as _rejects
from hostwatch.plans.common import materialize
from hostwatch.plans.tables import upsert_bursts
from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table


def access_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_msgs")


def access_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every access message decoded: access_* fields, int code and size, event time ts."""
    return D.access_flatten(access_messages(spark, tables_dir))


def access_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per minute per client host, status code, path and agent."""
    return A.access_window_counts(D.access_flatten(access_messages(spark, tables_dir), keep=()))


def _bursts(spark: SparkSession, tables_dir: str, status: int, threshold: int) -> DataFrame:
    return A.status_bursts(D.access_flatten(access_messages(spark, tables_dir), keep=()), status, threshold)


def not_found_bursts(spark: SparkSession, tables_dir: str, status: int = config.BURST_STATUS,
                     threshold: int = config.BURST_THRESHOLD, out: str | None = None) -> DataFrame:
    """Client, path and agent groups with more than ``threshold`` 404s in one minute, upserted into the burst table."""
    bursts = materialize(spark, _bursts(spark, tables_dir, status, threshold), run_folder(spark, "bursts-found"))
    upsert_bursts(spark, bursts, f"{out or run_folder(spark, 'not-found-bursts')}/table")
    return bursts


def server_error_bursts(spark: SparkSession, tables_dir: str, status: int = 500,
                        threshold: int = config.BURST_THRESHOLD) -> DataFrame:
    """Client, path and agent groups with more than ``threshold`` 500s in one minute."""
    return _bursts(spark, tables_dir, status, threshold)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that link to missing paths: how often visitors hit them, and when the path last worked."""
    return R.broken_links(D.access_flatten(access_messages(spark, tables_dir), keep=()))


def access_payload_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantined access messages with the first failing check, written then read back."""
    folder = quarantine or f"{run_folder(spark, 'access-rejects')}/quarantine"
    return materialize(spark, _rejects(access_messages(spark, tables_dir)), folder)
