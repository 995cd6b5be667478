"""Batch jobs that upsert into keyed tables and read the result back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.functions.time import format_utc, parse_utc
from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from hostwatch.operators.upsert import latest_per_key
from hostwatch.plans.common import materialize
from hostwatch.session import run_folder
from hostwatch.sinks.keyed import KeyedTable, string_schema
from hostwatch.sinks.tiers import TieredTable
from hostwatch.sinks.topic import as_messages, publish_batch
from hostwatch.sources.tables import read_table

METRICS_TABLE_SCHEMA = string_schema(schemas.METRICS_TABLE_COLUMNS)


def metric_table_updates(messages: DataFrame) -> DataFrame:
    """Metrics messages as keyed-table rows plus their arrival order columns."""
    flat = D.metrics_flatten(messages, keep=schemas.ARRIVAL_ORDER)
    return A.with_key(flat, "hostname", "time")


def metrics_keyed_upsert(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The keyed metrics table after upserting every metrics message into ``metrics_current``.

    Among messages sharing a key the latest arrival (broker time, then
    partition, then offset) replaces the whole row; untouched keys keep theirs.
    """
    return upsert_metrics(spark, tables_dir, table).current()


def upsert_metrics(spark: SparkSession, tables_dir: str, table: str | None = None) -> KeyedTable:
    """Upsert every metrics message into the keyed table that starts as ``metrics_current``."""
    path = table or f"{run_folder(spark, 'metrics-table')}/table"
    keyed = KeyedTable(spark, path, METRICS_TABLE_SCHEMA, base=read_table(spark, tables_dir, "metrics_current"))
    updates = metric_table_updates(read_table(spark, tables_dir, "metric_msgs"))
    keyed.upsert(updates, 0, order_by=schemas.ARRIVAL_ORDER)
    return keyed


def metrics_table_tiering(spark: SparkSession, tables_dir: str, table: str | None = None, archive: str | None = None,
                          cutoff: str | None = None) -> DataFrame:
    """The keyed metrics table and its archive as one, after samples from before ``cutoff`` moved to the archive.

    ``cutoff`` is UTC text such as ``2026/04/01 00:00:00``. By default it is
    the start of the month in which the newest message arrived, which a host
    with a wrong clock can't shift. ``tier`` tells where each row lies.
    """
    keyed = upsert_metrics(spark, tables_dir, table)
    tiers = TieredTable(keyed, archive or f"{run_folder(spark, 'metrics-tiers')}/archive")
    if cutoff is None:
        newest = read_table(spark, tables_dir, "metric_msgs").agg(format_utc(F.max("broker_ts"), "yyyy/MM").alias("month")).first()["month"]
        cutoff = newest and f"{newest}/01 00:00:00"
    if cutoff is not None:
        tiers.move_before(cutoff)
    return tiers.current().select("key", "tier", *schemas.METRIC_FLAT_COLUMNS)


ALERT_TABLE_COLUMNS = ["key", "hostname", "window_start", "window_end", "avg_cpu_usage_total",
                       "avg_dsk_total_writ", "avg_dsk_total_read", "avg_mem_usage_used"]
BURST_TABLE_COLUMNS = ["key", "host", "window_start", "window_end", "access_code", "access_path", "access_agent", "count"]


def alert_rows_typed(text_rows: DataFrame) -> DataFrame:
    """Alert-table text rows back to typed columns (times UTC, averages double)."""
    fmt = config.WINDOW_TIME_FORMAT
    return text_rows.select(
        "hostname",
        parse_utc(F.col("window_start"), fmt).alias("window_start"),
        parse_utc(F.col("window_end"), fmt).alias("window_end"),
        *[F.col(c).cast("double").alias(c) for c in ALERT_TABLE_COLUMNS[4:]],
        "key",
    )


def burst_rows_typed(text_rows: DataFrame) -> DataFrame:
    """Burst-table text rows back to typed columns."""
    fmt = config.WINDOW_TIME_FORMAT
    return text_rows.select(
        "host",
        parse_utc(F.col("window_start"), fmt).alias("window_start"),
        parse_utc(F.col("window_end"), fmt).alias("window_end"),
        F.col("access_code").cast("int").alias("access_code"),
        "access_path", "access_agent",
        F.col("count").cast("bigint").alias("count"),
        "key",
    )


def upsert_alerts(spark: SparkSession, alerts: DataFrame, path: str, batch_id: int = 0) -> KeyedTable:
    """Upsert alert rows (all columns as text) into the keyed alert table at ``path``."""
    keyed = KeyedTable(spark, path, string_schema(ALERT_TABLE_COLUMNS))
    if not keyed.versions():
        keyed.initialize()
    keyed.upsert(A.stringify(alerts.select(*ALERT_TABLE_COLUMNS)), batch_id)
    return keyed


def deliver_alerts(spark: SparkSession, alerts: DataFrame, job: str, out: str | None = None, publish: bool = False,
                   servers: str | None = None) -> DataFrame:
    """Compute ``alerts`` once, upsert them into the keyed table below ``out`` and return them.

    With ``publish`` each also becomes a message on the alert topic: in Kafka
    if ``servers`` is given, else in a spool folder below ``out``.
    """
    out = out or run_folder(spark, job)
    alerts = materialize(spark, alerts, run_folder(spark, f"{job}-found"))
    upsert_alerts(spark, alerts, f"{out}/table")
    if publish:
        messages = as_messages(A.stringify(alerts.select(*schemas.ALERT_FIELDS)))
        publish_batch(messages, f"{out}/topic/{config.ALERT_TOPIC}", config.ALERT_TOPIC, servers)
    return alerts


def disk_alert_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The keyed disk-alert table after upserting every disk-write alert, read back typed."""
    path = table or f"{run_folder(spark, 'disk-alert-table')}/table"
    alerts = A.disk_write_alerts(D.metrics_typed(read_table(spark, tables_dir, "metric_msgs"), keep=()))
    keyed = upsert_alerts(spark, alerts, path)
    return alert_rows_typed(keyed.current())


WIDE_KEY = ["host", "window_start", "access_path", "access_agent"]
BURST_ORDER = ["count", "access_path", "access_agent"]


def upsert_bursts(spark: SparkSession, bursts: DataFrame, path: str, batch_id: int = 0, key: str | list[str] = "key") -> KeyedTable:
    """Upsert bursts into the keyed burst table; per key the highest count, then path, then agent wins."""
    keyed = KeyedTable(spark, path, string_schema(BURST_TABLE_COLUMNS), key)
    if not keyed.versions():
        keyed.initialize()
    winners = latest_per_key(bursts, key, BURST_ORDER, BURST_TABLE_COLUMNS)
    keyed.upsert(A.stringify(winners), batch_id)
    return keyed


def not_found_alert_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                          status: int = config.BURST_STATUS) -> DataFrame:
    """The keyed burst table after upserting all 404 bursts, keyed by host and window start."""
    path = table or f"{run_folder(spark, 'burst-table')}/table"
    access = D.access_flatten(read_table(spark, tables_dir, "access_msgs"), keep=())
    bursts = A.status_bursts(access, status)
    return burst_rows_typed(upsert_bursts(spark, bursts, path).current())


def not_found_bursts_wide_key(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The burst table keyed by host, window start, path and agent, so bursts never collide."""
    path = table or f"{run_folder(spark, 'burst-table-wide')}/table"
    access = D.access_flatten(read_table(spark, tables_dir, "access_msgs"), keep=())
    bursts = A.status_bursts(access, key_cols=WIDE_KEY)
    return burst_rows_typed(upsert_bursts(spark, bursts, path, key=WIDE_KEY).current())


ALERT_LATEST_COLUMNS = ["key"] + schemas.ALERT_VALUE_FIELDS


def alert_latest_by_key(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Latest revision of each alert on the alert topic, one row per alert key.

    Payloads that do not decode have no key and are left out.
    """
    path = table or f"{run_folder(spark, 'alert-latest')}/table"
    flat = D.alert_flatten(read_table(spark, tables_dir, "alert_msgs"), keep=schemas.ARRIVAL_ORDER)
    keyed = KeyedTable(spark, path, string_schema(ALERT_LATEST_COLUMNS))
    keyed.initialize()
    keyed.upsert(flat.where(F.col("key").isNotNull()), 0, order_by=schemas.ARRIVAL_ORDER)
    return keyed.current()
