"""Batch jobs over raw log lines and collector events.

Jobs that publish write the messages to a spool folder standing in for the
topic (or to Kafka when the caller passes brokers to the sinks directly);
jobs that quarantine write the rejected lines to a quarantine table.
Outputs go under a fresh folder below the session's checkpoint root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.functions.casts import to_float
from hostwatch.functions.json import decode_json, is_json_object, parse_once
from hostwatch.functions.time import floor_seconds, utc_minute
from hostwatch.operators import access_log as AL
from hostwatch.operators import alerts as A
from hostwatch.operators import collector as C
from hostwatch.operators import sensor as SN
from hostwatch.plans.common import materialize
from hostwatch.plans.tables import upsert_bursts
from hostwatch.session import run_folder
from hostwatch.sinks.console import show_batch
from hostwatch.sinks.quarantine import write_quarantine
from hostwatch.sinks.topic import publish_batch
from hostwatch.sources.tables import read_table

PARSED_OUTPUT = ["file_path", "line_no", "host", "user", "method", "path", "code", "size", "referer", "agent", "time", "event_time"]
INGEST_OUTPUT = ["file_path", "line_no", "host", "user", "method", "path", "code", "size", "referer", "agent", "time",
                 "timestamp", "event_time", "tag"]


def _parsed_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AL.parse_access_log(read_table(spark, tables_dir, "access_lines"))


def access_log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw access-log line with its parsed fields (NULL when the line does not match)."""
    return _parsed_access(spark, tables_dir).select(*PARSED_OUTPUT)


def access_log_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Lines that do not parse or whose time does not read, written to the quarantine table."""
    folder = quarantine or f"{run_folder(spark, 'access-log-rejects')}/quarantine"
    return materialize(spark, AL.access_log_rejects(_parsed_access(spark, tables_dir)), folder)


def access_log_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Parse, stamp and retag access-log lines; publish records and quarantine the rest.

    The parse runs once: its result is written and both outputs read it.
    """
    out = out or run_folder(spark, "access-log-ingest")
    parsed = materialize(spark, _parsed_access(spark, tables_dir), run_folder(spark, "parsed"))
    write_quarantine(AL.access_log_rejects(parsed), f"{out}/quarantine")
    stamped = AL.stamp_access(parsed)
    publish_batch(AL.access_messages(stamped), f"{out}/topic/{config.ACCESS_TOPIC}")
    return stamped.select(*INGEST_OUTPUT)


def raw_log_not_found_bursts(spark: SparkSession, tables_dir: str, status: int = config.BURST_STATUS,
                             threshold: int = config.BURST_THRESHOLD, out: str | None = None) -> DataFrame:
    """404 bursts straight from raw log lines, per client, path, agent and minute.

    Unparsed lines go to the quarantine table; bursts are upserted into the
    keyed burst table and returned as found.
    """
    out = out or run_folder(spark, "raw-log-bursts")
    parsed = materialize(spark, _parsed_access(spark, tables_dir), run_folder(spark, "parsed"))
    write_quarantine(AL.access_log_rejects(parsed), f"{out}/quarantine")
    good = parsed.where(F.col("matched") & F.col("event_time").isNotNull())
    access = good.select(F.col("event_time").alias("ts"), "host", F.col("code").alias("access_code"),
                         F.col("path").alias("access_path"), F.col("agent").alias("access_agent"))
    bursts = materialize(spark, A.status_bursts(access, status, threshold), run_folder(spark, "bursts"))
    upsert_bursts(spark, bursts, f"{out}/table")
    return bursts


def _parsed_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SN.parse_sensor_lines(read_table(spark, tables_dir, "sensor_lines"))


def sensor_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor lines that are JSON objects, with date, main, reading as text and event time."""
    return SN.sensor_parse(_parsed_sensor(spark, tables_dir))


def sensor_keep_matching(spark: SparkSession, tables_dir: str, field: str = "main",
                         pattern: str = "^(click|view)$") -> DataFrame:
    """Parsed sensor records whose ``field`` contains a match of ``pattern``."""
    return SN.keep_matching(sensor_parse(spark, tables_dir), field, pattern)


def sensor_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish sensor records with a readable date and non-empty main; quarantine bad lines."""
    out = out or run_folder(spark, "sensor-ingest")
    parsed = materialize(spark, _parsed_sensor(spark, tables_dir), run_folder(spark, "parsed"))
    write_quarantine(SN.sensor_line_rejects(parsed), f"{out}/quarantine")
    kept = SN.sensor_ingest(parsed)
    publish_batch(kept.select("value"), f"{out}/topic/{config.SENSOR_TOPIC}")
    return kept


def sensor_line_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Sensor lines that are not JSON objects or lack a readable date, written to quarantine."""
    folder = quarantine or f"{run_folder(spark, 'sensor-rejects')}/quarantine"
    return materialize(spark, SN.sensor_line_rejects(_parsed_sensor(spark, tables_dir)), folder)


def sensor_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published sensor events per UTC minute and main value."""
    kept = SN.sensor_ingest(_parsed_sensor(spark, tables_dir))
    return kept.groupBy(utc_minute(F.col("event_time")).alias("minute"), "main").agg(F.count(F.lit(1)).alias("events"))


def _collector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "collector_records")


def tag_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each collector record with the destination of the first rule matching its tag."""
    return C.tag_routing(_collector(spark, tables_dir)).select("tag", "event_time", "record", "destination")


def collector_dispatch(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Route collector records end to end and deliver them: topics, files, the hosted log service and the console.

    Topic messages carry the event time where their consumers read it;
    records that aren't JSON objects aren't published. All other records are
    written as JSON lines, in one folder per destination. Those for the hosted
    service wait there for its uploader, and the first of those for the
    console are shown.
    """
    out = out or run_folder(spark, "collector-dispatch")
    routed = materialize(spark, C.dispatch(_collector(spark, tables_dir)), run_folder(spark, "routed"))
    topics = routed.where(F.col("destination").startswith("topic:") & is_json_object(F.col("record")))
    messages = topics.select(F.substring(F.col("destination"), 7, 1 << 16).alias("topic"),
                             F.current_timestamp().alias("broker_ts"), C.stamped_record().cast("binary").alias("value"))
    messages.write.mode("append").partitionBy("topic").parquet(f"{out}/topic")
    others = routed.where(~F.col("destination").startswith("topic:")).select("destination", "final_tag", "event_time", "record")
    others.write.mode("append").option("timestampFormat", _TS_FORMAT).partitionBy("destination").json(f"{out}/records")
    show_batch(routed.where(F.col("destination") == F.lit("stdout")))
    return routed


_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def routed_file_archive(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records routed to the file output, appended as JSON lines to one folder and read back."""
    out = out or f"{run_folder(spark, 'routed-files')}/file"
    routed = C.tag_routing(_collector(spark, tables_dir))
    rows = routed.where(F.col("destination") == F.lit("file")).select("tag", "event_time", "record")
    rows.write.mode("append").option("timestampFormat", _TS_FORMAT).json(out)
    return spark.read.schema(schemas.COLLECTOR_SCHEMA).option("timestampFormat", _TS_FORMAT).json(out)


def record_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric and access records with their event time stamped into the field each consumer reads."""
    return C.record_stamp(_collector(spark, tables_dir))


def metrics_stamp_publish(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stamp and retag collected metric samples and publish them to the metrics topic."""
    out = out or run_folder(spark, "metrics-stamp")
    published = materialize(spark, C.metrics_stamp_publish(_collector(spark, tables_dir)), run_folder(spark, "published"))
    publish_batch(published.select("value"), f"{out}/topic/{config.METRICS_TOPIC}")
    return published


def tag_part_hostname(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Metric records with ``hostname`` filled from the ``n``-th part of their tag."""
    return C.tag_part_field(_collector(spark, tables_dir), n)


def collector_disk_write_alerts(spark: SparkSession, tables_dir: str, threshold=config.DISK_WRITE_THRESHOLD) -> DataFrame:
    """Disk-write alerts over collected samples, timed by their collection instant."""
    records = _collector(spark, tables_dir).where(F.col("tag") == F.lit("sensor.resource"))
    schema = schemas.metrics_schema(schemas.METRIC_TYPED_COLUMNS)
    staged = records.select(floor_seconds(F.col("event_time"), 1).alias("event_time"),
                            parse_once(F.when(is_json_object(F.col("record")), decode_json(F.col("record"), schema, exact_numbers=False))).alias("_m"))
    staged = staged.where(F.col("_m").isNotNull())
    cols = [F.col("_m.hostname").alias("hostname")]
    for group, prefix, names in schemas.METRIC_GROUPS:
        for leaf in names:
            name = f"{prefix}_{leaf}"
            if name in schemas.METRIC_TYPED_COLUMNS:
                cols.append(to_float(F.col("_m").getField("dstat").getField(group).getField(leaf)).alias(name))
    typed = staged.select("event_time", *cols)
    total = None
    for part in schemas.CPU_BUSY_PARTS:
        total = F.col(part) if total is None else total + F.col(part)
    return A.disk_write_alerts(typed.withColumn("cpu_usage_total", total), threshold)
