"""Run the telemetry streams together and fail fast.

Every query is awaited, and the first one to fail stops the others and
raises, so a broken durable sink never hides behind a healthy console.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


def await_all(queries, poll_seconds: float = 0.5, timeout: float | None = None) -> list[dict[int, int]]:
    """Wait until every query has terminated; stop the rest and raise on the first failure.

    Returns the input rows of each batch, query by query. They are gathered
    while waiting, because a query only remembers its latest batches.
    """
    queries = list(queries)
    batches = [{} for _ in queries]

    def note_progress() -> None:
        for query, seen in zip(queries, batches):
            seen.update({p["batchId"]: max(int(p["numInputRows"]), seen.get(p["batchId"], 0)) for p in query.recentProgress})

    deadline = None if timeout is None else time.monotonic() + timeout
    pending = list(queries)
    while pending:
        note_progress()
        for q in list(pending):
            if not q.isActive:
                pending.remove(q)
                err = q.exception()
                if err is not None:
                    for other in pending:
                        other.stop()
                    raise err
        if pending:
            if deadline is not None and time.monotonic() > deadline:
                for q in pending:
                    q.stop()
                break
            try:
                pending[0].awaitTermination(poll_seconds)
            except Exception:
                # A failed query raises here; the loop above stops the rest and re-raises.
                continue
    note_progress()
    return batches


def start_service(spark: SparkSession, tables_dir: str, run: str, trigger: dict | None = None):
    """Start the ingest, archive, table and alert streams over the landed tables.

    Returns the started queries; with ``trigger=None`` they run on the
    default trigger until stopped. Outputs land under ``run``: archives,
    keyed tables, topic spools and quarantine tables, each query with its
    own checkpoint.
    """
    from pyspark.sql import functions as F

    from hostwatch import config, schemas
    from hostwatch.operators import access_log as AL
    from hostwatch.operators import collector as C
    from hostwatch.operators import decode as D
    from hostwatch.operators import sensor as SN
    from hostwatch.plans.tables import METRICS_TABLE_SCHEMA, metric_table_updates
    from hostwatch.sinks.keyed import KeyedTable
    from hostwatch.sinks.topic import stream_publish
    from hostwatch.sources.tables import read_table, stream_table
    from hostwatch.streaming import jobs

    def finish(writer, name):
        writer = writer.queryName(name).option("checkpointLocation", f"{run}/checkpoints/{name}")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def files(df, path, name, fmt="parquet", by=()):
        writer = df.writeStream.outputMode("append").format(fmt).option("path", path)
        return finish(writer.partitionBy(*by) if by else writer, name)

    def foreach(df, fn, name, mode):
        return finish(df.writeStream.outputMode(mode).foreachBatch(fn), name)

    metrics = stream_table(spark, tables_dir, "metric_msgs", schemas.MESSAGE_SCHEMA)
    access = stream_table(spark, tables_dir, "access_msgs", schemas.MESSAGE_SCHEMA)
    alerts_in = stream_table(spark, tables_dir, "alert_msgs", schemas.MESSAGE_SCHEMA)
    access_lines = stream_table(spark, tables_dir, "access_lines", schemas.LINE_SCHEMA)
    sensor_lines = stream_table(spark, tables_dir, "sensor_lines", schemas.LINE_SCHEMA)
    collector = stream_table(spark, tables_dir, "collector_records", schemas.COLLECTOR_SCHEMA)

    metrics_table = KeyedTable(spark, f"{run}/tables/dstat_metrics", METRICS_TABLE_SCHEMA,
                               base=read_table(spark, tables_dir, "metrics_current"))
    _, alert_writer = jobs.alert_table_writer(spark, f"{run}/tables/filtered_metrics")
    _, burst_writer = jobs.burst_table_writer(spark, f"{run}/tables/filtered_apache_access")
    disk_alerts = jobs.streaming_disk_alerts(metrics)
    parsed_access = AL.parse_access_log(access_lines)
    parsed_sensor = SN.parse_sensor_lines(sensor_lines)
    stamped_access = AL.stamp_access(parsed_access).withColumn("value", F.to_json(F.struct(*AL.ACCESS_MESSAGE_FIELDS)))

    return [
        files(D.metrics_archive_rows(metrics), f"{run}/archive/server_metrics", "metrics_archive",
              by=schemas.ARCHIVE_PARTITIONS),
        foreach(metric_table_updates(metrics),
                lambda batch, batch_id: metrics_table.upsert(batch, batch_id, order_by=schemas.ARRIVAL_ORDER),
                "metrics_table", "append"),
        foreach(disk_alerts, alert_writer, "disk_alert_table", "update"),
        stream_publish(jobs.alert_messages(disk_alerts),
                       f"{run}/checkpoints/disk_alert_topic", target=f"{run}/topic/{config.ALERT_TOPIC}",
                       output_mode="update", trigger=trigger),
        foreach(jobs.streaming_bursts(access), burst_writer, "not_found_table", "update"),
        files(D.alert_archive_rows(alerts_in), f"{run}/archive/metrics_windowed", "alert_archive", fmt="json",
              by=schemas.ARCHIVE_PARTITIONS),
        files(stamped_access, f"{run}/topic/{config.ACCESS_TOPIC}", "access_log_ingest"),
        files(AL.access_log_rejects(parsed_access), f"{run}/quarantine/access_lines", "access_log_rejects"),
        files(SN.sensor_ingest(parsed_sensor), f"{run}/topic/{config.SENSOR_TOPIC}", "sensor_ingest"),
        files(SN.sensor_line_rejects(parsed_sensor), f"{run}/quarantine/sensor_lines", "sensor_rejects"),
        files(C.metrics_stamp_publish(collector), f"{run}/topic/{config.METRICS_TOPIC}", "metrics_stamp_publish"),
    ]
