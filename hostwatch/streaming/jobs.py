"""The telemetry jobs as Structured Streaming queries.

Sources are topic-shaped streams (a Kafka topic in production; here the
landed message tables, streamed file by file) and sinks are the archive
file sinks, the keyed tables (through ``foreachBatch``), topic spools and
the console. Every query has its own checkpoint under the run folder, so a
restarted job resumes its offsets and state. The ``(spark, tables_dir)``
functions run each job over the whole table with ``availableNow`` (one
micro-batch plus the batch that closes windows) and return the sink's
content; the builders below them are what a long-running deployment starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from hostwatch import config, schemas
from hostwatch.functions.json import is_json_object, payload_text
from hostwatch.operators import access_log as AL
from hostwatch.operators import alerts as A
from hostwatch.operators import collector as C
from hostwatch.operators import decode as D
from hostwatch.operators import sensor as SN
from hostwatch.operators.upsert import latest_per_key
from hostwatch.operators.windows import window_count_if
from hostwatch.plans.ingest import INGEST_OUTPUT
from hostwatch.plans.tables import (ALERT_TABLE_COLUMNS, BURST_ORDER, BURST_TABLE_COLUMNS, METRICS_TABLE_SCHEMA,
                                    alert_rows_typed, burst_rows_typed, metric_table_updates)
from hostwatch.session import run_folder
from hostwatch.sinks.archive import read_archive, stream_archive
from hostwatch.sinks.console import show_batch, stream_console
from hostwatch.sinks.keyed import KeyedTable, string_schema
from hostwatch.sinks.topic import as_messages, stream_publish, write_once
from hostwatch.sources.logs import number_lines, read_log_files
from hostwatch.sources.tables import read_table, stream_table
from hostwatch.streaming.fanout import fan_out
from hostwatch.streaming.service import await_all

ONCE = {"availableNow": True}


# ---------------------------------------------------------------- builders

def metric_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "metric_msgs", schemas.MESSAGE_SCHEMA, **kw)


def access_stream(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    return stream_table(spark, tables_dir, "access_msgs", schemas.MESSAGE_SCHEMA, **kw)


def streaming_disk_alerts(messages: DataFrame, threshold=config.DISK_WRITE_THRESHOLD,
                          lateness: str = config.METRIC_LATENESS) -> DataFrame:
    """Running disk-write alerts over a metrics stream, watermarked by event time."""
    return A.disk_write_alerts(D.metrics_typed(messages, keep=()), threshold, lateness)


def streaming_bursts(messages: DataFrame, status: int = config.BURST_STATUS, threshold: int = config.BURST_THRESHOLD,
                     lateness: str = config.ACCESS_LATENESS) -> DataFrame:
    """Running status bursts; the status filter sits in front of the watermark, so only those rows advance it."""
    return A.status_bursts(D.access_flatten(messages, keep=()), status, threshold, lateness)


def closed_bursts(messages: DataFrame, status: int = config.BURST_STATUS, threshold: int = config.BURST_THRESHOLD,
                  lateness: str = config.ACCESS_LATENESS) -> DataFrame:
    """Bursts of closed minutes only, with all traffic advancing the watermark.

    A status filter would be moved in front of the watermark, so matching
    rows are counted instead. The others share one group per minute, which
    keeps the state small.
    """
    names, hit = ["host", "access_path", "access_agent"], F.col("access_code") == F.lit(status)
    access = D.access_flatten(messages, keep=()).select("ts", hit.alias("hit"), *[F.when(hit, F.col(c)).alias(c) for c in names])
    counts = window_count_if(access, "ts", names, config.ACCESS_WINDOW, F.col("hit"), lateness)
    bursts = A.above(counts, "count", threshold).select("host", "window_start", "window_end", F.lit(status).alias("access_code"), *names[1:], "count")
    return A.with_key(bursts, "host", "window_start")


def alert_table_writer(spark: SparkSession, path: str):
    """``foreachBatch`` function upserting alert revisions (as text) into the keyed alert table."""
    table = KeyedTable(spark, path, string_schema(ALERT_TABLE_COLUMNS))
    if not table.versions():
        table.initialize()

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(A.stringify(batch.select(*ALERT_TABLE_COLUMNS)), batch_id)
    return table, write


def burst_table_writer(spark: SparkSession, path: str):
    """``foreachBatch`` function upserting bursts; per key the highest count, then path, then agent wins."""
    table = KeyedTable(spark, path, string_schema(BURST_TABLE_COLUMNS))
    if not table.versions():
        table.initialize()

    def write(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(batch, "key", BURST_ORDER, BURST_TABLE_COLUMNS)
        table.upsert(A.stringify(winners), batch_id)
        show_batch(winners, batch_id)
    return table, write


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Alert rows as alert-topic JSON (eight text fields, NULLs omitted)."""
    return as_messages(A.stringify(alerts.select(*schemas.ALERT_FIELDS)))


def _foreach(df: DataFrame, fn, checkpoint: str, mode: str, trigger=ONCE):
    return df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ------------------------------------------------------- jobs over tables

def stream_metrics_archive(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Archive the metrics stream as Parquet by host and month, mirrored to the console."""
    run = run or run_folder(spark, "stream-metrics-archive")
    rows = D.metrics_archive_rows(metric_stream(spark, tables_dir))
    archive = stream_archive(rows, f"{run}/archive", f"{run}/checkpoints/archive", "parquet", trigger=ONCE)
    console = stream_console(rows, trigger=ONCE)
    await_all([archive, console])
    return read_archive(spark, f"{run}/archive", schemas.METRICS_ARCHIVE_SCHEMA)


def first_arrivals(messages: DataFrame) -> DataFrame:
    """Messages whose ``value`` has not come before, each once and in the micro-batch that it first comes in.

    The state keeps the first message of each value, however late a repeat
    comes. Repeats update that state again, which the time of the first batch
    tells apart from new values.
    """
    columns = [f.name for f in schemas.MESSAGE_SCHEMA]
    order = F.struct(*schemas.ARRIVAL_ORDER)
    first = messages.withColumn("batch_time", F.current_timestamp()).groupBy(F.sha2("value", 256).alias("digest")).agg(
        F.min_by(F.struct(*columns), order).alias("message"), F.min("batch_time").alias("since"))
    return first.where(F.col("since") == F.current_timestamp()).select("message.*")


def stream_metrics_dedup(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Pass each valid metric message on once, so that repeats no longer skew averages, alerts and archives.

    Run again with the same ``run``, the job still drops repeats of messages
    from before.
    """
    run = run or run_folder(spark, "stream-metrics-dedup")
    topic = f"{run}/topic/{config.METRICS_TOPIC}"
    valid = metric_stream(spark, tables_dir).where(is_json_object(payload_text(F.col("value"))))
    await_all([_foreach(first_arrivals(valid), lambda batch, batch_id: write_once(batch, topic, batch_id), f"{run}/checkpoints/topic", "update")])
    return spark.read.parquet(topic).select("msg_partition", "msg_offset", "broker_ts", "value")


def stream_metrics_keyed_upsert(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Keep the keyed metrics table current from the metrics stream, one upsert per micro-batch."""
    run = run or run_folder(spark, "stream-metrics-table")
    table = KeyedTable(spark, f"{run}/table", METRICS_TABLE_SCHEMA, base=read_table(spark, tables_dir, "metrics_current"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, order_by=schemas.ARRIVAL_ORDER)
        show_batch(batch.select(*schemas.METRICS_TABLE_COLUMNS[:3]), batch_id)

    updates = metric_table_updates(metric_stream(spark, tables_dir))
    await_all([_foreach(updates, write, f"{run}/checkpoints/table", "append")])
    return table.current()


def stream_disk_write_alerts(spark: SparkSession, tables_dir: str, run: str | None = None, servers: str | None = None) -> DataFrame:
    """Running disk-write alerts: update-mode revisions upserted, published and mirrored.

    Each sink is its own query with its own checkpoint. A key whose mean
    later falls keeps its last upserted values. Alerts are published to Kafka
    if ``servers`` is given, else to a spool folder below ``run``.
    """
    run = run or run_folder(spark, "stream-disk-alerts")
    alerts = streaming_disk_alerts(metric_stream(spark, tables_dir))
    table, write = alert_table_writer(spark, f"{run}/table")
    queries = [
        _foreach(alerts, write, f"{run}/checkpoints/table", "update"),
        stream_publish(alert_messages(alerts), f"{run}/checkpoints/topic", target=f"{run}/topic/{config.ALERT_TOPIC}",
                       topic=config.ALERT_TOPIC, servers=servers, output_mode="update", trigger=ONCE),
        stream_console(alerts, "update", trigger=ONCE),
    ]
    await_all(queries)
    return alert_rows_typed(table.current())


def stream_disk_write_alerts_final(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Each closed window's disk-write alert exactly once (append mode), archived as Parquet."""
    run = run or run_folder(spark, "stream-disk-alerts-final")
    alerts = streaming_disk_alerts(metric_stream(spark, tables_dir))
    query = (alerts.writeStream.outputMode("append").format("parquet").option("path", f"{run}/alerts")
             .option("checkpointLocation", f"{run}/checkpoints/alerts").trigger(**ONCE).start())
    await_all([query])
    return spark.read.schema(alerts.schema).parquet(f"{run}/alerts")


def stream_not_found_bursts(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Running 404 bursts upserted into the keyed burst table after each micro-batch."""
    run = run or run_folder(spark, "stream-bursts")
    bursts = streaming_bursts(access_stream(spark, tables_dir))
    table, write = burst_table_writer(spark, f"{run}/table")
    await_all([_foreach(bursts, write, f"{run}/checkpoints/table", "update")])
    return burst_rows_typed(table.current())


def stream_not_found_bursts_final(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Bursts of closed minutes, each emitted once, with every request advancing event time."""
    run = run or run_folder(spark, "stream-bursts-final")
    bursts = closed_bursts(access_stream(spark, tables_dir))
    query = (bursts.writeStream.outputMode("append").format("parquet").option("path", f"{run}/bursts")
             .option("checkpointLocation", f"{run}/checkpoints/bursts").trigger(**ONCE).start())
    await_all([query])
    return spark.read.schema(bursts.schema).parquet(f"{run}/bursts")


def stream_not_found_table_final(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The keyed burst table fed from closed minutes only, so it never shows a partial count.

    A minute closes once, with all its bursts in one micro-batch. Run again
    with the same ``run``, the job goes on with its open minutes.
    """
    run = run or run_folder(spark, "stream-bursts-table-final")
    bursts = closed_bursts(access_stream(spark, tables_dir))
    table, write = burst_table_writer(spark, f"{run}/table")
    await_all([_foreach(bursts, write, f"{run}/checkpoints/table", "append")])
    return burst_rows_typed(table.current())


def stream_alert_archive(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Archive the alert stream as JSON lines by host and month, mirrored to the console."""
    run = run or run_folder(spark, "stream-alert-archive")
    rows = D.alert_archive_rows(stream_table(spark, tables_dir, "alert_msgs", schemas.MESSAGE_SCHEMA))
    archive = stream_archive(rows, f"{run}/archive", f"{run}/checkpoints/archive", "json", trigger=ONCE)
    await_all([archive, stream_console(rows, trigger=ONCE)])
    return read_archive(spark, f"{run}/archive", schemas.ALERT_ARCHIVE_SCHEMA, fmt="json")


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger=ONCE):
    return (df.writeStream.outputMode("append").format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def ingest_lines(lines: DataFrame, run: str, topic: str, parse, records, rejects, trigger=ONCE):
    """Start a query that parses log lines once per micro-batch, publishes the good ones and quarantines the rest.

    ``lines`` come from a table of numbered lines or straight from log files.
    Under ``run``, each batch has folders of its own in the topic and the
    quarantine, so one that is replayed after a restart changes nothing.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(number_lines(batch) if "split" in batch.columns else batch).persist()
        try:
            write_once(records(parsed), f"{run}/topic/{topic}", batch_id)
            write_once(rejects(parsed), f"{run}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return _foreach(lines, deliver, f"{run}/checkpoints/{topic}", "append", trigger)


def _line_stream(spark: SparkSession, tables_dir: str, table: str, logs: str | None) -> DataFrame:
    return read_log_files(spark, logs, stream=True) if logs else stream_table(spark, tables_dir, table, schemas.LINE_SCHEMA)


def stream_sensor_ingest(spark: SparkSession, tables_dir: str, run: str | None = None, logs: str | None = None) -> DataFrame:
    """Tail sensor log lines, publish cleaned records and quarantine bad lines.

    ``logs`` names a folder of completed log files to read instead of the
    table. Run again with the same ``run``, the job goes on with new files.
    """
    run = run or run_folder(spark, "stream-sensor-ingest")
    lines = _line_stream(spark, tables_dir, "sensor_lines", logs)
    await_all([ingest_lines(lines, run, config.SENSOR_TOPIC, SN.parse_sensor_lines, SN.sensor_ingest, SN.sensor_line_rejects)])
    return spark.read.parquet(f"{run}/topic/{config.SENSOR_TOPIC}").select("file_path", "line_no", "event_time", "main", "value")


def access_records(parsed: DataFrame) -> DataFrame:
    """Stamped access records with the JSON message that the access topic carries."""
    return AL.stamp_access(parsed).select(*INGEST_OUTPUT, F.to_json(F.struct(*AL.ACCESS_MESSAGE_FIELDS)).alias("value"))


def stream_access_log_ingest(spark: SparkSession, tables_dir: str, run: str | None = None, logs: str | None = None) -> DataFrame:
    """Tail web access log lines, parse, stamp and publish them; quarantine lines that do not match.

    ``logs`` names a folder of completed log files to read instead of the
    table. Run again with the same ``run``, the job goes on with new files.
    """
    run = run or run_folder(spark, "stream-access-ingest")
    lines = _line_stream(spark, tables_dir, "access_lines", logs)
    await_all([ingest_lines(lines, run, config.ACCESS_TOPIC, AL.parse_access_log, access_records, AL.access_log_rejects)])
    return spark.read.parquet(f"{run}/topic/{config.ACCESS_TOPIC}").select(*INGEST_OUTPUT)


def stream_metrics_stamp_publish(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Stamp, retag and publish collected metric samples as they arrive."""
    run = run or run_folder(spark, "stream-metrics-stamp")
    records = stream_table(spark, tables_dir, "collector_records", schemas.COLLECTOR_SCHEMA)
    published = C.metrics_stamp_publish(records)
    topic = f"{run}/topic/{config.METRICS_TOPIC}"
    await_all([_file_sink(published, topic, f"{run}/checkpoints/topic")])
    return spark.read.parquet(topic)


FANOUT_COLUMNS = ["batch_id", "hostname", "window_start", "window_end", "avg_cpu_usage_total", "avg_dsk_total_writ",
                  "avg_dsk_total_read", "avg_mem_usage_used", "key"]


def disk_alert_fanout(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Compute disk-write alerts once per micro-batch and deliver them to table, topic and console.

    The batch is persisted once and written to each sink; every sink write
    is keyed by batch id, so a replayed batch rewrites the same output.
    Returns the emitted revisions with their batch id.
    """
    run = run or run_folder(spark, "disk-alert-fanout")
    alerts = streaming_disk_alerts(metric_stream(spark, tables_dir))
    table = KeyedTable(spark, f"{run}/table", string_schema(ALERT_TABLE_COLUMNS)).initialize()
    sinks = [
        lambda batch, batch_id: table.upsert(A.stringify(batch.select(*ALERT_TABLE_COLUMNS)), batch_id),
        lambda batch, batch_id: alert_messages(batch).write.mode("overwrite").parquet(
            f"{run}/topic/{config.ALERT_TOPIC}/batch_id={batch_id}"),
        lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{run}/revisions/batch_id={batch_id}"),
        lambda batch, batch_id: show_batch(batch, batch_id),
    ]
    await_all([fan_out(alerts, sinks, f"{run}/checkpoints/fanout", "update", trigger=ONCE)])
    schema = StructType(list(alerts.schema.fields)).add("batch_id", LongType())
    revisions = spark.read.schema(schema).parquet(f"{run}/revisions")
    return revisions.select(*FANOUT_COLUMNS)


def disk_alerts_chained_archive(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Alerts published to the alert topic by one job and archived by a second job reading it."""
    run = run or run_folder(spark, "chained-archive")
    topic = f"{run}/topic/{config.ALERT_TOPIC}"
    alerts = streaming_disk_alerts(metric_stream(spark, tables_dir))
    await_all([stream_publish(alert_messages(alerts), f"{run}/checkpoints/publish", target=topic,
                              output_mode="update", trigger=ONCE)])
    published = spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(topic)
    rows = D.alert_archive_rows(published)
    await_all([stream_archive(rows, f"{run}/archive", f"{run}/checkpoints/archive", "json", trigger=ONCE)])
    return read_archive(spark, f"{run}/archive", schemas.ALERT_ARCHIVE_SCHEMA, fmt="json")


def arrival_segments(spark: SparkSession, messages: DataFrame, segments: int, staging: str) -> list[DataFrame]:
    """Split a message table into ``segments`` consecutive broker-time ranges, oldest first.

    The table is read once and staged partitioned by segment, so each
    segment is later read from its own folder instead of rescanning the
    whole table per segment.
    """
    bounds = messages.agg(F.min("broker_ts").alias("lo"), F.max("broker_ts").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or segments <= 1 or lo == hi:
        return [messages]
    lo_us = F.lit(int(lo.timestamp() * 1_000_000))
    span = max(1, int((hi - lo).total_seconds() * 1_000_000))
    position = (F.unix_micros(F.col("broker_ts")) - lo_us) * F.lit(segments) / F.lit(span)
    segment = F.least(F.floor(position), F.lit(segments - 1)).cast("int")
    messages.withColumn("segment", segment).write.mode("overwrite").partitionBy("segment").parquet(staging)
    staged_schema = StructType(list(schemas.MESSAGE_SCHEMA.fields) + [StructField("segment", IntegerType())])
    staged = spark.read.schema(staged_schema).parquet(staging)
    return [staged.where(F.col("segment") == F.lit(k)).drop("segment") for k in range(segments)]


def replay(spark: SparkSession, messages: DataFrame, spool: str, start, segments: int):
    """Feed ``messages`` to a stream in arrival-ordered segments, one micro-batch each.

    ``start(stream)`` starts the query on the spool stream; each segment is
    appended to the spool and processed before the next one arrives.
    Returns the progress of every micro-batch, read after each segment
    because a query only remembers its latest ones.
    """
    progress = {}
    parts = arrival_segments(spark, messages, segments, f"{spool}-staging")
    parts[0].write.mode("append").parquet(spool)
    query = start(spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(spool))
    for part in [None, *parts[1:]]:
        if part is not None:
            part.write.mode("append").parquet(spool)
        query.processAllAvailable()
        progress.update({(p["batchId"], p["timestamp"]): p for p in query.recentProgress})
    query.stop()
    return list(progress.values())


def keyed_table_compaction(spark: SparkSession, tables_dir: str, segments: int = 4, run: str | None = None) -> DataFrame:
    """Stream the metrics topic into per-batch keyed output, then compact it into one row per key."""
    run = run or run_folder(spark, "keyed-compaction")
    table = KeyedTable(spark, f"{run}/table", METRICS_TABLE_SCHEMA, base=read_table(spark, tables_dir, "metrics_current"))

    def start(stream: DataFrame):
        def write(batch: DataFrame, batch_id: int) -> None:
            table.upsert(batch, batch_id, order_by=schemas.ARRIVAL_ORDER)
        return (metric_table_updates(stream).writeStream.foreachBatch(write)
                .option("checkpointLocation", f"{run}/checkpoints/table").start())

    replay(spark, read_table(spark, tables_dir, "metric_msgs"), f"{run}/spool", start, segments)
    return table.compact()


def late_metric_drops(spark: SparkSession, tables_dir: str, segments: int = 8, run: str | None = None) -> DataFrame:
    """Rows the streaming alert job drops as too late for every window, per micro-batch.

    The topic table is replayed in arrival-ordered segments; each
    micro-batch reports its input rows and the rows the watermark dropped.
    """
    run = run or run_folder(spark, "late-drops")

    def start(stream: DataFrame):
        alerts = streaming_disk_alerts(stream)
        # The batch is consumed in full so every state store commits.
        def consume(batch: DataFrame, batch_id: int) -> None:
            batch.write.format("noop").mode("overwrite").save()

        return (alerts.writeStream.outputMode("update").foreachBatch(consume)
                .option("checkpointLocation", f"{run}/checkpoints/alerts").start())

    progress = replay(spark, read_table(spark, tables_dir, "metric_msgs"), f"{run}/spool", start, segments)
    rows = []
    for p in progress:
        dropped = sum(int(op.get("numRowsDroppedByWatermark", 0)) for op in p.get("stateOperators", []))
        rows.append((int(p["batchId"]), int(p["numInputRows"]), dropped, p.get("eventTime", {}).get("watermark")))
    return spark.createDataFrame(rows, "batch_id bigint, input_rows bigint, rows_dropped bigint, watermark string")


def telemetry_service_run(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Start every ingest, archive, table and alert stream, run them to the end of input, report each."""
    from hostwatch.streaming.service import start_service

    run = run or run_folder(spark, "service")
    queries = start_service(spark, tables_dir, run, trigger=ONCE)
    rows = [(q.name, len(batches), sum(batches.values())) for q, batches in zip(queries, await_all(queries))]
    return spark.createDataFrame(rows, "query string, batches bigint, input_rows bigint")
