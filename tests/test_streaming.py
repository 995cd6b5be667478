"""Multi-batch stream traces: late data, stale alerts, stalled watermarks, restarts."""

import datetime
import json
import os


from hostwatch import schemas
from hostwatch.sinks.console import stream_console
from hostwatch.streaming import jobs


def _write_step(spark, spool, step, payloads):
    rows = [(i, 0, datetime.datetime(2024, 2, 1), bytearray(json.dumps(p).encode())) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary") \
        .coalesce(1).write.mode("overwrite").parquet(f"{spool}/step={step:03d}")


def _metric(host, time, writ):
    return {"hostname": host, "@timestamp": time,
            "dstat": {"total_cpu_usage": {"usr": "1", "sys": "1", "wai": "0", "hiq": "0", "siq": "0"},
                      "memory_usage": {"used": "1"}, "dsk/total": {"writ": writ, "read": "0"}}}


def test_stale_alert_and_late_data_trace(spark, tmp_folder):
    spool, out = f"{tmp_folder}/spool", f"{tmp_folder}/out"
    d = "2024/02/01 10:"
    steps = [[_metric("a", d + "00:10", "3e6")],
             [_metric("a", d + "00:20", "0"), _metric("a", d + "00:30", "0"), _metric("a", d + "00:40", "0")],
             [_metric("b", d + "04:30", "0")],
             [_metric("a", d + "00:50", "9e6")],
             [_metric("b", d + "10:00", "0")],
             [_metric("a", d + "00:55", "9e7")]]
    _write_step(spark, spool, 0, steps[0])
    stream = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(spool)
    alerts = jobs.streaming_disk_alerts(stream)
    emitted = []

    def collect(batch, batch_id):
        emitted.append([(r.window_start.strftime("%H:%M"), r.avg_dsk_total_writ) for r in batch.collect()])

    q = (alerts.writeStream.outputMode("update").foreachBatch(collect)
         .option("checkpointLocation", f"{out}/ck").start())
    q.processAllAvailable()
    for i, step in enumerate(steps[1:], start=1):
        _write_step(spark, spool, i, step)
        q.processAllAvailable()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in q.recentProgress for op in p["stateOperators"])
    q.stop()
    flat = [sorted(x) for x in emitted if x]
    assert flat == [[("09:59", 3e6), ("10:00", 3e6)], [("10:00", 2.4e6)]]
    assert dropped == 3


def _access(time, code):
    return {"host": "c", "path": "/x", "agent": "a", "code": code, "timestamp": time}


def test_status_filter_stalls_the_watermark(spark, tmp_folder):
    spool = f"{tmp_folder}/spool"
    steps = [[_access("2024/02/01 10:00:01", 404), _access("2024/02/01 10:00:02", 404)],
             [_access("2024/02/01 10:30:00", 200)], [_access("2024/02/01 10:31:00", 200)],
             [_access("2024/02/01 10:00:03", 404)]]
    results = {}
    for name, build in [("filtered", jobs.streaming_bursts), ("closed", jobs.closed_bursts)]:
        _write_step(spark, f"{spool}-{name}", 0, steps[0])
        stream = spark.readStream.schema(schemas.MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{spool}-{name}")
        rows = []
        mode = "update" if name == "filtered" else "append"
        q = (build(stream).writeStream.outputMode(mode).foreachBatch(lambda b, i: rows.extend(b.collect()))
             .option("checkpointLocation", f"{tmp_folder}/ck-{name}").start())
        q.processAllAvailable()
        for i, step in enumerate(steps[1:], start=1):
            _write_step(spark, f"{spool}-{name}", i, step)
            q.processAllAvailable()
        q.stop()
        results[name] = [r["count"] for r in rows]
    assert results["filtered"] == [3]
    assert results["closed"] == []


def test_console_gets_only_the_rows_it_prints(spark, tmp_folder, capfd):
    spark.range(20000).selectExpr("id", "repeat(sha2(string(id), 256), 10) AS text").write.parquet(f"{tmp_folder}/in")
    stream = spark.readStream.schema("id long, text string").parquet(f"{tmp_folder}/in")
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        stream_console(stream, rows=5, trigger={"availableNow": True}).awaitTermination()
        stream_console(stream.groupBy("id").count(), "update", rows=5, trigger={"availableNow": True}).awaitTermination()
    finally:
        conf.remove("spark.driver.maxResultSize")
    assert capfd.readouterr().out.count("only showing top 5 rows") == 2


def test_one_batch_stream_equals_batch(spark, data_dir):
    from hostwatch.plans import tables

    sf = f"{data_dir}/sf0.001"
    streamed = sorted(tuple(r) for r in jobs.stream_disk_write_alerts(spark, sf).collect())
    batch = sorted(tuple(r) for r in tables.disk_alert_table(spark, sf).collect())
    assert streamed == batch and len(batch) > 0


def _deliver(spark, folder, name, rows):
    """Add a file to the landed access table, as the topic's next messages."""
    messages = [(i, 0, datetime.datetime(2024, 2, 1), bytearray(json.dumps(r).encode())) for i, r in enumerate(rows)]
    spark.createDataFrame(messages, schemas.MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_closed_bursts_table_survives_restarts(spark, tmp_folder):
    """Stopped after each batch, the job ends with the table of an unbroken run, and never shows a partial count."""
    steps = [[_access("2024/02/01 10:00:01", 404)] * 2 + [_access("2024/02/01 10:01:01", 404)] * 3,
             [_access("2024/02/01 10:00:30", 404)] * 2 + [_access("2024/02/01 10:02:30", 200)],
             [_access("2024/02/01 10:03:30", 200)], [_access("2024/02/01 10:00:59", 404), _access("2024/02/01 10:09:00", 404)]]
    seen = []
    for step in steps:
        _deliver(spark, f"{tmp_folder}/t", "access_msgs", step)
        rows = jobs.stream_not_found_table_final(spark, f"{tmp_folder}/t", run=f"{tmp_folder}/run").collect()
        seen.append({r["window_start"].strftime("%H:%M"): r["count"] for r in rows})
    assert seen == [{}, {}, {"10:00": 4}, {"10:00": 4, "10:01": 3}]


def test_closed_bursts_of_a_table(spark, data_dir):
    from pyspark.sql import functions as F

    from hostwatch.plans import access, tables

    sf = f"{data_dir}/sf0.001"
    last = access.access_flatten(spark, sf).agg(F.max("ts")).first()[0] - datetime.timedelta(minutes=2)
    expected = [tuple(r) for r in tables.not_found_alert_table(spark, sf).collect() if r["window_end"] <= last]
    found = [tuple(r) for r in jobs.stream_not_found_table_final(spark, sf).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str) and found
