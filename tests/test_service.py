"""Running streams together: fan-out to several sinks, and failing fast."""

import datetime
import json

import pytest

from hostwatch import schemas
from hostwatch.streaming import jobs
from hostwatch.streaming.fanout import fan_out
from hostwatch.streaming.service import await_all


def _spool(spark, folder, n=3):
    payload = {"hostname": "h", "@timestamp": "2024/02/01 10:00:10",
               "dstat": {"total_cpu_usage": {"usr": "1", "sys": "1", "wai": "0", "hiq": "0", "siq": "0"},
                         "memory_usage": {"used": "1"}, "dsk/total": {"writ": "5e6", "read": "0"}}}
    rows = [(i, 0, datetime.datetime(2024, 2, 1), bytearray(json.dumps(payload).encode())) for i in range(n)]
    spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary").write.parquet(folder)
    return spark.readStream.schema(schemas.MESSAGE_SCHEMA).parquet(folder)


def test_fan_out_feeds_every_sink_once_per_batch(spark, tmp_folder):
    alerts = jobs.streaming_disk_alerts(_spool(spark, f"{tmp_folder}/spool"))
    seen = {"a": [], "b": []}
    sinks = [lambda b, i: seen["a"].append((i, b.count())), lambda b, i: seen["b"].append((i, b.count()))]
    await_all([fan_out(alerts, sinks, f"{tmp_folder}/ck", trigger={"availableNow": True})])
    assert seen["a"] == seen["b"] and seen["a"][0] == (0, 2)


def test_first_failure_stops_the_rest_and_raises(spark, tmp_folder):
    stream = _spool(spark, f"{tmp_folder}/spool")

    def broken(batch, batch_id):
        batch.write.format("noop").mode("overwrite").save()
        raise RuntimeError("sink unavailable")

    failing = stream.writeStream.foreachBatch(broken).option("checkpointLocation", f"{tmp_folder}/ck1").start()
    healthy = stream.writeStream.format("noop").option("checkpointLocation", f"{tmp_folder}/ck2").start()
    with pytest.raises(Exception):
        await_all([failing, healthy])
    assert not healthy.isActive


def test_streaming_plan_parses_once(spark, tmp_folder):
    alerts = jobs.streaming_disk_alerts(_spool(spark, f"{tmp_folder}/spool"))
    # Only data batches, so the last execution is the one that decoded rows.
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        q = alerts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{tmp_folder}/ck").start()
        q.processAllAvailable()
        plan = q._jsq.streamingQuery().lastExecution().executedPlan().toString()
        q.stop()
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert plan.count("from_json(") == 1


def test_batches_that_a_query_has_forgotten_are_counted():
    class Query:
        """Remembers its latest two batches only, and ends after six."""

        at = 0

        @property
        def recentProgress(self):
            return [{"batchId": i, "numInputRows": 10} for i in range(max(self.at - 2, 0), self.at)]

        @property
        def isActive(self):
            return self.at < 6

        def exception(self):
            return None

        def awaitTermination(self, seconds):
            self.at += 1

    assert await_all([Query()]) == [{i: 10 for i in range(6)}]
