"""Windows and alerts on literal samples, and against plain Python on the odd tables."""

import datetime
import json
from collections import defaultdict

import numpy as np

from hostwatch.operators import alerts as A
from hostwatch.operators import decode as D
from tests import brute


def _metric_msgs(spark, samples):
    """Metric messages from (host, time, writ, hiq, used) tuples made up for the test."""
    rows = []
    for i, (host, time, writ, hiq, used) in enumerate(samples):
        cpu = {"usr": "1.0", "sys": "1.0", "idl": "90", "wai": "0.5", "siq": "0.25"}
        if hiq is not None:
            cpu["hiq"] = hiq
        payload = {"hostname": host, "@timestamp": time,
                   "dstat": {"total_cpu_usage": cpu, "memory_usage": {"used": used}, "dsk/total": {"writ": writ, "read": "1"}}}
        if host is None:
            del payload["hostname"]
        rows.append((i, 0, datetime.datetime(2024, 2, 1), bytearray(json.dumps(payload).encode())))
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary")


def test_window_boundaries_null_parts_and_threshold(spark):
    msgs = _metric_msgs(spark, [
        ("h", "2024/02/01 00:01:00", "1000000", "0.25", "16777217"),
        ("h", "2024/02/01 00:01:30", "1000000", None, "16777217"),
        (None, "2024/01/31 23:59:59", "3000000", "0", "1"),
        ("h", "2024/02/30 00:00:00", "9e9", "0", "1"),
    ])
    avgs = A.metrics_window_avg(D.metrics_typed(msgs, keep=())).orderBy("hostname", "window_start").collect()
    h = [r for r in avgs if r.hostname == "h"]
    assert [r.window_start for r in h] == [datetime.datetime(2024, 2, 1, 0, 0), datetime.datetime(2024, 2, 1, 0, 1)]
    assert all(r.window_end - r.window_start == datetime.timedelta(minutes=2) for r in h)
    assert all(r.avg_mem_usage_used == 16777216.0 for r in h)
    assert all(r.avg_cpu_usage_total == 3.0 for r in h)
    assert all(r.avg_dsk_total_writ == 1000000.0 for r in h)
    alerts = A.disk_write_alerts(D.metrics_typed(msgs, keep=())).collect()
    assert sorted(r.key for r in alerts) == ["2024-01-31 23:58:00", "2024-01-31 23:59:00"]
    assert all(r.hostname is None for r in alerts)


def _access_msgs(spark, hits):
    rows = []
    for i, (host, path, code, time) in enumerate(hits):
        payload = {"host": host, "path": path, "code": code, "agent": "a", "timestamp": time}
        rows.append((i, 0, datetime.datetime(2024, 2, 1), bytearray(json.dumps(payload).encode())))
    return spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, broker_ts timestamp, value binary")


def test_bursts_need_three_in_one_group_and_minute(spark):
    t = "2024/02/01 10:00:%02d"
    hits = [("c", "/a", 404, t % 1), ("c", "/a", "404", t % 2), ("c", "/b", 404, t % 3),
            ("d", "/x", 404, t % 1), ("d", "/x", 404, t % 2), ("d", "/x", 404, "2024/02/01 10:01:00"),
            ("e", "/p", 404, t % 1), ("e", "/p", 404, t % 2), ("e", "/p", 404, t % 3),
            ("e", "/q", 404, t % 4), ("e", "/q", 404, t % 5), ("e", "/q", 404, t % 6), ("e", "/q", 200, t % 7)]
    bursts = A.status_bursts(D.access_flatten(_access_msgs(spark, hits), keep=())).collect()
    assert sorted((r.host, r.access_path, r["count"]) for r in bursts) == [("e", "/p", 3), ("e", "/q", 3)]
    assert {r.key for r in bursts} == {"e_2024-02-01 10:00:00"}


def test_disk_alerts_match_plain_python(spark, data_dir):
    msgs = spark.read.parquet(f"{data_dir}/odd/metric_msgs.parquet")
    got = {(r.hostname, r.window_start): r for r in A.disk_write_alerts(D.metrics_typed(msgs, keep=())).collect()}
    sums = defaultdict(lambda: [[0.0, 0] for _ in range(4)])
    for r in msgs.select("value").collect():
        flat = brute.metrics_flat(r.value)
        t = brute.strict_time(flat["time"])
        if t is None:
            continue
        parts = [brute.to_float32(flat[c]) for c in ["cpu_usage_usr", "cpu_usage_sys", "cpu_usage_wai", "cpu_usage_hiq", "cpu_usage_siq"]]
        total = None
        if all(p is not None for p in parts):
            total = np.float32(parts[0])
            for p in parts[1:]:
                total = np.float32(total + np.float32(p))
        values = [total, brute.to_float32(flat["dsk_total_writ"]), brute.to_float32(flat["dsk_total_read"]),
                  brute.to_float32(flat["mem_usage_used"])]
        minute = t.replace(second=0)
        for start in (minute, minute - datetime.timedelta(minutes=1)):
            acc = sums[(flat["hostname"], start)]
            for i, v in enumerate(values):
                if v is not None:
                    acc[i][0] += float(v)
                    acc[i][1] += 1
    expected = {}
    for k, acc in sums.items():
        means = [s / n if n else None for s, n in acc]
        if means[1] is not None and means[1] > 1_000_000:
            expected[k] = means
    assert set(got) == set(expected)
    for k, means in expected.items():
        row = got[k]
        for got_v, exp_v in zip([row.avg_cpu_usage_total, row.avg_dsk_total_writ, row.avg_dsk_total_read, row.avg_mem_usage_used], means):
            assert (got_v is None and exp_v is None) or abs(got_v - exp_v) <= 1e-9 * max(1.0, abs(exp_v))
        assert row.key == "_".join(x for x in [k[0], k[1].strftime("%Y-%m-%d %H:%M:%S")] if x is not None)


def test_stringify_renders_utc_text(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 1, 31, 23, 59), 12000000.0, 3)], "w timestamp, d double, n bigint")
    assert tuple(A.stringify(df).first()) == ("2024-01-31 23:59:00", "1.2E7", "3")
