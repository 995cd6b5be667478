"""Round trips through topics and files, and bounds of the approximate reports."""

import json
from collections import defaultdict

from hostwatch.plans import ingest, metrics, reports, tables
from tests import brute


def test_alert_messages_parse_back_to_the_same_alerts(spark, data_dir, tmp_folder):
    sf = f"{data_dir}/sf0.001"
    alerts = {r.key: r for r in metrics.disk_write_alerts(spark, sf).collect()}
    messages = reports.disk_alert_messages(spark, sf, f"{tmp_folder}/topic").collect()
    assert len(messages) == len(alerts)
    for m in messages:
        obj = json.loads(m.value)
        a = alerts[m.key]
        assert obj["key"] == m.key and obj["hostname"] == a.hostname
        assert obj["window_start"] == a.window_start.strftime("%Y-%m-%d %H:%M:%S")
        for c in ["avg_cpu_usage_total", "avg_dsk_total_writ", "avg_dsk_total_read", "avg_mem_usage_used"]:
            assert (c not in obj and getattr(a, c) is None) or float(obj[c]) == getattr(a, c)


def test_alert_latest_by_key(spark, data_dir, tmp_folder):
    d = f"{data_dir}/odd"
    best = {}
    for r in spark.read.parquet(f"{d}/alert_msgs.parquet").collect():
        obj = brute.parse_object(r.value)
        if obj is None or obj.get("key") is None:
            continue
        order = (r.broker_ts, r.msg_partition, r.msg_offset)
        key = brute.leaf_text(obj["key"])
        if key not in best or order > best[key][0]:
            best[key] = (order, brute.leaf_text(obj.get("avg_dsk_total_writ")))
    got = {r.key: r.avg_dsk_total_writ for r in tables.alert_latest_by_key(spark, d, f"{tmp_folder}/t").collect()}
    assert got == {k: v for k, (_, v) in best.items()}


def test_routed_file_archive_round_trip(spark, data_dir, tmp_folder):
    d = f"{data_dir}/odd"
    expected = sorted((r.tag, r.event_time, r.record or "") for r in ingest.tag_routing(spark, d).collect() if r.destination == "file")
    got = sorted((r.tag, r.event_time, r.record or "") for r in ingest.routed_file_archive(spark, d, f"{tmp_folder}/f").collect())
    assert got == expected and got


def test_quantiles_meet_the_rank_bound(spark, data_dir):
    d = f"{data_dir}/odd"
    values = defaultdict(list)
    for r in spark.read.parquet(f"{d}/metric_msgs.parquet").collect():
        flat = brute.metrics_flat(r.value)
        t = brute.strict_time(flat["time"])
        w = brute.to_float32(flat["dsk_total_writ"])
        if t is not None and w is not None:
            values[(flat["hostname"], t.replace(minute=0, second=0))].append(w)
    for r in reports.approx_hourly_write_quantiles(spark, d).collect():
        vals = values[(r.hostname, r.hour)]
        n = len(vals)
        assert r.samples == n
        for q, v in [(0.5, r.p50_writ), (0.95, r.p95_writ), (0.99, r.p99_writ)]:
            rank = sum(1 for x in vals if x <= v)
            assert abs(rank - q * n) <= max(1, 0.01 * n) + 1e-9, (q, rank, n)
