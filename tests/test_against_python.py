"""Whole jobs on the odd tables against straightforward Python versions."""

import datetime
from collections import Counter, defaultdict

from hostwatch import schemas
from hostwatch.plans import access, ingest, reports, tables
from tests import brute

UTC = datetime.timezone.utc


def _odd(data_dir):
    return f"{data_dir}/odd"


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_metrics_keyed_upsert(spark, data_dir, tmp_folder):
    d = _odd(data_dir)
    got = {r.key: r.asDict() for r in tables.metrics_keyed_upsert(spark, d, f"{tmp_folder}/t").collect()}
    expected = {r.key: r.asDict() for r in spark.read.parquet(f"{d}/metrics_current.parquet").collect()}
    best = {}
    for r in spark.read.parquet(f"{d}/metric_msgs.parquet").collect():
        flat = brute.metrics_flat(r.value)
        key = "_".join(x for x in [flat["hostname"], flat["time"]] if x is not None)
        order = (_naive(r.broker_ts), r.msg_partition, r.msg_offset)
        if key not in best or order > best[key][0]:
            best[key] = (order, dict(flat, key=key))
    for key, (_, row) in best.items():
        expected[key] = row
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert {c: got[key][c] for c in schemas.METRICS_TABLE_COLUMNS} == {c: row[c] for c in schemas.METRICS_TABLE_COLUMNS}


def _access_rows(spark, d):
    out = []
    for r in spark.read.parquet(f"{d}/access_msgs.parquet").collect():
        obj = brute.parse_object(r.value) or {}
        code = brute.leaf_text(obj.get("code"))
        code = int(code.strip()) if code is not None and code.strip().lstrip("+-").isdigit() and abs(int(code.strip())) < 2**31 else None
        out.append(dict(host=brute.leaf_text(obj.get("host")), path=brute.leaf_text(obj.get("path")),
                        agent=brute.leaf_text(obj.get("agent")), code=code,
                        ts=brute.strict_time(brute.leaf_text(obj.get("timestamp")))))
    return out


def test_not_found_bursts_and_table(spark, data_dir, tmp_folder):
    d = _odd(data_dir)
    counts = Counter()
    for a in _access_rows(spark, d):
        if a["ts"] is not None and a["code"] == 404:
            counts[(a["host"], a["ts"].replace(second=0), a["path"], a["agent"])] += 1
    bursts = {k: n for k, n in counts.items() if n > 2}
    got = {(r.host, r.window_start, r.access_path, r.access_agent): r["count"] for r in access.not_found_bursts(spark, d).collect()}
    assert got == bursts
    winners = {}
    for (host, start, path, agent), n in bursts.items():
        key = "_".join(x for x in [host, start.strftime("%Y-%m-%d %H:%M:%S")] if x is not None)
        rank = (n, path is not None, path or "", agent is not None, agent or "")
        if key not in winners or rank > winners[key][0]:
            winners[key] = (rank, (host, start, path, agent, n))
    table = {r.key: (r.host, r.window_start, r.access_path, r.access_agent, r["count"])
             for r in tables.not_found_alert_table(spark, d, f"{tmp_folder}/b").collect()}
    assert table == {k: v for k, (_, v) in winners.items()}


def test_top_not_found_paths_daily(spark, data_dir):
    d = _odd(data_dir)
    counts = defaultdict(Counter)
    for a in _access_rows(spark, d):
        if a["ts"] is not None and a["code"] == 404 and a["path"] is not None:
            counts[a["ts"].date()][a["path"]] += 1
    expected = set()
    for day, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], [ord(ch) for ch in kv[0]]))[:10]
        expected |= {(day, i + 1, p, n) for i, (p, n) in enumerate(ranked)}
    got = {(r.day, r.rank, r.access_path, r.not_found) for r in reports.top_not_found_paths_daily(spark, d).collect()}
    assert got == expected


def test_distinct_clients_and_quantile_bounds(spark, data_dir):
    d = _odd(data_dir)
    clients, requests = defaultdict(set), Counter()
    for a in _access_rows(spark, d):
        if a["ts"] is not None:
            k = (a["path"], a["ts"].replace(minute=0, second=0))
            requests[k] += 1
            if a["host"] is not None:
                clients[k].add(a["host"])
    got = {(r.access_path, r.hour): (r.requests, r.clients) for r in reports.approx_distinct_clients_per_path(spark, d).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in requests.items()}
    for r in reports.approx_hourly_write_quantiles(spark, d).collect():
        assert r.samples > 0 and r.p50_writ <= r.p95_writ <= r.p99_writ


def test_sensor_parse_validity(spark, data_dir):
    d = _odd(data_dir)
    lines = spark.read.parquet(f"{d}/sensor_lines.parquet").collect()
    got = {(r.file_path, r.line_no) for r in ingest.sensor_parse(spark, d).collect()}
    expected = {(r.file_path, r.line_no) for r in lines if brute.parse_object(r.line) is not None}
    assert got == expected
    kept = {(r.file_path, r.line_no) for r in ingest.sensor_ingest(spark, d).collect()}
    exp_kept = set()
    for r in lines:
        obj = brute.parse_object(r.line)
        if obj is None or brute.strict_time(brute.leaf_text(obj.get("date"))) is None:
            continue
        if obj.get("main") not in (None, ""):
            exp_kept.add((r.file_path, r.line_no))
    assert kept == exp_kept


def test_late_arrival_report(spark, data_dir):
    d = _odd(data_dir)
    acc = defaultdict(lambda: [0, 0, None])
    for r in spark.read.parquet(f"{d}/metric_msgs.parquet").collect():
        flat = brute.metrics_flat(r.value)
        t = brute.strict_time(flat["time"])
        if t is None:
            continue
        delay = (_naive(r.broker_ts) - t).total_seconds()
        a = acc[flat["hostname"]]
        a[0] += 1
        a[1] += delay > 180
        a[2] = delay if a[2] is None else max(a[2], delay)
    got = {r.hostname: [r.messages, r.late, r.max_delay_s] for r in reports.late_arrival_report(spark, d).collect()}
    assert got.keys() == acc.keys()
    for h, (m, late, mx) in acc.items():
        assert got[h][:2] == [m, late] and abs(got[h][2] - mx) < 1e-6


def test_client_status_mix(spark, data_dir):
    d = _odd(data_dir)
    exp = defaultdict(lambda: [0, 0, 0, 0, 0])
    for a in _access_rows(spark, d):
        if a["ts"] is None:
            continue
        acc = exp[(a["host"], a["ts"].replace(minute=0, second=0))]
        acc[0] += 1
        if a["code"] is not None and 200 <= a["code"] < 600:
            acc[a["code"] // 100 - 1] += 1
    got = {(r.host, r.hour): [r.requests, r.status_2xx, r.status_3xx, r.status_4xx, r.status_5xx]
           for r in reports.client_status_mix(spark, d).collect()}
    assert got == dict(exp)


def test_host_hourly_summary_counts(spark, data_dir):
    d = _odd(data_dir)
    exp = Counter()
    for r in spark.read.parquet(f"{d}/metric_msgs.parquet").collect():
        flat = brute.metrics_flat(r.value)
        t = brute.strict_time(flat["time"])
        if t is not None:
            exp[(flat["hostname"], t.replace(minute=0, second=0))] += 1
    got = {(r.hostname, r.hour): r.samples for r in reports.host_hourly_summary(spark, d).collect()}
    assert got == dict(exp)
