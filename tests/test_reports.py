"""Link, baseline and correlation reports against plain Python, and where alert jobs deliver to."""

import datetime
import json
import statistics
from collections import defaultdict

import numpy as np
import pytest

from hostwatch import schemas
from hostwatch.operators import decode as D
from hostwatch.operators import reports as R
from hostwatch.plans import access, histories, metrics
from hostwatch.sources.tables import read_table
from hostwatch.streaming import jobs

DAY = datetime.datetime(2024, 2, 1)
TABLES = ["odd", "sf0.001"]


def at(minutes):
    return DAY + datetime.timedelta(minutes=minutes)


@pytest.mark.parametrize("folder", TABLES)
def test_broken_links(spark, data_dir, folder):
    rows = D.access_flatten(read_table(spark, f"{data_dir}/{folder}", "access_msgs"), keep=()).collect()
    hits, worked = defaultdict(list), {}
    for r in rows:
        if r["ts"] and r["access_path"] is not None:
            if r["access_code"] == 404 and r["access_referer"] not in (None, "", "-"):
                hits[r["access_referer"], r["access_path"]].append((r["ts"], r["host"]))
            if r["access_code"] is not None and 200 <= r["access_code"] < 400:
                worked[r["access_path"]] = max(r["ts"], worked.get(r["access_path"], r["ts"]))
    expected = [(*k, len(v), len({h for _, h in v} - {None}), min(t for t, _ in v), max(t for t, _ in v), worked.get(k[1])) for k, v in hits.items()]
    assert sorted(map(tuple, access.broken_links(spark, f"{data_dir}/{folder}").collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", TABLES)
def test_anomalies_against_each_hosts_own_windows(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    values, expected = defaultdict(list), {}
    for r in metrics.metrics_window_avg(spark, tables).collect():
        for metric in schemas.WINDOW_AVG_INPUTS:
            if r[f"avg_{metric}"] is not None and np.isfinite(r[f"avg_{metric}"]):
                values[r["hostname"], metric].append((r["window_start"], r[f"avg_{metric}"]))
    for (host, metric), windows in values.items():
        usual = statistics.median(v for _, v in windows)
        spread = statistics.median(abs(v - usual) for _, v in windows)
        for start, v in windows:
            score = 0.6745 * (v - usual) / spread if spread else None
            if v != usual if score is None else abs(score) > 3.5:
                expected[host, start, metric] = score
    found = {(r["hostname"], r["window_start"], r["metric"]): r["score"] for r in histories.host_baseline_anomalies(spark, tables).collect()}
    assert found == pytest.approx(expected)


def test_even_windows_have_no_score(spark):
    rows = [("h", at(i), 1.0, 1.0 if i else 9.0, None, float("nan")) for i in range(5)]
    windows = spark.createDataFrame(rows, "hostname string, window_start timestamp, " + ", ".join(f"avg_{c} double" for c in schemas.WINDOW_AVG_INPUTS))
    assert [tuple(r) for r in R.baseline_anomalies(windows).collect()] == [("h", at(0), schemas.WINDOW_AVG_INPUTS[1], 9.0, 1.0, None)]


def test_correlation_counts_quiet_minutes_as_zero(spark):
    requests = [at(1)] * 4 + [at(4)] * 2 + [at(5.5)] + [None]
    busy = {"follows": {m: 10 + 3 * n for m, n in ((0, 50), (1, 4), (2, 0), (4, 2), (5, 1), (9, 70))}, "even": {1: 5, 2: 5}, "once": {1: 5}, "outside": {0: 1}, None: {1: 1, 4: 7}}
    samples = [(host, at(m + s), float(v)) for host, minutes in busy.items() for m, v in minutes.items() for s in (0, 0.5)] + [("even", at(3), None), ("even", None, 1.0)]
    typed = spark.createDataFrame(samples, "hostname string, event_time timestamp, cpu_usage_total double")
    seen = spark.createDataFrame([(t,) for t in requests], "ts timestamp")
    found = {r["hostname"]: tuple(r)[1:] for r in R.traffic_correlation(typed, seen).collect()}
    assert found["follows"] == (4, pytest.approx(1), pytest.approx(3)) and found["even"] == (2, None, pytest.approx(0))
    assert found["once"] == (1, None, None) and found[None] == (2, pytest.approx(-1), pytest.approx(-3)) and len(found) == 4
    assert R.traffic_correlation(typed, seen.where("false")).count() == 0


def test_alert_jobs_deliver_what_they_find(spark, data_dir, tmp_folder):
    sf = f"{data_dir}/sf0.001"
    for _ in range(2):
        alerts = metrics.disk_write_alerts(spark, sf, out=f"{tmp_folder}/disk").collect()
        bursts = access.not_found_bursts(spark, sf, out=f"{tmp_folder}/bursts").collect()
    published = [json.loads(r["value"])["key"] for r in spark.read.parquet(f"{tmp_folder}/disk/topic/filtered-metrics").collect()]
    assert sorted(published) == sorted([r["key"] for r in alerts] * 2) and alerts
    assert {r["key"] for r in spark.read.parquet(f"{tmp_folder}/disk/table").where("kind <> 'snapshot'").collect()} == {r["key"] for r in alerts}
    assert {r["key"] for r in spark.read.parquet(f"{tmp_folder}/bursts/table").where("kind <> 'snapshot'").collect()} == {r["key"] for r in bursts}


def test_message_tables_can_lie_in_kafka(spark):
    """No connector is installed here, so the attempt to use it is all that can be seen."""
    with pytest.raises(Exception, match="(?i)kafka"):
        metrics.metrics_flatten(spark, "kafka://broker:9092")


def test_repeats_are_dropped_across_restarts(spark, tmp_folder):
    """Made-up samples; a repeat comes in the same batch, in the next one, and after a restart."""
    def deliver(*messages):
        rows = [(offset, 0, at(offset), bytearray(value)) for offset, value in messages]
        spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA).repartition(3).write.mode("append").parquet(f"{tmp_folder}/metric_msgs.parquet")
        return sorted((r["msg_offset"], bytes(r["value"])) for r in jobs.stream_metrics_dedup(spark, tmp_folder, run=f"{tmp_folder}/run").collect())

    first = deliver((3, b'{"a":1}'), (1, b'{"a":1}'), (2, b'{"a": 1}'), (4, b"broken"), (5, b'{"a":1}'))
    assert first == [(1, b'{"a":1}'), (2, b'{"a": 1}')]
    assert deliver((6, b'{"a":1}'), (7, b"{}"), (8, b"{}")) == [*first, (7, b"{}")]
    assert deliver((9, b"{}")) == [*first, (7, b"{}")]
