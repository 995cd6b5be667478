"""Sessions, gaps, incidents and the alert audit against plain Python."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hostwatch.operators import runs as R
from hostwatch.operators import decode as D
from hostwatch.plans import histories, metrics, tables
from hostwatch.sources.tables import read_table

DAY = datetime.datetime(2024, 2, 1)


def at(seconds):
    return DAY + datetime.timedelta(seconds=seconds)


def sessions(rows, pause=1800):
    clients = defaultdict(list)
    for host, agent, ts, path, code in rows:
        if host is not None and ts is not None:
            clients[host, agent].append((ts, path, code))
    for client, visits in clients.items():
        visits.sort(key=lambda v: v[0])
        run = []
        for visit in [*visits, None]:
            if run and (visit is None or (visit[0] - run[-1][0]).total_seconds() >= pause):
                yield (*client, run[0][0], run[-1][0], len(run), len({v[1] for v in run} - {None}), sum(v[2] == 404 for v in run))
                run = []
            run.append(visit)


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


def test_sessions_end_with_a_pause(spark):
    times = [0, 1799.999999, 3599.999999, 5400, 5400, 7199, 90000, 91799, 1800 * 60 - 1, 1800 * 60, 1800 * 60 + 1]
    rows = [("a", agent, at(t), path, 404 if i % 3 else None) for agent in ("x", None, "") for i, t in enumerate(times) for path in ("/p", "/P", None)]
    rows += [("b", "x", at(5), "/q", 200), (None, "x", at(5), "/q", 404), ("b", "x", None, "/q", 404)]
    access = spark.createDataFrame(rows, "host string, access_agent string, ts timestamp, access_path string, access_code int")
    found = R.client_sessions(access)
    assert found.columns == ["host", "access_agent", "session_start", "session_end", "requests", "paths", "not_found"]
    assert _sorted(found.collect()) == _sorted(sessions(rows))
    assert R.client_sessions(access.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_sessions_of_a_table(spark, data_dir, folder):
    access = D.access_flatten(read_table(spark, f"{data_dir}/{folder}", "access_msgs"), keep=())
    rows = access.select("host", "access_agent", "ts", "access_path", "access_code").collect()
    assert _sorted(histories.client_sessions(spark, f"{data_dir}/{folder}").collect()) == _sorted(sessions(rows))


def gaps(rows, longest=120):
    hosts = defaultdict(set)
    for host, time in rows:
        if time is not None:
            hosts[host].add(time)
    end = max((t for times in hosts.values() for t in times), default=None)
    for host, times in hosts.items():
        times = sorted(times)
        for seen, following in zip(times, [*times[1:], None]):
            if host is not None and ((following or end) - seen).total_seconds() > longest:
                yield host, seen, following, int(((following or end) - seen).total_seconds())


def test_gaps_within_and_across_slices(spark):
    rows = [("a", at(t)) for t in (0, 119, 239, 360, 360, 480, 601)] + [("b", at(0)), ("c", at(900)), ("d", at(780)), (None, at(0)), (None, at(900)), ("e", None)]
    typed = spark.createDataFrame(rows, "hostname string, event_time timestamp")
    found = _sorted(R.reporting_gaps(typed).collect())
    assert found == _sorted(gaps(rows)) and ("b", at(0), None, 900) in found and all(r[0] != "d" for r in found)
    assert R.reporting_gaps(typed.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_gaps_of_a_table(spark, data_dir, folder):
    typed = D.metrics_typed(read_table(spark, f"{data_dir}/{folder}", "metric_msgs"), keep=())
    rows = typed.select("hostname", "event_time").collect()
    assert _sorted(histories.host_reporting_gaps(spark, f"{data_dir}/{folder}").collect()) == _sorted(gaps(rows))


def test_incidents_join_windows_that_touch(spark):
    rows = [(host, at(60 * m), at(60 * m + 120), float(m)) for host in ("a", None) for m in (0, 1, 3, 6, 8, 20)] + [("b", at(0), at(120), None)]
    alerts = spark.createDataFrame(rows, "hostname string, window_start timestamp, window_end timestamp, avg_dsk_total_writ double")
    found = _sorted(R.alert_incidents(alerts).collect())
    expected = [(h, at(60 * a), at(60 * b), n, peak) for h in ("a", None) for a, b, n, peak in ((0, 5, 3, 3.0), (6, 10, 2, 8.0), (20, 22, 1, 20.0))]
    assert found == _sorted([*expected, ("b", at(0), at(120), 1, None)])


def test_incidents_hold_every_alert(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    incidents = histories.disk_alert_incidents(spark, sf)
    assert incidents.agg(F.sum("alert_windows")).first()[0] == metrics.disk_write_alerts(spark, sf).count()


def test_audit_statuses(spark):
    published = spark.createDataFrame([("valid", 9.0), ("stale", 9.0), ("null", None), ("gone", 9.0)], "key string, avg_dsk_total_writ double")
    windows = spark.createDataFrame([("valid", 5.0), ("stale", 4.0), ("null", None), ("new", 5.0), ("calm", 1.0)], "key string, avg_dsk_total_writ double")
    found = R.audit_alerts(published, windows, 4).collect()
    assert {r["key"]: tuple(r)[1:] for r in found} == {
        "valid": ("valid", 9.0, 5.0), "stale": ("stale", 9.0, 4.0), "null": ("stale", None, None), "gone": ("no_samples", 9.0, None), "new": ("missing", None, 5.0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_audit_covers_published_and_current_alerts(spark, data_dir, folder):
    sf = f"{data_dir}/{folder}"
    found = {r["key"]: r for r in histories.alert_topic_audit(spark, sf).collect()}
    published = {r["key"] for r in tables.alert_latest_by_key(spark, sf).collect()}
    current = {r["key"] for r in metrics.disk_write_alerts(spark, sf).collect()}
    assert set(found) == published | current
    assert {k for k, r in found.items() if r["status"] == "missing"} == current - published
    assert {k for k, r in found.items() if r["status"] == "valid"} == current & published
