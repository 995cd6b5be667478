"""Raw log parsing, sensor lines and collector routing."""

import datetime
import json
import re


from hostwatch import schemas
from hostwatch.operators import access_log as AL
from hostwatch.operators import sensor as SN
from hostwatch.plans import ingest

# Log lines below are made up for the test.
LONG_AGENT = "x" * 20000
LINES = [
    '192.0.2.1 - - [01/Feb/2024:08:59:59 +0900] "GET /missing HTTP/1.1" 404 209 "-" "agent-a"',
    '192.0.2.2 - bob [31/Mar/2026:18:15:31 -0500] "POST /a?b=c HTTP/2.0" 200 - "http://r" "say \\"hi\\""',
    '192.0.2.3 - - [01/Apr/2026:00:00:00 +0000] "-" 408 0',
    '192.0.2.4 - - [01/Apr/2026:00:00:00 +0000] "GET / HTTP/1.1 extra" 200 1 "-" "-"',
    '192.0.2.5 - - [32/Apr/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "-"',
    '192.0.2.6 - - [01/Apr/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "' + LONG_AGENT + '"',
    "",
    '192.0.2.7 - - [01/Apr/2026:00:00:00 +0000] "GET / HTTP/1.1" 200',
    '192.0.2.8 - - [01/Apr/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a" trailing',
]


def _lines(spark, lines):
    return spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string")


def test_access_log_fields(spark):
    rows = {r.line_no: r for r in AL.parse_access_log(_lines(spark, LINES)).collect()}
    r = rows[1]
    assert (r.host, r.user, r.method, r.path, r.code, r.size, r.referer, r.agent) == \
        ("192.0.2.1", None, "GET", "/missing", 404, 209, None, "agent-a")
    assert r.event_time == datetime.datetime(2024, 1, 31, 23, 59, 59)
    assert rows[2].size is None and rows[2].agent == 'say \\"hi\\"' and rows[2].user == "bob"
    assert rows[2].event_time == datetime.datetime(2026, 3, 31, 23, 15, 31)
    assert rows[3].matched and rows[3].method is None and rows[3].code == 408 and rows[3].agent is None
    assert not rows[4].matched and rows[4].host is None
    assert rows[5].matched and rows[5].event_time is None
    assert rows[6].agent == LONG_AGENT
    assert not rows[7].matched and not rows[8].matched and not rows[9].matched


def test_access_log_rejects_and_stamp(spark):
    parsed = AL.parse_access_log(_lines(spark, LINES))
    rejects = {r.line_no: r.reason for r in AL.access_log_rejects(parsed).collect()}
    assert rejects == {4: "format", 5: "time", 7: "format", 8: "format", 9: "format"}
    stamped = {r.line_no: r for r in AL.stamp_access(parsed).collect()}
    assert stamped[1].timestamp == "2024/01/31 23:59:59" and stamped[1].tag == "apache.access.full"
    msg = json.loads(AL.access_messages(AL.stamp_access(parsed)).first().value)
    assert msg["timestamp"] == "2024/01/31 23:59:59" and "user" not in msg


def test_access_log_matches_python_regex_on_odd_lines(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/access_lines.parquet")
    pattern = re.compile(r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "((?:[^"\\]|\\.)*)" (\S+) (\S+)(?: "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?$')
    request = re.compile(r"^(\S+)(?: (\S+)(?: (\S+))?)?$")
    got = {(r.file_path, r.line_no, r.line): r for r in AL.parse_access_log(lines).collect()}
    for (path, no, line), r in got.items():
        m = pattern.match(line)
        ok = bool(m) and (m.group(5) == "" or bool(request.match(m.group(5))))
        assert r.matched == ok, line[:120]
        if ok:
            host = m.group(1)
            assert r.host == (None if host in ("-", "") else host)
            assert r.code == (int(m.group(6)) if m.group(6).isdigit() and int(m.group(6)) < 2**31 else None)
            assert r.agent == (None if (m.group(9) or "") in ("-", "") else m.group(9))


SENSOR = ['{"date": "2026/03/31 19:05:07", "main": "click", "reading": 5.30, "x": {"y": [1]}}',
          '{"date": "2026/03/31 19:05:08", "main": "", "reading": 1}',
          '{"date": "2026/03/31 19:05:09", "reading": 1}',
          '{"date": "2026/02/30 19:05:09", "main": "view"}',
          '{"date": "2026/03/31 19:05:10", "main": " CLICK "',
          "   ",
          '{"date": "2026/03/31 19:05:11", "main": null, "reading": "7"}']


def test_sensor_parse_ingest_and_rejects(spark):
    parsed = SN.parse_sensor_lines(_lines(spark, SENSOR))
    rows = {r.line_no: r for r in SN.sensor_parse(parsed).collect()}
    assert set(rows) == {1, 2, 3, 4, 7}
    assert rows[1].reading == "5.30" and rows[1].event_time == datetime.datetime(2026, 3, 31, 19, 5, 7)
    assert rows[7].main is None and rows[7].reading == "7"
    kept = SN.sensor_ingest(parsed).collect()
    assert [r.line_no for r in kept] == [1] and kept[0].value == SENSOR[0]
    rejects = {r.line_no: r.reason for r in SN.sensor_line_rejects(parsed).collect()}
    assert rejects == {4: "time", 5: "format", 6: "format"}
    matched = SN.keep_matching(SN.sensor_parse(parsed), "main", "^(click|view)$").collect()
    assert [r.line_no for r in matched] == [1, 4]


def _records(spark, rows):
    return spark.createDataFrame([(t, datetime.datetime(2026, 4, 1, 0, 0, 1, 500000), r) for t, r in rows],
                                 "tag string, event_time timestamp, record string")


def test_dispatch_delivers_each_record_once(spark, tmp_folder):
    """Made-up collector records for every kind of destination."""
    tags = ["td.db.table", "td.db", "debug.x", "sample.a.b", "sensor.data", "sensor.resource", "apache.test", "apache.test.full", "other"]
    rows = [(tag, datetime.datetime(2024, 2, 1), json.dumps({"main": "m", "tag": tag})) for tag in tags]
    spark.createDataFrame(rows, schemas.COLLECTOR_SCHEMA).write.parquet(f"{tmp_folder}/collector_records.parquet")
    found = {r["tag"]: r["destination"] for r in ingest.collector_dispatch(spark, tmp_folder, f"{tmp_folder}/out").collect()}
    assert found["td.db.table"] == "tdlog" and "td.db" not in found and "other" not in found and len(found) == 7
    kept = spark.read.json(f"{tmp_folder}/out/records").collect()
    assert sorted((r["destination"], json.loads(r["record"])["tag"]) for r in kept) == [
        ("file", "apache.test.full"), ("file", "sample.a.b"), ("stdout", "debug.x"), ("tdlog", "td.db.table")]
    assert spark.read.parquet(f"{tmp_folder}/out/topic").count() == 3
