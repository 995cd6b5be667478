"""Edge cases of decoding, parsing and routing; all payloads and log lines here are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hostwatch.functions.json import decode_json, is_json_object, set_json_field
from hostwatch.operators.access_log import parse_access_log
from hostwatch.plans import tables
from hostwatch.sources.logs import read_log_files
from hostwatch.streaming.jobs import closed_bursts


@pytest.mark.parametrize("payload, host", [
    ('{"hostname" : 0.500}', "0.500"),
    ('{"hostname":"h"}', "h"),
    ('  {"hostname":"h"}\n', "h"),
    ('{"hostname":"h"} trailing', None),
    ('{"hostname":"h"}]', None),
    ('{"hostname":"h"}{"hostname":"i"}', None),
    ('{"hostname":"h"},{"hostname":"i"}', None),
    ("{'hostname':'h'}", None),
    ('{"hostname":NaN}', None),
    ('[{"hostname":"h"}]', None),
    ("", None),
])
def test_only_whole_objects_decode(spark, payload, host):
    row = spark.createDataFrame([(payload,)], "t string").select(
        decode_json(F.col("t"), "hostname string").getField("hostname").alias("host"), is_json_object(F.col("t")).alias("valid")).first()
    assert (row.host, row.valid) == (host, host is not None)


def test_replacing_a_field_keeps_other_numbers(spark):
    record = '{"a":0.000,"hostname":"old","b":[1.50,{"c":1234567890123456789012345678901234567890123}],"d":"2.0"}'
    out = spark.createDataFrame([(record,)], "t string").select(set_json_field(F.col("t"), "hostname", F.lit("new")).alias("v")).first().v
    for part in ('"hostname":"new"', '"a":0.000', "1.50", "1234567890123456789012345678901234567890123", '"d":"2.0"'):
        assert part in out
    assert "old" not in out


def test_log_lines_match_to_their_very_end(spark):
    line = '1.2.3.4 - - [01/Feb/2024:08:59:59 +0900] "GET / HTTP/1.1" 200 5 "-" "agent\u0001x"'
    rows = parse_access_log(spark.createDataFrame([("f", 1, line), ("f", 2, line + "\r")], "file_path string, line_no long, line string"))
    found = {r.line_no: (r.matched, r.agent) for r in rows.collect()}
    assert found == {1: (True, "agent\u0001x"), 2: (False, None)}


def test_a_blank_last_line_counts(spark, tmp_path):
    (tmp_path / "x.log").write_text("a\n\n")
    assert [r.line for r in read_log_files(spark, str(tmp_path)).orderBy("line_no").collect()] == ["a", ""]


def _access(spark, rows):
    return spark.createDataFrame(rows, "t string, host string, code string, path string, agent string").select(
        F.to_json(F.struct(F.col("t").alias("timestamp"), "host", "code", "path", "agent")).cast("binary").alias("value"))


def test_other_traffic_closes_a_burst(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    _access(spark, [("2024/02/01 10:00:10", "h", "404", "/x", "a")] * 3 + [("2024/02/01 10:30:00", "h", "200", "/x", "a")]).write.parquet(source)
    query = (closed_bursts(spark.readStream.schema("value binary").parquet(source)).writeStream.format("parquet")
             .option("checkpointLocation", str(tmp_path / "c")).option("path", out).trigger(availableNow=True).start())
    query.awaitTermination()
    row = spark.read.parquet(out).collect()
    assert [(r.host, r["count"], r.access_code) for r in row] == [("h", 3, 404)]


def test_bursts_with_alike_joined_keys_stay_apart(spark, tmp_path):
    start = datetime(2024, 2, 1)
    rows = [("h", start, start, 404, path, agent, 3, "same") for path, agent in (("/a_b", "c"), ("/a", "b_c"), ("/a", None), (None, "/a"))]
    bursts = spark.createDataFrame(rows, "host string, window_start timestamp, window_end timestamp, access_code int, "
                                         "access_path string, access_agent string, count long, key string")
    assert tables.upsert_bursts(spark, bursts, str(tmp_path / "t"), key=tables.WIDE_KEY).current().count() == 4
