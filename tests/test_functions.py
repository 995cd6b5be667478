"""Column functions: JSON decoding, strict times, guarded casts, tags, record stamping."""

import datetime
import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.functions.casts import to_float, to_int
from hostwatch.functions.json import decode_json, is_json_object, quote_bare_numbers, set_json_field
from hostwatch.functions.time import format_utc, parse_utc, utc_date, utc_hour

SCHEMA = T.StructType([
    T.StructField("a", T.StringType()),
    T.StructField("g", T.StructType([T.StructField("u", T.StringType()), T.StructField("v", T.StringType())])),
])


def _one(spark, col, rows, schema="s string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(col).collect()]


def test_bare_numbers_keep_their_text(spark):
    rows = ['{"a": 0.000, "g": {"u": 3127675143.0, "v": "x: 12, y"}}', '{"a": 1.2E7,"g":{"u":-5,"v":2.50}}',
            '{"a": "he said \\"k\\": 12", "g": {"u": [1, 2.50], "v": true}}']
    out = _one(spark, decode_json(F.col("s"), SCHEMA), rows)
    assert out[0]["a"] == "0.000" and out[0]["g"]["u"] == "3127675143.0" and out[0]["g"]["v"] == "x: 12, y"
    assert out[1]["a"] == "1.2E7" and out[1]["g"]["u"] == "-5" and out[1]["g"]["v"] == "2.50"
    assert out[2]["a"] == 'he said "k": 12' and out[2]["g"]["v"] == "true"


def test_quoting_never_touches_strings(spark):
    text = '{"p": "/q?x=\\"\\": 5", "n": 7}'
    assert _one(spark, quote_bare_numbers(F.col("s")), [text])[0] == '{"p": "/q?x=\\"\\": 5", "n": "7"}'


def test_invalid_payloads_give_null_fields(spark):
    bad = ['{"a": "x", "g": {"u": 1}, "n": ', "﻿{\"a\": \"x\"}", '[{"a": "x"}]', '"str"', "", None, "{bad"]
    for row in _one(spark, decode_json(F.col("s"), SCHEMA), bad):
        assert row is None or (row["a"] is None and row["g"] is None)
    assert _one(spark, is_json_object(F.col("s")), bad) == [False] * len(bad)
    assert _one(spark, is_json_object(F.col("s")), ['{"a": 1}', " {} "]) == [True, True]


def test_group_that_is_not_an_object_is_null_and_siblings_kept(spark):
    row = _one(spark, decode_json(F.col("s"), SCHEMA), ['{"a": "kept", "g": [1, 2]}'])[0]
    assert row["a"] == "kept" and row["g"] is None


def test_strict_utc_time_parsing(spark):
    rows = ["2026/03/31 18:00:00", "2026/02/30 01:02:03", "2024/1/5 1:02:03", "2026/03/31 18:00:00x", " 2026/03/31 18:00:00",
            "2026-03-31 18:00:00", "x", None]
    out = _one(spark, parse_utc(F.col("s"), "yyyy/MM/dd HH:mm:ss"), rows)
    assert out[0] == datetime.datetime(2026, 3, 31, 18, 0)
    assert out[1:] == [None] * (len(rows) - 1)


def test_utc_rendering_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026/03/31 23:59:59",)], "s string")
        ts = parse_utc(F.col("s"), "yyyy/MM/dd HH:mm:ss")
        row = df.select(format_utc(ts, "yyyy-MM-dd HH:mm:ss"), utc_date(ts).cast("string"),
                        format_utc(utc_hour(ts), "HH:mm")).first()
        assert tuple(row) == ("2026-03-31 23:59:59", "2026-03-31", "23:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_guarded_casts(spark):
    floats = _one(spark, to_float(F.col("s")), ["1.5", "1.2E7", "abc", "", "NaN", "Infinity", "3.5f", "16777217", None])
    assert floats == [1.5, 12000000.0, None, None, None, None, None, 16777216.0, None]
    ints = _one(spark, to_int(F.col("s")), ["404", "12.5", "-", "3000000000", None])
    assert ints == [404, None, None, None, None]


def test_set_json_field_adds_or_replaces(spark):
    rows = ['{"a": 0.000, "d": {"x": [1, 2.50]}}', '{}', '{"a": 1, "f": "old"}', "not json"]
    out = _one(spark, set_json_field(F.col("s"), "f", F.lit("2026/03/31 18:00:00")), rows)
    assert out[0].startswith('{"f":"2026/03/31 18:00:00",') and '"a": 0.000' in out[0]
    assert json.loads(out[1]) == {"f": "2026/03/31 18:00:00"}
    assert json.loads(out[2]) == {"a": 1, "f": "2026/03/31 18:00:00"}
    assert out[3] is None
