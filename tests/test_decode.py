"""Message decoding checked against a plain-Python decoder on the odd tables."""

from hostwatch import schemas
from hostwatch.operators import decode as D
from tests import brute


def _messages(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/odd/{name}.parquet")


def test_metrics_flatten_matches_python_decoder(spark, data_dir):
    msgs = _messages(spark, data_dir, "metric_msgs")
    got = {(r.msg_partition, r.msg_offset): r.asDict() for r in D.metrics_flatten(msgs).collect()}
    raw = msgs.select("msg_partition", "msg_offset", "value").collect()
    assert len(got) == len({(r.msg_partition, r.msg_offset) for r in raw})
    mismatches = []
    for r in raw:
        exp = brute.metrics_flat(r.value)
        row = got[(r.msg_partition, r.msg_offset)]
        for col in schemas.METRIC_FLAT_COLUMNS:
            if row[col] != exp[col]:
                mismatches.append((r.msg_offset, col, row[col], exp[col]))
    assert not mismatches, mismatches[:5]


def test_metrics_typed_matches_python(spark, data_dir):
    msgs = _messages(spark, data_dir, "metric_msgs")
    typed = {(r.msg_partition, r.msg_offset): r for r in D.metrics_typed(msgs).collect()}
    for r in msgs.select("msg_partition", "msg_offset", "value").collect():
        flat = brute.metrics_flat(r.value)
        row = typed[(r.msg_partition, r.msg_offset)]
        assert row.event_time == brute.strict_time(flat["time"])
        parts = [brute.to_float32(flat[c]) for c in schemas.CPU_BUSY_PARTS]
        for c in schemas.METRIC_TYPED_COLUMNS:
            assert getattr(row, c) == brute.to_float32(flat[c]), (c, flat[c])
        if any(p is None for p in parts):
            assert row.cpu_usage_total is None
        else:
            import numpy as np
            total = np.float32(parts[0])
            for p in parts[1:]:
                total = np.float32(total + np.float32(p))
            assert row.cpu_usage_total == float(total)


def test_access_flatten_codes_and_sizes(spark, data_dir):
    msgs = _messages(spark, data_dir, "access_msgs")
    for r in D.access_flatten(msgs).join(msgs, ["msg_partition", "msg_offset"]).collect():
        obj = brute.parse_object(r.value) or {}
        for field, col in [("code", "access_code"), ("size", "access_size")]:
            text = brute.leaf_text(obj.get(field))
            exp = None
            if text is not None and text.strip().lstrip("+-").isdigit():
                v = int(text.strip())
                exp = v if -2**31 <= v < 2**31 else None
            assert getattr(r, col) == exp, (field, text)
        assert r.ts == brute.strict_time(brute.leaf_text(obj.get("timestamp")))


def test_alert_archive_rows_month_and_ts(spark, data_dir):
    rows = D.alert_archive_rows(_messages(spark, data_dir, "alert_msgs")).collect()
    for r in rows:
        t = brute.strict_time(r.window_start, "%Y-%m-%d %H:%M:%S")
        assert r.ts == (t.strftime("%Y-%m-%d %H:%M:%S") if t else None)
        assert r.month == (t.strftime("%Y%m") if t else None)
