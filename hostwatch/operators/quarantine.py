"""Reject checks for topic messages: the first failing reason per message.

Good rows continue unchanged; rejected ones keep their raw payload so they
can be inspected and replayed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.functions.casts import to_int
from hostwatch.functions.json import decode_json, is_json_object, parse_once, payload_text
from hostwatch.functions.time import parse_utc

_REJECT_COLUMNS = ["msg_partition", "msg_offset", "reason", "value"]


def _first_reason(checks):
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def metric_reject_reason(df: DataFrame, time_format: str = config.PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Add ``reason``: 'payload', 'hostname' or 'time' for unusable metric messages, else NULL."""
    text = payload_text(F.col("value"))
    schema = "`hostname` string, `@timestamp` string"
    parsed = df.withColumn("_valid", parse_once(is_json_object(text))).withColumn("_m", parse_once(decode_json(text, schema, exact_numbers=False)))
    host = F.col("_m.hostname")
    stamp = F.col("_m").getField("@timestamp")
    reason = _first_reason([
        ("payload", ~F.col("_valid")),
        ("hostname", host.isNull() | (host == F.lit(""))),
        ("time", parse_utc(stamp, time_format).isNull()),
    ])
    return parsed.withColumn("reason", reason).drop("_valid", "_m")


def metric_payload_rejects(df: DataFrame) -> DataFrame:
    """Metric messages that cannot feed the alerts, with the first failing reason."""
    return metric_reject_reason(df).where(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS)


def access_reject_reason(df: DataFrame, time_format: str = config.PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Add ``reason``: 'payload', 'time' or 'code' for unusable access messages, else NULL."""
    text = payload_text(F.col("value"))
    parsed = df.withColumn("_valid", parse_once(is_json_object(text))).withColumn("_a", parse_once(decode_json(text, schemas.ACCESS_SCHEMA, exact_numbers=False)))
    reason = _first_reason([
        ("payload", ~F.col("_valid")),
        ("time", parse_utc(F.col("_a.timestamp"), time_format).isNull()),
        ("code", to_int(F.col("_a.code")).isNull()),
    ])
    return parsed.withColumn("reason", reason).drop("_valid", "_a")


def access_payload_rejects(df: DataFrame) -> DataFrame:
    """Access messages whose payload, time or status code the burst alerts cannot use."""
    return access_reject_reason(df).where(F.col("reason").isNotNull()).select(*_REJECT_COLUMNS)
