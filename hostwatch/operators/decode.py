"""Decode topic messages into flat rows.

All functions take a DataFrame with a binary ``value`` column (a topic
source or a table of messages) and keep any other columns listed in
``keep`` (such as ``msg_partition`` and ``msg_offset``). Decoding is a
narrow projection: no shuffle, fully inside whole-stage code generation
except the JSON parse itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.functions.casts import to_float, to_int
from hostwatch.functions.json import decode_json, parse_once, payload_text
from hostwatch.functions.time import format_utc, parse_utc


_PARSED = "_payload"


def _decoded(df: DataFrame, keep, schema, exact_numbers: bool = True) -> DataFrame:
    # The decoded struct is its own column, so the optimizer evaluates the
    # parse once per row instead of once per extracted field.
    return df.select(*keep, parse_once(decode_json(payload_text(F.col("value")), schema, exact_numbers)).alias(_PARSED))


def _metric_columns(parsed: Column, leaves=None):
    cols = [parsed.getField("hostname").alias("hostname"), parsed.getField("@timestamp").alias("time")]
    for group, prefix, names in schemas.METRIC_GROUPS:
        for leaf in names:
            name = f"{prefix}_{leaf}"
            if leaves is None or name in leaves:
                cols.append(parsed.getField("dstat").getField(group).getField(leaf).alias(name))
    return cols


def metrics_flatten(df: DataFrame, keep=("msg_partition", "msg_offset")) -> DataFrame:
    """Metrics messages as ``hostname``, ``time`` and 18 leaf columns, all text as sent."""
    decoded = _decoded(df, keep, schemas.metrics_schema())
    return decoded.select(*keep, *_metric_columns(F.col(_PARSED)))


def metrics_typed(df: DataFrame, keep=("msg_partition", "msg_offset"), float_type: str = "float",
                  time_format: str = config.PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Metrics messages as typed rows: event time, eight float metrics and CPU busy total.

    Only the fields needed are declared to the JSON parser. ``cpu_usage_total``
    adds usr, sys, wai, hiq and siq in ``float_type``; one NULL part makes it
    NULL. Idle time is excluded.
    """
    decoded = _decoded(df, keep, schemas.metrics_schema(schemas.METRIC_TYPED_COLUMNS))
    flat = decoded.select(*keep, *_metric_columns(F.col(_PARSED), schemas.METRIC_TYPED_COLUMNS))
    return typed_from_flat(flat, keep=keep, float_type=float_type, time_format=time_format)


def typed_from_flat(flat: DataFrame, keep=("msg_partition", "msg_offset"), float_type: str = "float",
                    time_format: str = config.PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Typed metric rows from already flattened text columns (topic or archive)."""
    typed = [to_float(F.col(c), float_type).alias(c) for c in schemas.METRIC_TYPED_COLUMNS]
    out = flat.select(*keep, "hostname", "time", parse_utc(F.col("time"), time_format).alias("event_time"), *typed)
    total = None
    for part in schemas.CPU_BUSY_PARTS:
        total = F.col(part) if total is None else total + F.col(part)
    return out.withColumn("cpu_usage_total", total)


def access_flatten(df: DataFrame, keep=("msg_partition", "msg_offset"),
                   time_format: str = config.PAYLOAD_TIME_FORMAT) -> DataFrame:
    """Access messages with fields renamed ``access_*``, int code and size, and event time ``ts``."""
    a = F.col(_PARSED)
    return _decoded(df, keep, schemas.ACCESS_SCHEMA).select(
        *keep,
        a.getField("host").alias("host"),
        a.getField("timestamp").alias("time"),
        a.getField("user").alias("access_user"),
        a.getField("method").alias("access_method"),
        a.getField("path").alias("access_path"),
        to_int(a.getField("code")).alias("access_code"),
        to_int(a.getField("size")).alias("access_size"),
        a.getField("referer").alias("access_referer"),
        a.getField("agent").alias("access_agent"),
    ).withColumn("ts", parse_utc(F.col("time"), time_format))


def alert_flatten(df: DataFrame, keep=("msg_partition", "msg_offset")) -> DataFrame:
    """Alert messages as their eight text fields."""
    a = F.col(_PARSED)
    return _decoded(df, keep, schemas.ALERT_SCHEMA).select(*keep, *[a.getField(f).alias(f) for f in schemas.ALERT_FIELDS])


def with_month(df: DataFrame, time_col: str, parse_format: str) -> DataFrame:
    """Prepend ``month`` (``yyyyMM``) and append ``ts`` (``yyyy-MM-dd HH:mm:ss``) from ``time_col``.

    Both are NULL when the text does not parse; archives then file the row
    under the default partition.
    """
    instant = parse_utc(F.col(time_col), parse_format)
    return df.select(
        format_utc(instant, config.MONTH_FORMAT).alias("month"),
        *df.columns,
        format_utc(instant, config.WINDOW_TIME_FORMAT).alias("ts"),
    )


def metrics_archive_rows(df: DataFrame) -> DataFrame:
    """Metrics messages as archive rows: month, 20 flattened text columns, ts."""
    flat = metrics_flatten(df, keep=())
    return with_month(flat, "time", config.PAYLOAD_TIME_FORMAT)


def alert_archive_rows(df: DataFrame, keep=()) -> DataFrame:
    """Alert messages as archive rows: month, seven text fields (no key), ts."""
    flat = alert_flatten(df, keep=keep).drop("key")
    return with_month(flat, "window_start", config.WINDOW_TIME_FORMAT)


def metric_messages(flat: DataFrame) -> DataFrame:
    """Flat metric rows as messages: ``value`` is the nested JSON of the metrics topic, with all text as it is and NULLs omitted.

    Rows without any field, which payloads that did not decode leave, are left out.
    """
    groups = [F.struct(*[F.col(f"{prefix}_{leaf}").alias(leaf) for leaf in leaves]).alias(group) for group, prefix, leaves in schemas.METRIC_GROUPS]
    value = F.to_json(F.struct("hostname", F.col("time").alias("@timestamp"), F.struct(*groups).alias("dstat")))
    return flat.where(F.coalesce(*schemas.METRIC_FLAT_COLUMNS).isNotNull()).select(value.alias("value"))
