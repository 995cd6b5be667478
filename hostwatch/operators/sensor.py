"""Parse JSON-lines sensor logs, drop empty events, quarantine bad lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import config
from hostwatch.functions.json import decode_json, is_json_object, parse_once
from hostwatch.functions.time import parse_utc

_FIELDS = "`date` string, `main` string, `reading` string"


def parse_sensor_lines(df: DataFrame, time_key: str = "date", time_format: str = config.PAYLOAD_TIME_FORMAT,
                       keep=("file_path", "line_no")) -> DataFrame:
    """Every line with ``valid`` (one JSON object), text of date, main and reading, and ``event_time``.

    The raw line is kept so unknown fields survive; values are not trimmed
    or case-folded, and a JSON number keeps its own text.
    """
    valid = is_json_object(F.col("line"))
    schema = _FIELDS if time_key == "date" else f"`{time_key}` string, `main` string, `reading` string"
    staged = df.select(*keep, "line", parse_once(valid).alias("valid"), parse_once(decode_json(F.col("line"), schema)).alias("_j"))
    out = staged.select(
        *keep, "valid",
        F.col("_j").getField(time_key).alias("date"),
        F.col("_j.main").alias("main"),
        F.col("_j.reading").alias("reading"),
        "line",
    )
    return out.withColumn("event_time", F.when(F.col("valid"), parse_utc(F.col("date"), time_format)))


def sensor_parse(parsed: DataFrame, keep=("file_path", "line_no")) -> DataFrame:
    """Lines that are JSON objects, as parsed records."""
    return parsed.where("valid").select(*keep, "event_time", "date", "main", "reading", "line")


def exclude_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Drop rows whose ``col`` matches ``pattern``; a missing or NULL value counts as empty text."""
    return df.where(~F.regexp_like(F.coalesce(F.col(col), F.lit("")), F.lit(pattern)))


def keep_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose ``col`` contains a match of ``pattern``; NULL never matches."""
    return df.where(F.coalesce(F.regexp_like(F.col(col), F.lit(pattern)), F.lit(False)))


def sensor_ingest(parsed: DataFrame, keep=("file_path", "line_no")) -> DataFrame:
    """Publishable sensor records: valid JSON, readable date, non-empty ``main``.

    ``value`` is the record as received, every field kept.
    """
    good = parsed.where(F.col("valid") & F.col("event_time").isNotNull())
    kept = exclude_matching(good, "main", r"^\z")
    return kept.select(*keep, "event_time", "main", F.col("line").alias("value"))


def sensor_line_rejects(parsed: DataFrame, keep=("file_path", "line_no")) -> DataFrame:
    """Lines that are not one JSON object ('format') or lack a readable date ('time')."""
    reason = F.when(~F.col("valid"), F.lit("format")).when(F.col("event_time").isNull(), F.lit("time"))
    return parsed.select(*keep, reason.alias("reason"), "line").where(F.col("reason").isNotNull())
