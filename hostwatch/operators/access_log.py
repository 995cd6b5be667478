"""Parse combined-format web-server log lines.

``host ident user [time] "request" code size "referer" "agent"``, the last
two optional, single-space separated with nothing after. Quotes inside a
quoted field are backslash-escaped and kept as written. One anchored
regular expression runs once per line; its groups come back as one
delimited string that is split into columns, so a 20,000-character agent
costs one linear scan, not one per field.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import config
from hostwatch.functions.json import parse_once
from hostwatch.functions.time import format_utc, parse_zoned

_QUOTED = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
# Groups: host, ident, user, time, request, code, size, referer, agent.
LINE_PATTERN = r"^(\S+) (\S+) (\S+) \[([^\]]+)\] " + _QUOTED + r" (\S+) (\S+)(?: " + _QUOTED + " " + _QUOTED + r")?\z"
# Request: method, optionally path, optionally protocol.
REQUEST_PATTERN = r"^(\S+)(?: (\S+)(?: (\S+))?)?\z"
# A line can't hold a line feed, so one marks each group of a match.
_SEP = "\n"
_GROUPS = ["host", "ident", "user", "time", "request", "code", "size", "referer", "agent"]

PARSED_COLUMNS = ["host", "user", "method", "path", "code", "size", "referer", "agent", "time", "event_time"]


def _absent_to_null(c):
    return F.when((c == F.lit("-")) | (c == F.lit("")), F.lit(None).cast("string")).otherwise(c)


def _digits(c, dtype):
    return F.when(F.regexp_like(c, F.lit(r"^[0-9]+\z")), c.try_cast(dtype))


def parse_access_log(df: DataFrame, line_col: str = "line", keep=("file_path", "line_no"),
                     time_format: str = config.ACCESS_LOG_TIME_FORMAT) -> DataFrame:
    """Add ``matched`` and the parsed fields of each line; unmatched lines get NULL fields.

    ``-`` or empty fields are NULL; code (int) and size (bigint) are NULL
    unless digits; ``event_time`` is the bracketed time read with its own
    zone offset, NULL when it does not read.
    """
    replacement = "".join(f"{_SEP}${i + 1}" for i in range(len(_GROUPS)))
    rewritten = F.regexp_replace(F.col(line_col), F.lit(LINE_PATTERN), F.lit(replacement))
    staged = df.select(*keep, F.col(line_col), parse_once(rewritten).alias("_r"))
    parts = F.split(F.col("_r"), _SEP, -1)
    hit = F.size(parts) == F.lit(len(_GROUPS) + 1)
    groups = staged.select(*keep, F.col(line_col), F.coalesce(hit, F.lit(False)).alias("matched"),
                           *[F.when(hit, parts.getItem(i + 1)).alias("_" + g) for i, g in enumerate(_GROUPS)])
    request = F.col("_request")
    request_ok = F.regexp_like(request, F.lit(REQUEST_PATTERN)) | (request == F.lit(""))
    matched = F.col("matched") & F.coalesce(request_ok, F.lit(False))

    def field(c):
        return F.when(matched, _absent_to_null(c))

    out = groups.select(
        *keep, F.col(line_col), matched.alias("matched"),
        field(F.col("_host")).alias("host"),
        field(F.col("_user")).alias("user"),
        field(F.regexp_extract(request, REQUEST_PATTERN, 1)).alias("method"),
        field(F.regexp_extract(request, REQUEST_PATTERN, 2)).alias("path"),
        F.when(matched, _digits(F.col("_code"), "int")).alias("code"),
        F.when(matched, _digits(F.col("_size"), "bigint")).alias("size"),
        field(F.col("_referer")).alias("referer"),
        field(F.col("_agent")).alias("agent"),
        F.when(matched, F.col("_time")).alias("time"),
    )
    return out.withColumn("event_time", parse_zoned(F.col("time"), time_format))


def access_log_rejects(parsed: DataFrame, line_col: str = "line", keep=("file_path", "line_no")) -> DataFrame:
    """Lines that do not match (reason 'format') or whose time does not read ('time')."""
    reason = F.when(~F.col("matched"), F.lit("format")).when(F.col("event_time").isNull(), F.lit("time"))
    return parsed.select(*keep, reason.alias("reason"), F.col(line_col).alias("line")).where(F.col("reason").isNotNull())


def stamp_access(parsed: DataFrame, keep=("file_path", "line_no"), tag: str = config.ACCESS_TAG) -> DataFrame:
    """Readable lines as records stamped with ``timestamp`` (UTC ``yyyy/MM/dd HH:mm:ss``) and retagged."""
    good = parsed.where(F.col("matched") & F.col("event_time").isNotNull())
    return good.select(
        *keep, *PARSED_COLUMNS[:-1],
        format_utc(F.col("event_time"), config.PAYLOAD_TIME_FORMAT).alias("timestamp"),
        "event_time",
        F.lit(tag).alias("tag"),
    )


ACCESS_MESSAGE_FIELDS = ["host", "user", "method", "path", "code", "size", "referer", "agent", "time", "timestamp"]


def access_messages(stamped: DataFrame) -> DataFrame:
    """Stamped records as access-topic JSON messages (NULL fields omitted)."""
    return stamped.select(F.to_json(F.struct(*ACCESS_MESSAGE_FIELDS)).alias("value"))
