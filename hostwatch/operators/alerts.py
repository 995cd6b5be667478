"""Threshold alerts over windowed metrics and access counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch import config, schemas
from hostwatch.functions.time import format_utc
from hostwatch.operators.windows import window_avg, window_count


def above(df: DataFrame, col: str, threshold) -> DataFrame:
    """Rows whose ``col`` is strictly greater than ``threshold``; NULL never passes."""
    return df.where(F.col(col) > F.lit(threshold))


def with_key(df: DataFrame, *cols, out: str = "key", sep: str = "_") -> DataFrame:
    """Append ``key``: the columns joined by ``sep``, NULLs skipped, timestamps as UTC text."""
    parts = []
    for c in cols:
        field = df.schema[c].dataType.typeName() if c in df.columns else None
        if field in ("timestamp", "timestamp_ntz"):
            parts.append(format_utc(F.col(c), config.WINDOW_TIME_FORMAT))
        else:
            parts.append(F.col(c).cast("string"))
    return df.withColumn(out, F.concat_ws(sep, *parts))


def metrics_window_avg(typed: DataFrame, size: str = config.METRIC_WINDOW, slide: str = config.METRIC_SLIDE,
                       lateness: str | None = None, time_col: str = "event_time") -> DataFrame:
    """Mean CPU busy total, disk write, disk read and memory used per host and sliding window."""
    base = typed.select(time_col, "hostname", *schemas.WINDOW_AVG_INPUTS)
    return window_avg(base, time_col, ["hostname"], schemas.WINDOW_AVG_INPUTS, size, slide, lateness)


def metric_alerts(typed: DataFrame, metric: str = "avg_dsk_total_writ", threshold=config.DISK_WRITE_THRESHOLD,
                  lateness: str | None = None, time_col: str = "event_time") -> DataFrame:
    """Host windows whose mean ``metric`` exceeds ``threshold``, keyed by host and window start."""
    avgs = metrics_window_avg(typed, lateness=lateness, time_col=time_col)
    return with_key(above(avgs, metric, threshold), "hostname", "window_start")


def disk_write_alerts(typed: DataFrame, threshold=config.DISK_WRITE_THRESHOLD, lateness: str | None = None) -> DataFrame:
    """Host windows with mean disk write above one million (by default)."""
    return metric_alerts(typed, "avg_dsk_total_writ", threshold, lateness)


def cpu_alerts(typed: DataFrame, threshold=config.CPU_THRESHOLD, lateness: str | None = None) -> DataFrame:
    """Host windows with mean CPU busy share above 50 (by default)."""
    return metric_alerts(typed, "avg_cpu_usage_total", threshold, lateness)


ACCESS_GROUP = ["host", "access_code", "access_path", "access_agent"]


def access_window_counts(access: DataFrame, size: str = config.ACCESS_WINDOW, lateness: str | None = None,
                         time_col: str = "ts") -> DataFrame:
    """Requests per tumbling minute, client host, status code, path and agent."""
    base = access.select(time_col, *ACCESS_GROUP)
    counts = window_count(base, time_col, ACCESS_GROUP, size, lateness)
    return counts.select("host", "window_start", "window_end", "access_code", "access_path", "access_agent", "count")


def status_bursts(access: DataFrame, status: int = config.BURST_STATUS, threshold: int = config.BURST_THRESHOLD,
                  lateness: str | None = None, time_col: str = "ts", key_cols=("host", "window_start")) -> DataFrame:
    """Groups with more than ``threshold`` responses of ``status`` in one minute.

    The status filter is applied before the aggregate: only matching rows
    are shuffled, and in a stream only they advance the watermark.
    """
    matching = access.where(F.col("access_code") == F.lit(status))
    counts = access_window_counts(matching, lateness=lateness, time_col=time_col)
    return with_key(above(counts, "count", threshold), *key_cols)


def stringify(df: DataFrame, fmt: str = config.WINDOW_TIME_FORMAT) -> DataFrame:
    """Every column as text; timestamps as UTC ``yyyy-MM-dd HH:mm:ss``, numbers as Spark renders them."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            cols.append(format_utc(F.col(f.name), fmt).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)
