"""Event-time window aggregations shared by batch and streaming jobs.

Windows are half-open and aligned to the epoch grid. Spark plans these as
a partial hash aggregate before the shuffle and a final one after it, so a
host or client that sends a third of all rows still sends only one partial
row per window and task across the network.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def duration_micros(text: str) -> int:
    """``'2 minutes'`` as microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour|day)s?\s*", text)
    if not m:
        raise ValueError(f"unsupported duration {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


class _Grouping:
    """Window assignment: ``window()`` for streams, arithmetic for batch tables.

    Streams need ``window()`` so the watermark can close state. In a batch
    plan ``window()`` adds an ``isnotnull(time)`` filter that the optimizer
    pushes below the decoding projection, which parses every payload a
    second time; computing the epoch-aligned window starts directly keeps
    a single parse and drops rows without a time after the aggregate.
    """

    def __init__(self, df: DataFrame, time_col: str, keys, size: str, slide: str | None, lateness: str | None):
        self.keys = list(keys)
        size_us = duration_micros(size)
        slide_us = duration_micros(slide or size)
        self.streaming = df.isStreaming or size_us % slide_us != 0
        if self.streaming:
            if lateness:
                df = df.withWatermark(time_col, lateness)
            self.grouped = df.groupBy(F.window(F.col(time_col), size, slide or size).alias("window"), *self.keys)
            return
        t = F.unix_micros(F.col(time_col))
        first = t - F.pmod(t, F.lit(slide_us))
        starts = [first - F.lit(k * slide_us) for k in range(size_us // slide_us)]
        start = F.explode(F.array(*starts)) if len(starts) > 1 else starts[0]
        staged = df.select("*", start.alias("_start"))
        self.size_us = size_us
        self.grouped = staged.groupBy("_start", *self.keys)

    def finish(self, agg: DataFrame, values):
        if self.streaming:
            return agg.select(*self.keys, F.col("window.start").alias("window_start"),
                              F.col("window.end").alias("window_end"), *values)
        agg = agg.where(F.col("_start").isNotNull())
        return agg.select(*self.keys, F.timestamp_micros(F.col("_start")).alias("window_start"),
                          F.timestamp_micros(F.col("_start") + F.lit(self.size_us)).alias("window_end"), *values)


def _windowed(df: DataFrame, time_col: str, keys, size: str, slide: str | None, lateness: str | None):
    return _Grouping(df, time_col, keys, size, slide, lateness)


def window_avg(df: DataFrame, time_col: str, keys, value_cols, size: str, slide: str | None = None,
               lateness: str | None = None, prefix: str = "avg_") -> DataFrame:
    """Mean of each value column per window and key, as double.

    Each mean skips its own NULLs and is NULL when all are NULL. Rows with a
    NULL time fall in no window. With ``lateness`` an event-time watermark is
    declared, which streaming queries use to drop late rows and close state.
    """
    win = _windowed(df, time_col, keys, size, slide, lateness)
    agg = win.grouped.agg(*[F.avg(c).alias(prefix + c) for c in value_cols])
    return win.finish(agg, [prefix + c for c in value_cols])


def window_count(df: DataFrame, time_col: str, keys, size: str, lateness: str | None = None,
                 count_col: str = "count") -> DataFrame:
    """Row count per tumbling window and key; NULL keys form their own groups."""
    win = _windowed(df, time_col, keys, size, None, lateness)
    agg = win.grouped.agg(F.count(F.lit(1)).alias(count_col))
    return win.finish(agg, [count_col])


def window_count_if(df: DataFrame, time_col: str, keys, size: str, condition, lateness: str | None = None,
                    count_col: str = "count") -> DataFrame:
    """Count of rows meeting ``condition`` per tumbling window and key.

    Every row still advances the watermark and closes windows, which a
    filter in front of the aggregate would prevent.
    """
    win = _windowed(df, time_col, keys, size, None, lateness)
    agg = win.grouped.agg(F.count_if(condition).alias(count_col))
    return win.finish(agg, [count_col])
