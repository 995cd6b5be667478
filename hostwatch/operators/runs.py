"""Runs of events or intervals that follow each other closely: sessions, reporting gaps, incidents.

Rows are first reduced to one per key and time slice, and only these slices
are put in order. A key with a third of all rows is reduced in every task
that reads some of them, so no task sorts all of its rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostwatch.session import run_folder


def time_slice(time_col: str, seconds: int) -> Column:
    """Number of the slice of ``seconds`` that a time lies in. Two times in one slice are less than that apart."""
    return F.floor(F.unix_micros(time_col) / F.lit(seconds * 1_000_000))


def with_run_start(df: DataFrame, keys, start: str, end: str, apart: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``run_start``: the first ``start`` of the run that each interval belongs to.

    ``apart(start, latest_end)`` tells whether an interval begins a new run,
    given the latest end of those of its key that start before it.
    """
    in_order = Window.partitionBy(*keys).orderBy(start)
    before = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.coalesce(apart(F.col(start), before), F.lit(True)), F.col(start))
    return df.withColumn("begins", begins).withColumn("run_start", F.last("begins", ignorenulls=True).over(in_order)).drop("begins")


CLIENT = ["host", "access_agent"]


def client_sessions(access: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Sessions of each client and agent; a pause of ``pause_seconds`` or more ends one.

    Rows without a client or time are left out. Requests in one slice of that
    length always belong together, so the order of slices gives the sessions.
    """
    spark, folder = access.sparkSession, run_folder(access.sparkSession, "client-sessions")
    used = access.where(F.col("host").isNotNull() & F.col("ts").isNotNull())
    visited = (used.groupBy(*CLIENT, time_slice("ts", pause_seconds).alias("slice"), "access_path")
               .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("requests"),
                    F.count_if(F.col("access_code") == 404).alias("not_found")))
    # Written, so that the join below can split a client with very many paths in one slice.
    visited.write.parquet(f"{folder}/visited")
    visited = spark.read.parquet(f"{folder}/visited")
    slices = visited.groupBy(*CLIENT, "slice").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    placed = with_run_start(slices, CLIENT, "first", "last", lambda start, end: F.unix_micros(start) - F.unix_micros(end) >= pause_seconds * 1_000_000)
    placed.select(F.col("host").alias("client"), F.col("access_agent").alias("agent"), F.col("slice").alias("part"),
                  F.col("run_start").alias("session_start")).write.parquet(f"{folder}/slices")
    placed = spark.read.parquet(f"{folder}/slices")
    same = (F.col("host") == F.col("client")) & F.col("access_agent").eqNullSafe(F.col("agent")) & (F.col("slice") == F.col("part"))
    key = [*CLIENT, "session_start"]
    by_path = visited.join(placed, same).groupBy(*key, "access_path").agg(
        F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("not_found").alias("not_found"))
    return by_path.groupBy(*key).agg(F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
                                     F.count("access_path").alias("paths"), F.sum("not_found").alias("not_found"))


def reporting_gaps(typed: DataFrame, longest_seconds: int = 120) -> DataFrame:
    """Times in which a host sent no samples for more than ``longest_seconds``.

    A host that is silent since has an open gap, up to the latest time of any
    sample. Only the edges of each slice are compared with the next one's,
    since times within a slice are too close for a gap.
    """
    spark, folder = typed.sparkSession, run_folder(typed.sparkSession, "reporting-gaps")
    (typed.where(F.col("event_time").isNotNull()).groupBy("hostname", time_slice("event_time", longest_seconds).alias("slice"))
     .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last_seen")).write.parquet(folder))
    edges = spark.read.parquet(folder)
    now = F.lit(edges.agg(F.max("last_seen")).first()[0]).cast("timestamp")
    following = edges.where(F.col("hostname").isNotNull()).withColumn("next_seen", F.lead("first").over(Window.partitionBy("hostname").orderBy("slice")))
    silent = F.unix_micros(F.coalesce("next_seen", now)) - F.unix_micros("last_seen")
    return following.where(silent > longest_seconds * 1_000_000).select(
        "hostname", "last_seen", "next_seen", F.floor(silent / 1_000_000).alias("gap_s"))


def alert_incidents(alerts: DataFrame, metric: str = "avg_dsk_total_writ") -> DataFrame:
    """Alert windows of a host that overlap or touch, joined into incidents with the highest ``metric``."""
    placed = with_run_start(alerts, ["hostname"], "window_start", "window_end", lambda start, end: start > end)
    return placed.groupBy("hostname", F.col("run_start").alias("incident_start")).agg(
        F.max("window_end").alias("incident_end"), F.count("*").alias("alert_windows"), F.max(metric).alias(metric.replace("avg_", "peak_", 1)))


def audit_alerts(published: DataFrame, windows: DataFrame, threshold, metric: str = "avg_dsk_total_writ") -> DataFrame:
    """Compare published alerts with the current window means; both have one row per ``key``.

    Returns a row for each key that is published or ought to be, with its
    ``status``: 'missing' (not published), 'no_samples' (no window any more),
    'stale' (no longer above ``threshold``) or 'valid'.
    """
    there = published.select("key", F.lit(True).alias("published"), F.col(metric).alias("published_value"))
    now = windows.select("key", F.lit(True).alias("current"), F.col(metric).alias("current_value"))
    alerting = F.coalesce(F.col("current_value") > F.lit(threshold), F.lit(False))
    status = (F.when(F.col("published").isNull(), "missing").when(F.col("current").isNull(), "no_samples")
              .when(~alerting, "stale").otherwise("valid"))
    both = there.join(now, "key", "full_outer").where(F.col("published").isNotNull() | alerting)
    return both.select("key", status.alias("status"), "published_value", "current_value")
