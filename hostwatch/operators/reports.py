"""Reports over decoded rows and alerts: late arrivals, daily summaries, top paths, sketches.

Aggregations combine map-side before their shuffle. The top-k report ranks
within hash buckets of the ranked column first, so no single task ever
holds every path of a day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostwatch import schemas
from hostwatch.functions.time import seconds_between, utc_date, utc_hour, utc_minute
from hostwatch.session import run_folder


def late_arrival_report(typed: DataFrame, allowed_seconds: float = 180.0) -> DataFrame:
    """Per host: messages with an event time, how many arrived more than ``allowed_seconds`` late, worst delay."""
    rows = typed.where(F.col("event_time").isNotNull())
    delay = seconds_between(F.col("broker_ts"), F.col("event_time"))
    staged = rows.select("hostname", delay.alias("delay"))
    return staged.groupBy("hostname").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > F.lit(allowed_seconds)).alias("late"),
        F.max("delay").alias("max_delay_s"),
    )


def host_daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per host and UTC day: alert windows, highest mean write, first and last window."""
    staged = alerts.select("hostname", utc_date(F.col("window_start")).alias("day"), "avg_dsk_total_writ", "window_start")
    return staged.groupBy("hostname", "day").agg(
        F.count(F.lit(1)).alias("alert_windows"),
        F.max("avg_dsk_total_writ").alias("max_avg_dsk_total_writ"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
    )


def burst_client_summary(bursts: DataFrame) -> DataFrame:
    """Per client host: bursts, 404s inside them, distinct paths, first and last burst minute.

    Distinct paths are counted exactly in two steps (host and path first),
    so a client with millions of bursts is still combined map-side.
    """
    per_path = bursts.groupBy("host", "access_path").agg(
        F.count(F.lit(1)).alias("bursts"), F.sum("count").alias("not_found"),
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"))
    return per_path.groupBy("host").agg(
        F.sum("bursts").alias("bursts"),
        F.sum("not_found").alias("not_found"),
        F.count("access_path").alias("paths"),
        F.min("first_window").alias("first_window"),
        F.max("last_window").alias("last_window"),
    )


def top_k_per_group(counts: DataFrame, group: str, item: str, measure: str, k: int, buckets: int = 64,
                    rank_col: str = "rank") -> DataFrame:
    """The ``k`` items with the highest ``measure`` per ``group`` (ties by ``item`` ascending).

    Items are first ranked inside ``buckets`` hash buckets per group and
    only each bucket's top ``k`` reach the final ranking, so the final
    window sorts at most ``k * buckets`` rows per group.
    """
    order = [F.col(measure).desc(), F.col(item).asc_nulls_last()]
    bucketed = counts.withColumn("_bucket", F.pmod(F.xxhash64(F.col(item)), F.lit(buckets)))
    first = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)))
    shortlist = first.where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = shortlist.withColumn(rank_col, F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_not_found_paths_daily(access: DataFrame, k: int = 10, status: int = 404) -> DataFrame:
    """Per UTC day, the ``k`` paths with the most 404 responses (ties by path)."""
    rows = access.where((F.col("access_code") == F.lit(status)) & F.col("ts").isNotNull() & F.col("access_path").isNotNull())
    counts = rows.groupBy(utc_date(F.col("ts")).alias("day"), "access_path").agg(F.count(F.lit(1)).alias("not_found"))
    top = top_k_per_group(counts, "day", "access_path", "not_found", k)
    return top.select("day", F.col("rank").cast("int").alias("rank"), "access_path", "not_found")


def hourly_quantiles(typed: DataFrame, value: str = "dsk_total_writ", quantiles=(0.5, 0.95, 0.99),
                     accuracy: int = 10000, names=("p50_writ", "p95_writ", "p99_writ")) -> DataFrame:
    """Approximate quantiles of ``value`` per host and UTC hour, with exact sample counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    sketches combine before the shuffle; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    rows = typed.where(F.col("event_time").isNotNull() & F.col(value).isNotNull())
    staged = rows.select("hostname", utc_hour(F.col("event_time")).alias("hour"), value)
    agg = staged.groupBy("hostname", "hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("hostname", "hour", "samples", *[F.col("_q").getItem(i).alias(n) for i, n in enumerate(names)])


def distinct_clients_per_path(access: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per path and UTC hour.

    The distinct count is exact, computed in two aggregation steps (path,
    hour and client first) that both combine map-side; it therefore meets
    any error bound and stays exact for small groups, which a HyperLogLog
    sketch would not guarantee.
    """
    rows = access.where(F.col("ts").isNotNull())
    staged = rows.select("access_path", utc_hour(F.col("ts")).alias("hour"), "host")
    per_client = staged.groupBy("access_path", "hour", "host").agg(F.count(F.lit(1)).alias("_n"))
    return per_client.groupBy("access_path", "hour").agg(
        F.sum("_n").alias("requests"), F.count("host").alias("clients"))


def host_hourly_summary(typed: DataFrame) -> DataFrame:
    """Per host and UTC hour: samples, mean and peak CPU busy share, mean disk write and read, peak memory used."""
    rows = typed.where(F.col("event_time").isNotNull())
    staged = rows.select("hostname", utc_hour(F.col("event_time")).alias("hour"), "cpu_usage_total",
                         "dsk_total_writ", "dsk_total_read", "mem_usage_used")
    return staged.groupBy("hostname", "hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_usage_total").alias("avg_cpu_usage_total"),
        F.max("cpu_usage_total").alias("max_cpu_usage_total"),
        F.avg("dsk_total_writ").alias("avg_dsk_total_writ"),
        F.avg("dsk_total_read").alias("avg_dsk_total_read"),
        F.max("mem_usage_used").alias("max_mem_usage_used"),
    )


STATUS_CLASSES = ["2xx", "3xx", "4xx", "5xx"]


def client_status_mix(access: DataFrame) -> DataFrame:
    """Per client host and UTC hour: requests, and how many fell in each status class.

    Codes outside 200-599 or missing count only in ``requests``.
    """
    rows = access.where(F.col("ts").isNotNull())
    staged = rows.select("host", utc_hour(F.col("ts")).alias("hour"), "access_code")
    klass = F.floor(F.col("access_code") / 100)
    return staged.groupBy("host", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(klass == F.lit(int(c[0]))).alias(f"status_{c}") for c in STATUS_CLASSES],
    )


def broken_links(access: DataFrame) -> DataFrame:
    """Pages and the missing paths they link to, with the last time that the path worked for anyone.

    Referers that are NULL, '' or '-' name no page. Requests are reduced
    to one row per page, path and client first, which both halves of the join
    are made from.
    """
    spark, folder = access.sparkSession, run_folder(access.sparkSession, "broken-links")
    missing = (F.col("access_code") == 404) & ~F.col("access_referer").isin("", "-")
    worked = F.max(F.when(F.col("access_code").between(200, 399), F.col("ts"))).alias("ok")
    used = access.where(F.col("ts").isNotNull() & F.col("access_path").isNotNull())
    (used.groupBy("access_path", F.when(missing, F.col("access_referer")).alias("access_referer"), F.when(missing, F.col("host")).alias("host"))
     .agg(F.count("*").alias("requests"), F.min("ts").alias("first"), F.max("ts").alias("last"), worked).write.parquet(f"{folder}/visits"))
    visits = spark.read.parquet(f"{folder}/visits")
    visits.groupBy("access_path").agg(F.max("ok").alias("last_ok")).where("last_ok is not null").write.parquet(f"{folder}/worked")
    links = visits.where("access_referer is not null").groupBy("access_referer", "access_path").agg(
        F.sum("requests").alias("not_found"), F.count("host").alias("clients"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
    return links.join(spark.read.parquet(f"{folder}/worked"), "access_path", "left").select(
        "access_referer", "access_path", "not_found", "clients", "first_seen", "last_seen", "last_ok")


def baseline_anomalies(windows: DataFrame, limit: float = 3.5) -> DataFrame:
    """Window means that are unusual for their host, by the median and the median deviation of all its windows.

    ``score`` is the distance from the median in robust standard deviations.
    Where more than half of the windows are equal, every other one is unusual and has no
    score. A host has one window a minute at most, so its windows fit in one
    task.
    """
    means = F.inline(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(f"avg_{c}").alias("value")) for c in schemas.WINDOW_AVG_INPUTS]))
    values = windows.select("hostname", "window_start", means).where(F.abs("value") < float("inf"))
    own = Window.partitionBy("hostname", "metric")
    usual = values.withColumn("usual", F.percentile("value", F.lit(0.5)).over(own))
    spread = usual.withColumn("spread", F.percentile(F.abs(F.col("value") - F.col("usual")), F.lit(0.5)).over(own))
    scored = spread.withColumn("score", F.when(F.col("spread") > 0, 0.6745 * (F.col("value") - F.col("usual")) / F.col("spread")))
    unusual = (F.abs("score") > limit) | ((F.col("spread") == 0) & (F.col("value") != F.col("usual")))
    return scored.where(unusual).select("hostname", "window_start", "metric", "value", "usual", "score")


def traffic_correlation(typed: DataFrame, access: DataFrame) -> DataFrame:
    """How each host's CPU load follows the number of web requests, minute by minute.

    Minutes without requests count as 0 between the first and the last one
    that has any; others aren't used.
    """
    spark, folder = access.sparkSession, run_folder(access.sparkSession, "requests-per-minute")
    access.where(F.col("ts").isNotNull()).groupBy(utc_minute(F.col("ts")).alias("minute")).agg(F.count("*").alias("requests")).write.parquet(folder)
    requests = spark.read.parquet(folder)
    first, last = requests.agg(F.min("minute"), F.max("minute")).first()
    busy = (typed.where(F.col("event_time").isNotNull()).groupBy("hostname", utc_minute(F.col("event_time")).alias("minute"))
            .agg(F.avg("cpu_usage_total").alias("busy")).where(F.abs("busy") < float("inf")))
    used = busy.where(F.col("minute").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))).join(requests, "minute", "left")
    used = used.select("hostname", "busy", F.coalesce("requests", F.lit(0)).cast("double").alias("requests"))
    vary = {c: F.min(c) < F.max(c) for c in ("busy", "requests")}
    together = F.try_divide(F.covar_pop("requests", "busy"), F.stddev_pop("requests") * F.stddev_pop("busy"))
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), together))
    return used.groupBy("hostname").agg(
        F.count("*").alias("minutes"), F.when(vary["busy"] & vary["requests"], correlation).alias("correlation"),
        F.when(vary["requests"], F.regr_slope("busy", "requests")).alias("busy_per_request"))
