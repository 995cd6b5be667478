"""Session settings for the jobs and the shared work folder they write under."""

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK = {}


def build_session(app_name: str = "hostwatch", master: str | None = None, shuffle_partitions: int | None = None,
                  **conf) -> SparkSession:
    """A session configured for the telemetry jobs.

    Times are UTC, adaptive execution re-plans shuffles at run time and
    splits skewed partitions, and the web UI stays off. Use the RocksDB
    state store for long-running streams, since paths and agents are
    unbounded keys.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting falls back to a folder
    of its own, made once per process.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if "dir" not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK["dir"] = tempfile.mkdtemp(prefix="hostwatch-")
    return _LOCAL_FALLBACK["dir"]


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/hostwatch/{job}-{uuid.uuid4().hex[:12]}"
