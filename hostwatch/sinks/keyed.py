"""A keyed table with one current row per key, updated by idempotent upserts.

Where a key-value store with upsert (such as a Kudu table) is available the
jobs write there; this module gives the same guarantee on plain storage:

* ``<path>/version=N/kind=delta-B``  the winning rows of micro-batch ``B``.
  A new batch gets the next free version; replaying a batch after a restart
  writes the same folder again and changes nothing;
* ``<path>/version=N/kind=snapshot``   all current rows as of version ``N``
  (the initial table is version -1). A later one of the same version is
  ``snapshot-1`` and so on, and replaces it.

Rows keep their arrival order, so the latest arrival of a key is current
even where batches came in another order. Rows without one, such as
revisions of an alert, rank by version. A read is one aggregation keyed by
``key``; compaction writes a new snapshot so later reads skip what it covers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.operators.upsert import latest_per_key
from hostwatch.sinks import fs

# Folders this process wrote, which compaction may drop once superseded.
_WRITTEN: set[str] = set()

ARRIVAL = T.StructField("_arrival", T.ArrayType(T.LongType()))


def _snapshot_number(kind: str) -> int:
    """0 for a version's first snapshot, 1 and so on for later ones, -1 for a delta."""
    name, _, number = kind.partition("-")
    return int(number or 0) if name == "snapshot" else -1


def _arrival(updates: DataFrame, order_by) -> Column:
    """The order columns (times or whole numbers) as one comparable array."""
    timed = {c for c in order_by if isinstance(updates.schema[c].dataType, T.TimestampType)}
    return F.array(*[F.unix_micros(c) if c in timed else F.col(c).cast("bigint") for c in order_by])


class KeyedTable:
    """Upsert-by-key table stored as versioned Parquet folders under ``path``.

    ``base`` holds the rows from before the first version. It is read where
    it lies, until a snapshot covers it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str | list[str] = "key",
                 base: DataFrame | None = None):
        self.base = base
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.columns = [f.name for f in schema.fields]

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/version={version}/kind={kind}"

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        folder = self._folder(version, kind)
        arrival = F.col(ARRIVAL.name) if ARRIVAL.name in df.columns else F.lit(None).cast(ARRIVAL.dataType).alias(ARRIVAL.name)
        df.select(*self.columns, arrival).write.mode("overwrite").parquet(folder)
        _WRITTEN.add(folder)

    def initialize(self, rows: DataFrame | None = None) -> "KeyedTable":
        """Create the table holding ``rows`` (one per key) as version -1."""
        rows = rows if rows is not None else self.spark.createDataFrame([], self.schema)
        self._write(rows, -1, "snapshot")
        return self

    def upsert(self, updates: DataFrame, batch_id: int, order_by=None) -> None:
        """Write micro-batch ``batch_id``: per key the update with the greatest ``order_by`` wins.

        Without ``order_by`` the updates must already hold one row per key.
        Writing the same batch again (a replay) leaves the table unchanged.
        Batches of different streams are told apart by the stream's id.
        """
        if order_by:
            ranked = updates.withColumn(ARRIVAL.name, _arrival(updates, order_by))
            updates = latest_per_key(ranked, self.key, [ARRIVAL.name], [*self.columns, ARRIVAL.name])
        stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        kind = f"delta-{stream}-{int(batch_id)}" if stream else f"delta-{int(batch_id)}"
        present = self.versions()
        covered = max((v for v, k in present if _snapshot_number(k) >= 0), default=-1)
        version = next((v for v, k in present if k == kind and v > covered), max([-1, *(v for v, _ in present)]) + 1)
        self._write(updates, version, kind)

    def versions(self) -> list[tuple[int, str]]:
        """``(version, kind)`` folders present, lowest first."""
        out = []
        for vdir in fs.list_dirs(self.spark, self.path):
            if not vdir.startswith("version="):
                continue
            version = int(vdir.split("=", 1)[1])
            for kdir in fs.list_dirs(self.spark, f"{self.path}/{vdir}"):
                if kdir.startswith("kind=") and fs.exists(self.spark, f"{self.path}/{vdir}/{kdir}/_SUCCESS"):
                    out.append((version, kdir.split("=", 1)[1]))
        return sorted(out)

    def current(self) -> DataFrame:
        """The table now: one row per key, the latest arrival."""
        return self.latest().select(*self.columns)

    def latest(self) -> DataFrame:
        """Current rows with their arrival order.

        All versions are one relation (``version`` and ``kind`` come from the
        folder names); versions older than the newest snapshot are pruned
        before any file is read.
        """
        present = self.versions()
        snapshots = [(v, _snapshot_number(k), k) for v, k in present if _snapshot_number(k) >= 0]
        full = T.StructType([*self.schema.fields, ARRIVAL, T.StructField("version", T.IntegerType()), T.StructField("kind", T.StringType())])
        rows = self.spark.read.schema(full).parquet(self.path) if present else self.spark.createDataFrame([], full)
        if snapshots:
            floor, _, newest = max(snapshots)
            rows = rows.where((F.col("version") > F.lit(floor))
                              | ((F.col("version") == F.lit(floor)) & (F.col("kind") == F.lit(newest))))
        elif self.base is not None:
            rows = rows.unionByName(self.base.select(*self.columns, F.lit(-1).alias("version")), allowMissingColumns=True)
        return latest_per_key(rows, self.key, [ARRIVAL.name, "version"], [*self.columns, ARRIVAL.name])

    def replace(self, rows: DataFrame, version: int) -> None:
        """Let ``rows`` (with arrival order) stand for everything up to ``version``; batches after it still count.

        What they replace stays for running readers, until a compaction.
        """
        number = max((_snapshot_number(k) for v, k in self.versions() if v == version), default=-1) + 1
        self._write(rows, version, f"snapshot-{number}" if number else "snapshot")

    def compact(self) -> DataFrame:
        """Rewrite the table as one snapshot at the newest version, then drop what it supersedes.

        Superseded folders are removed only after the snapshot's write has
        committed, and only those this process wrote; readers ignore any
        older folder anyway.
        """
        present = self.versions()
        if not present:
            return self.current()
        top = max(v for v, _ in present)
        newest = max((k for v, k in present if v == top), key=_snapshot_number)
        if _snapshot_number(newest) < 0:
            newest = "snapshot"
            self._write(self.latest(), top, newest)
        for v, k in present:
            folder = self._folder(v, k)
            if (v, k) != (top, newest) and folder in _WRITTEN:
                fs.delete(self.spark, folder)
                _WRITTEN.discard(folder)
        return self.current()


def string_schema(columns) -> T.StructType:
    """All-text schema, as keyed tables store their rows."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
