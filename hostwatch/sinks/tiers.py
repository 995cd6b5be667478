"""A keyed table whose old rows lie in an archive, read as one.

Rows move in two steps: they are written to the archive first, and only then
does the table get a snapshot without them. A crash in between leaves them in
both places. That does no harm, since a read takes one row per key from both:
the latest arrival. For the same reason a sample that arrives after its key
has moved replaces the archived one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch import config
from hostwatch.functions.time import format_utc, parse_utc
from hostwatch.operators.upsert import latest_per_key
from hostwatch.sinks import fs
from hostwatch.sinks.archive import read_archive, write_archive
from hostwatch.sinks.keyed import ARRIVAL, KeyedTable


class TieredTable:
    """``table`` with an archive at ``archive`` for rows of past months, in Parquet by host and month.

    The table needs the columns ``hostname`` and ``time``. Rows whose time
    is NULL or doesn't parse never move.
    """

    def __init__(self, table: KeyedTable, archive: str):
        self.table = table
        self.archive = archive.rstrip("/")
        # The version a row had when it moved ranks rows that have no arrival order.
        self.schema = T.StructType([*table.schema.fields, T.StructField("month", T.StringType()), ARRIVAL, T.StructField("moved_at", T.IntegerType())])

    def move_before(self, cutoff: str) -> int:
        """Move the rows from before ``cutoff``, UTC text like the rows' own times; returns how many."""
        version = max((v for v, _ in self.table.versions()), default=-1)
        rows, instant = self.table.latest(), parse_utc(F.col("time"), config.PAYLOAD_TIME_FORMAT)
        limit = F.to_timestamp(F.lit(f"{cutoff} +0000"), f"{config.PAYLOAD_TIME_FORMAT} Z")
        old = F.coalesce(instant < limit, F.lit(False))
        # Reads keys and times only.
        n = rows.where(old).count()
        if n:
            leaving = rows.where(old).select("*", format_utc(instant, config.MONTH_FORMAT).alias("month"), F.lit(version).alias("moved_at"))
            write_archive(leaving, self.archive)
            self.table.replace(rows.where(~old), version)
        return n

    def current(self) -> DataFrame:
        """One row per key with its ``tier``: ``archive`` or ``table``."""
        # The table's files are listed first: rows that move meanwhile are then seen twice rather than never.
        rows = self.table.latest().withColumn("tier", F.lit("table"))
        if fs.exists(self.table.spark, self.archive):
            archived = read_archive(self.table.spark, self.archive, self.schema).drop("month").withColumn("tier", F.lit("archive"))
            rows = rows.unionByName(archived, allowMissingColumns=True)
        else:
            rows = rows.withColumn("moved_at", F.lit(None).cast("int"))
        # Of equal arrivals the table's row is newer or the same.
        return latest_per_key(rows, self.table.key, [ARRIVAL.name, "tier", "moved_at"], [*self.table.columns, "tier"])
