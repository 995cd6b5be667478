"""Keep one row per key: the latest arrival, or the best revision.

Both are plain aggregations, ``max_by(row, order)`` per key, so Spark
combines rows map-side before the shuffle: a key repeated a million times
on one task leaves that task as one row. No window function sorts whole
key groups, and nothing is collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order_by, columns=None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_by`` tuple.

    ``order_by`` lists columns compared left to right (NULL lowest). Rows
    tying on the whole tuple are exact repeats of one message and yield the
    same result whichever is kept. ``columns`` selects the output (default:
    all columns, key first).
    """
    columns = list(columns or [c for c in df.columns])
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col("_best").getField(c).alias(c) for c in payload]).select(*columns)


def merge_latest(current: DataFrame, updates: DataFrame, key: str, order_by, columns) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key, the latest update replaces the old row.

    Keys without an update keep their row. Both inputs meet in one
    aggregation keyed by ``key``; the existing rows rank below every update.
    """
    ranked_updates = updates.select(*columns, F.lit(1).alias("_src"), *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)])
    ranked_current = current.select(*columns, F.lit(0).alias("_src"),
                                    *[F.lit(None).cast(updates.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order_by)])
    both = ranked_current.unionByName(ranked_updates)
    order = ["_src"] + [f"_o{i}" for i in range(len(order_by))]
    return latest_per_key(both, key, order, columns=list(columns) + order).select(*columns)
