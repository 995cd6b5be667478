"""Connected components by alternating large-star and small-star steps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostwatch.session import run_folder
from hostwatch.sinks.fs import delete


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of these."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    least = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has two columns of one orderable type, in any order and with
    repeats; loops and edges with a null end are ignored. Returns ``node``
    and ``root``, the smallest node that it can reach, for nodes other than
    the roots themselves. Each pass is written to the shared work folder, so
    the lineage stays short and a lost executor costs one pass at most.
    """
    spark = edges.sparkSession
    left, right = edges.columns
    current = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    folder, before = None, None
    while True:
        target = run_folder(spark, "components")
        _small_star(_large_star(current)).write.parquet(target)
        current = spark.read.parquet(target)
        if folder:
            delete(spark, folder)
        folder = target
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
