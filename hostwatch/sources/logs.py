"""Log-file sources yielding ``file_path``, ``line_no`` (1-based) and ``line``.

A collector tails files while they grow; on Spark the equivalent is a
stream over a folder of completed (rotated) files, which the file source
picks up once each and remembers in its checkpoint, so a restarted job
neither rereads nor skips a file.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostwatch.schemas import LINE_SCHEMA


def read_log_files(spark: SparkSession, path: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path``, with their file and line number.

    A trailing newline does not make an extra empty line. Large files are
    split over tasks. A stream yields ``split``, where a line's part of the
    file starts, in place of the number; ``number_lines`` numbers each of its
    micro-batches, which always hold whole files.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
        F.regexp_replace("value", r"\r\z", "").alias("line"))
    return lines if stream else number_lines(lines)


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1: ``file_path``, ``split`` and ``line`` become ``file_path``, ``line_no`` and ``line``.

    The lines of a split follow each other in one task, so it only takes the
    number of lines in the splits before it to place them. No line is
    shuffled for that while the table of splits is small.
    """
    # The task's own count also keeps later filters above it, so both reads below split files alike.
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    splits = placed.groupBy("file_path", "split").agg(F.min("at").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shifts = splits.select("file_path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return placed.join(shifts, ["file_path", "split"]).select("file_path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def read_line_table(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines already landed as a table (``file_path``, ``line_no``, ``line``), batch or stream."""
    if stream:
        return spark.readStream.schema(LINE_SCHEMA).parquet(path)
    return spark.read.schema(LINE_SCHEMA).parquet(path)
