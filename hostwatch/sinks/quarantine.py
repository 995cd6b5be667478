"""Quarantine tables: rejected inputs kept with their reason, for inspection and replay."""

from pyspark.sql import DataFrame, SparkSession


def write_quarantine(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append rejected rows (a ``reason`` column plus the raw input) under ``path``."""
    df.write.mode(mode).parquet(path)


def read_quarantine(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
