"""Helpers shared by the batch jobs."""

from pyspark.sql import DataFrame, SparkSession


def materialize(spark: SparkSession, df: DataFrame, folder: str, fmt: str = "parquet") -> DataFrame:
    """Append ``df`` to ``folder`` and read the folder back, cutting the lineage."""
    df.write.mode("append").format(fmt).save(folder)
    return spark.read.schema(df.schema).format(fmt).load(folder)
