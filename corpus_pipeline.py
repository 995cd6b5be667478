"""From raw documents to packed training sequences, stage by stage."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm.benchmark import without_leaks
from hostwatch.llm.near_duplicates import near_duplicates
from hostwatch.llm.packing import pack
from hostwatch.llm.quality import judge
from hostwatch.llm.secrets import redact_secrets
from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; cutoffs come from ``labels``."""
    return judge(docs, read_table(spark, sf_dir, "labels")).where("kept").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, also of rows that are wholly equal."""
    folder = run_folder(spark, "numbered-documents")
    # Longer than any other name, so it can't be taken.
    number = max(docs.columns, key=len) + "_number"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    first = near_duplicates(rows, id_col=number).where("id = component_id").select(F.col("id").alias(number))
    return rows.join(first.hint("shuffle_hash"), number, "left_semi").select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_groups),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, each over what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
