"""Compress vectors to one small code per part, with codebooks learnt by Lloyd's algorithm.

A vector is cut into equal parts, and each position has a codebook of its
own. While the codebooks are learnt, parts live with the entry they belong
to: rows are dealt by position, entry and a salt, entries are averaged where
their members lie, and a round only moves the parts whose nearest entry
changed.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

SCALE = 256
# Scaled components are held within this bound, so that squared distances fit in 64 bits.
BOUND = 1 << 26
_BLOCK = 4096
_MEMBER = "position int, entry int, part array<int>, n long"
_PLACE = ["position", "entry", "salt"]


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, keep=()) -> DataFrame:
    """``id``, ``vector`` and the columns in ``keep``, without null vectors and ones with null or non-finite components."""
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), *keep)
    return rows.where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def scaled_parts(column: pa.Array, positions: int) -> np.ndarray:
    """Vectors of one length as whole numbers [row, position, place]; the last part is filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.clip(np.floor(SCALE * flat), -BOUND, BOUND).astype(np.int64).reshape(len(column), -1)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % positions))).reshape(len(column), positions, -1)


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, the lower one of a tie, and its squared distance."""
    index, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    norms = (entries * entries).sum(axis=1)
    for i in range(0, len(parts), _BLOCK):
        some = parts[i:i + _BLOCK]
        apart = norms - 2 * (some @ entries.T)
        index[i:i + _BLOCK] = best = apart.argmin(axis=1)
        error[i:i + _BLOCK] = apart[np.arange(len(some)), best] + (some * some).sum(axis=1)
    return index, error


def _members(codebooks: np.ndarray):
    """Equal parts of a batch become one row with their number, at the entry nearest to them."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = scaled_parts(batch.column(0), len(codebooks))
            for position, entries in enumerate(codebooks):
                distinct, n = np.unique(parts[:, position], axis=0, return_counts=True)
                index, _ = nearest_entries(distinct, entries)
                ends = np.arange(0, distinct.size + 1, distinct.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(position, pa.int32()), len(n)), pa.array(index, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(distinct.ravel(), pa.int32())), pa.array(n, pa.int64())],
                    ["position", "entry", "part", "n"])

    return rows


def _next_entry(codebooks: np.ndarray):
    @F.arrow_udf("int")
    def nearest(position: pa.Array, part: pa.Array) -> pa.Array:
        at = position.to_numpy(zero_copy_only=False)
        parts = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(at), -1)
        index = np.zeros(len(at), np.int64)
        for p in np.unique(at):
            index[at == p], _ = nearest_entries(parts[at == p], codebooks[p])
        return pa.array(index, pa.int32())

    return nearest


def _averaged(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Entries as the mean of their members, rounded down; an entry without members stays.

    Members are added up where they lie. Only one row per entry and task
    is shuffled, and one per entry reaches the driver.
    """
    sums = [F.sum(F.col("n") * F.get("part", F.lit(i)).cast("long")).alias(f"sum_{i}") for i in range(codebooks.shape[2])]
    updated = codebooks.copy()
    for row in members.groupBy("position", "entry").agg(F.sum("n").alias("n"), *sums).collect():
        updated[row["position"], row["entry"]] = [total // row["n"] for total in row[3:]]
    return updated


def _settled(members: DataFrame, codebooks: np.ndarray, tasks: int) -> DataFrame:
    """Members at the entry that is nearest now; only those whose entry changed are shuffled."""
    placed = members.withColumn("next", _next_entry(codebooks)("position", "part"))
    moved = placed.where("next <> entry").withColumn("entry", F.col("next")).drop("next").repartition(tasks, *_PLACE)
    return placed.where("next = entry").drop("next").unionByName(moved)


def learn_codebooks(vectors: DataFrame, codebooks: np.ndarray, rounds: int = 2) -> np.ndarray:
    """Improve ``codebooks`` [position, entry, place] over ``vectors`` (column ``vector``, all of one length)."""
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Should all parts of a position have one entry, they still fill that position's share of the tasks.
    salt = F.pmod(F.xxhash64("part"), F.lit(tasks // len(codebooks) + 1)).alias("salt")
    members = vectors.select("vector").mapInArrow(_members(codebooks), _MEMBER).select("*", salt).repartition(tasks, *_PLACE).persist()
    codebooks = _averaged(members, codebooks)
    for _ in range(1, rounds):
        before, members = members, _settled(members, codebooks, tasks).persist()
        codebooks = _averaged(members, codebooks)
        before.unpersist()
    members.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``code`` (a byte per part) and ``error`` (squared distance to what the code stands for) in place of ``vector``."""
    others = [name for name in vectors.columns if name != "vector"]
    schema = T.StructType([vectors.schema[name] for name in others]).add("code", T.BinaryType()).add("error", T.LongType())

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = scaled_parts(batch.column("vector"), len(codebooks))
            code, error = np.empty(parts.shape[:2], np.uint8), np.zeros(len(parts), np.int64)
            for position, entries in enumerate(codebooks):
                code[:, position], apart = nearest_entries(parts[:, position], entries)
                error += apart
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in others], pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                [*others, "code", "error"])

    return vectors.mapInArrow(codes, schema)


def vector_codes(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", positions: int = 16,
                 size: int = 64, rounds: int = 2, keep=()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (``id``, the columns in ``keep``, ``code``, ``error``) and the codebooks they refer to.

    Components become ``floor(256 * x)``, held within 2^26. Codebooks start
    as the parts of the ``size`` (at most 256) vectors with the smallest ids
    and are improved in ``rounds`` (1 or more) rounds. Left out are null
    vectors, ones with null or non-finite components, and ones of another
    length than the vector with the smallest id. Repeated rows and rows
    without an id are coded like any other. Without any vector the codes
    and codebooks are empty.
    """
    vectors = usable_vectors(df, id_col, vector_col, keep)
    first = [row["vector"] for row in vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(size).select("vector").collect()]
    length = len(first[0]) if first else 0
    vectors = vectors.where((F.size("vector") == length) & (F.size("vector") > 0))
    first = pa.array([v for v in first if len(v) == length], pa.list_(pa.float64()))
    if not length:
        return encode(vectors, np.zeros((positions, 0, 0), np.int64)), np.zeros((positions, 0, 0), np.int64)
    codebooks = learn_codebooks(vectors, scaled_parts(first, positions).transpose(1, 0, 2), rounds)
    return encode(vectors, codebooks), codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, comma-joined by position, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of ``embeddings`` as hex text, with the squared error of each vector and of all vectors of its label."""
    found, codebooks = vector_codes(read_table(spark, tables_dir, "embeddings"), keep=["label"])
    folder = run_folder(spark, "vector-codes")
    found.write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    codes.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels").withColumnRenamed("label", "of_label")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
