"""Near-duplicate documents by SimHash: equal blocks of bits find pairs, the Hamming distance decides."""

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.components import connected_components
from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

# Two fingerprints are linked if this many of their 64 bits differ at most.
RADIUS = 2
BLOCKS = 4
# Up to this many fingerprints with equal blocks are compared pair by pair.
CROWD = 32
_SEED = 42
_SLICE = 1 << 20
_SPACE = re.compile(rb"\s")


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


# Fingerprints that differ in two bits agree in at least all but two of the blocks.
MASKS = [_signed(sum(((1 << 64 // BLOCKS) - 1) << (64 // BLOCKS * b) for b in kept)) for kept in combinations(range(BLOCKS), BLOCKS - RADIUS)]
FLIPS = [0, *[_signed(1 << b) for b in range(64)]]


def _slices(data: bytes) -> Iterator[bytes]:
    """``data`` in slices that end at white space."""
    start = 0
    while len(data) - start > _SLICE and (space := _SPACE.search(data, start + _SLICE)):
        yield data[start:space.start()]
        start = space.end()
    yield data[start:]


def _digests(found: list[bytes], words: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    starts = [0, *ends]
    return np.array([xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in zip(starts, ends[words - 1:])], np.uint64)


def shingle_hashes(data: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of each shingle of a UTF-8 text, repeats included; a text of fewer words is one shingle."""
    found, enough = [], False
    for part in _slices(data):
        found = found[max(0, len(found) - words + 1):] + part.lower().split()
        if len(found) >= words:
            enough = True
            yield _digests(found, words)
    if found and not enough:
        yield _digests(found, len(found))


def fingerprint(data: bytes, words: int) -> int:
    """Bits set in more than half of a text's shingle hashes, as a signed number."""
    total, often = 0, np.zeros(64, np.int64)
    for hashes in shingle_hashes(data, words):
        total += len(hashes)
        often += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * often > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row; texts without words have fingerprint zero."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.large_string()).cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(text.as_py(), words) for text in texts], pa.int64())], ["id", "fingerprint"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(rows, schema)


def _stored(df: DataFrame, job: str) -> DataFrame:
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``fingerprint`` within ``RADIUS`` bits.

    Pairs within the radius have an equal block key. Where few fingerprints
    share one, all pairs are compared. A crowd of near copies would make too
    many pairs, so its members meet at the fingerprints one bit away from
    them instead: two that differ in up to two bits have such a neighbour in
    common, and no more than 65 fingerprints can share one.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(MASKS)])
    keys = prints.select("fingerprint", F.inline(masks))
    shared = _stored(keys.groupBy("mask", "bits").agg(F.count("*").alias("rows")).where("rows > 1"), "shared-blocks")
    met = _stored(keys.join(shared, ["mask", "bits"]), "block-members")
    few = met.where(F.col("rows") <= CROWD).drop("rows")
    pairs = (few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), ["mask", "bits"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= RADIUS).select("a", "b"))
    crowded = met.where(F.col("rows") > CROWD).select("fingerprint").distinct()
    between = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(flip)) for flip in FLIPS])).alias("between")
    around = (crowded.select("fingerprint", between).groupBy("between").agg(F.collect_set("fingerprint").alias("near"))
              .where(F.size("near") > 1).select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b"))
    return pairs.unionByName(around).distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or through others.

    Returns one row per input row: ``id``, ``fingerprint`` and
    ``component_id``, the smallest id that links reach. A fingerprint sums up
    the hashes of all word shingles, repeats included, with A-Z in lower
    case. Texts of fewer words are one shingle. Null, empty and blank texts
    have fingerprint zero and are linked like any other. Rows that share an
    id are placed each by its own text; a row without an id gets no
    component.
    """
    rows = _stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = _stored(rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "equal-fingerprints")
    roots = connected_components(_stored(close_pairs(distinct.select("fingerprint")), "close-pairs"))
    placed = _stored(distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
                     .select("fingerprint", "id", F.coalesce("root", "fingerprint").alias("root")), "placed-fingerprints")
    least = _stored(placed.groupBy("root").agg(F.min("id").alias("component_id")), "components")
    named = _stored(placed.join(least, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return rows.join(named, "fingerprint", "left").select(
        "id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of ``documents`` over three-word shingles, and the groups they form."""
    found = simhash_groups(read_table(spark, tables_dir, "documents"), words=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
