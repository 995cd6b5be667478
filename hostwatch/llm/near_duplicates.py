"""Near-duplicate documents by MinHash signatures, exact checks and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.llm.components import connected_components
from hostwatch.llm.words import mix, shingle_sets
from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

# With 32 bands of 5 minima, a pair at similarity 0.8 shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
# A signature of 160 minima strays by more than 0.17 from a similarity of 0.8 once in ten million times.
SLACK = 0.17
_BLOCK = 2048


def minima(shingles: np.ndarray, factors: np.ndarray, addends: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash a * x + b over a set of shingles."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), _BLOCK):
        values = factors[:, None] * shingles[None, i:i + _BLOCK]
        values += addends[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    return low


def _sketcher(words: int, bands: int, rows: int):
    draw = np.random.default_rng(20240229)
    factors = draw.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    addends = draw.integers(0, 1 << 63, bands * rows, np.uint64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, highs, lows, keys, signatures = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                highs.append(int(shingles.sum().view(np.int64)) if len(shingles) else 0)
                lows.append(int(mix(shingles + np.uint64(1)).sum().view(np.int64)) if len(shingles) else 0)
                low = minima(shingles, factors, addends)
                banded = low.reshape(bands, rows)
                key = np.zeros(bands, np.uint64)
                for r in range(rows):
                    key = mix(key + banded[:, r] + np.uint64(r))
                keys.append(key.view(np.int64))
                signatures.append((mix(low) >> np.uint64(56)).astype(np.uint8).tobytes())
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            ends = np.arange(0, len(flat) + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(highs, pa.int64()), pa.array(lows, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "set_high", "set_low", "bands", "signature"])

    return sketch


def _alike(similarity: float):
    """Keep pairs whose signatures agree often enough for ``similarity``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in (2, 3))
            same = (left == right).mean(axis=1)
            yield batch.select([0, 1]).filter(pa.array(same >= similarity - SLACK))

    return check


def _confirm(words: int, similarity: float):
    """Keep pairs whose full shingle sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= round(100 * similarity) * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return check


def _stored(df: DataFrame, job: str) -> DataFrame:
    """Write a step to the shared work folder and go on from there."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _links(pairs: DataFrame, groups: DataFrame, bodies: DataFrame, words: int, similarity: float) -> DataFrame:
    """Of candidate pairs (a, b) those whose documents are similar: signatures first, then full texts."""
    kind = pairs.schema["a"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])
    signed = groups.select("id", "signature")
    near = (pairs.join(signed.toDF("a", "sig_a"), "a").join(signed.toDF("b", "sig_b"), "b")
            .select("a", "b", "sig_a", "sig_b").mapInArrow(_alike(similarity), schema))
    return _stored(near.join(bodies.toDF("a", "text_a"), "a").join(bodies.toDF("b", "text_b"), "b")
                   .select("a", "b", "text_a", "text_b").mapInArrow(_confirm(words, similarity), schema), "links")


def _shingles(words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles in enumerate(shingle_sets(batch.column(1), words)):
                ids = pa.repeat(batch.column(0)[at], len(shingles))
                yield pa.RecordBatch.from_arrays([ids, pa.array(shingles.view(np.int64))], ["id", "shingle"])

    return rows


def _buckets(groups: DataFrame, *more: str) -> DataFrame:
    """A row for each band of each group, with the hash of the band's number and minima."""
    return groups.select("id", *more, F.posexplode("bands")).select("id", *more, F.xxhash64("pos", "col").alias("bucket"))


def _open_buckets(groups: DataFrame, roots: DataFrame, *more: str) -> DataFrame:
    """Rows of the buckets whose documents are in different components so far."""
    placed = _buckets(groups.join(roots, groups["id"] == roots["node"], "left")
                      .select("id", "bands", *more, F.coalesce("root", "id").alias("root")), "root", *more)
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(mixed.select("bucket"), "bucket", "left_semi")


def _reachable(similarity: float, other: str):
    """Whether what both documents share with any others still allows ``similarity``."""
    return ((1 + similarity) * F.least("shared", f"shared_{other}") + 1e-6
            >= similarity * (F.col("n_shingles") + F.col(f"n_{other}")))


def _typical(rows: DataFrame) -> DataFrame:
    """The document of each bucket that has the largest part in common with others."""
    top = F.max(F.struct((F.col("shared") / F.col("n_shingles")).alias("share"), "id", "root", "n_shingles", "shared"))
    return rows.groupBy("bucket").agg(top.alias("top")).select(
        "bucket", F.col("top.id").alias("typical"), F.col("top.root").alias("root_t"),
        F.col("top.n_shingles").alias("n_t"), F.col("top.shared").alias("shared_t"))


def _differences(words: int):
    """A row for each shingle that only one of two documents has."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (x, y) in enumerate(zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words))):
                apart = np.setxor1d(x, y, assume_unique=True)
                n = len(apart)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column(0)[at], n), pa.repeat(batch.column(1)[at], n),
                     pa.array(apart.view(np.int64)), pa.repeat(pa.scalar(n, pa.int64()), n)],
                    ["id", "typical", "shingle", "n_apart"])

    return rows


def _pairs_by_difference(rest: DataFrame, bodies: DataFrame, words: int, similarity: float) -> DataFrame:
    """Candidates between components, from how documents differ from the typical one of their bucket.

    Two documents A and B are similar only if |A ^ B| <= q (|A| + |B|) with
    q = (1 - s) / (1 + s). Whoever is not linked to the typical document T
    differs from it by more than q (|A| + |T|). So a similar pair of which
    at least one misses T has differences from T in common, at least
    (|A ^ T| + |B ^ T| - q (|A| + |B|)) / 2 of them. Ordered by how rare they
    are, the first few differences of both then meet; no similar pair is lost.
    """
    kind, q = rest.schema["id"].dataType, (1 - similarity) / (1 + similarity)
    known = _stored(rest.join(_typical(rest), "bucket").where("id <> typical").select(
        "id", "typical", "root", "n_shingles", "shared", "n_t", (F.col("root") == F.col("root_t")).alias("linked")).distinct(), "typical")
    schema = T.StructType([T.StructField("id", kind), T.StructField("typical", kind),
                           T.StructField("shingle", T.LongType()), T.StructField("n_apart", T.LongType())])
    apart = _stored(known.select("id", "typical").join(bodies.toDF("id", "text"), "id")
                    .join(bodies.toDF("typical", "text_t"), "typical").select("id", "typical", "text", "text_t")
                    .mapInArrow(_differences(words), schema), "differences")
    often = apart.groupBy("typical", "shingle").agg(F.count("*").alias("documents"))

    def reach(common):
        """Places of the first differences, so many that one of ``common`` common ones is among them."""
        return F.col("n_apart") - F.greatest(F.lit(1), F.ceil(common / 2 - 1e-6)) + 1

    # A document that misses T looks further for those linked to T than for others that miss it.
    missing = reach(F.col("n_apart") + q * (F.col("n_t") - F.col("n_shingles")))
    any_other = F.when(F.col("linked"), missing).otherwise(reach(F.col("n_apart") - q * (F.col("n_t") + F.col("n_shingles"))))
    rarest = Window.partitionBy("typical", "id").orderBy("documents", "shingle")
    columns = ["id", "root", "n_shingles", "shared", "n_apart", "place", "linked", "early"]
    first = _stored(apart.join(often, ["typical", "shingle"]).withColumn("place", F.row_number().over(rarest))
                    .where("documents > 1").join(known, ["typical", "id"]).where(F.col("place") <= any_other)
                    .withColumn("early", F.col("place") <= missing).select("typical", "shingle", *columns), "rarest-differences")
    other = first.toDF("typical", "shingle", "b", "root_b", "n_b", "shared_b", "apart_b", "place_b", "linked_b", "early_b")
    # At their first common difference, what follows in both lists must suffice for all that they need in common.
    needed = (F.col("n_apart") + F.col("apart_b") - q * (F.col("n_shingles") + F.col("n_b"))) / 2
    enough = 1 + F.least(F.col("n_apart") - F.col("place"), F.col("apart_b") - F.col("place_b")) >= needed - 1e-6
    return (first.join(other, ["typical", "shingle"]).where("id < b and root <> root_b").where(_reachable(similarity, "b"))
            .where(enough & F.expr("linked or linked_b or early and early_b")).select(F.col("id").alias("a"), "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    similarity: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns one row per input row: ``id``, ``n_shingles`` (the size of its
    set) and ``component_id``, the smallest id that links reach. Links are
    confirmed on the full sets.

    Documents with equal sets are folded first, so a group of copies costs
    one row from there on. Candidates share a band of minima. In each bucket
    they are compared with its smallest document, then with its most typical
    one, and at last with each other, but only across components, only where
    they differ from the typical one in the same way, and only where the
    similarity can still be reached: a shingle that no other open document
    has can't be common to a pair. These bounds keep large families of
    variants from being compared pair by pair.

    Null, empty and blank texts have no shingles and are linked with
    nothing. A text shorter than a shingle is one shingle. Rows that share
    an id count as one document; a row without an id gets no component.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType
    schema = T.StructType([
        T.StructField("id", kind), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_high", T.LongType()), T.StructField("set_low", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())])
    sketches = _stored(texts.mapInArrow(_sketcher(words, bands, rows), schema), "sketches")

    keys = ["n_shingles", "set_high", "set_low"]
    filled = sketches.where("n_shingles > 0 and id is not null")
    groups = _stored(filled.groupBy(*keys).agg(
        F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "equal-sets")

    buckets = _buckets(groups)
    heads = buckets.groupBy("bucket").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    pairs = _stored(buckets.join(heads, "bucket").select("a", F.col("id").alias("b")).distinct(), "first-pairs")
    met = pairs.select(F.col("b").alias("id")).distinct()
    bodies = _stored(texts.join(met.hint("shuffle_hash"), "id", "left_semi").distinct(), "met-texts")
    links = _links(pairs.where("a < b"), groups, bodies, words, similarity)
    roots = connected_components(links)

    # What an open document has in common with any other one bounds its similarity to each of them.
    unsettled = _open_buckets(groups, roots).select("id").distinct()
    single = (bodies.join(unsettled.hint("shuffle_hash"), "id", "left_semi").select("id", "text")
              .mapInArrow(_shingles(words), T.StructType([T.StructField("id", kind), T.StructField("shingle", T.LongType())]))
              .groupBy("shingle").agg(F.min("id").alias("id"), F.max("id").alias("last")).where("id = last")
              .groupBy("id").agg(F.count("*").alias("own")))
    sized = _stored(groups.join(unsettled, "id", "left_semi").join(single, "id", "left")
                    .select("id", "bands", "n_shingles", (F.col("n_shingles") - F.coalesce("own", F.lit(0))).alias("shared")), "open-groups")
    sized = sized.where(F.col("shared") + 1e-6 >= similarity * F.col("n_shingles"))

    rest = _open_buckets(sized, roots, "n_shingles", "shared")
    towards = rest.join(_typical(rest), "bucket").where("root <> root_t")
    towards = towards.where(_reachable(similarity, "t")).select(F.col("id").alias("a"), F.col("typical").alias("b")).distinct()
    links = _links(towards, groups, bodies, words, similarity)
    roots = connected_components(roots.toDF("a", "b").unionByName(links))

    rest = _open_buckets(sized, roots, "n_shingles", "shared")
    across = _pairs_by_difference(rest, bodies, words, similarity)
    links = _links(across, groups, bodies, words, similarity)
    roots = connected_components(roots.toDF("a", "b").unionByName(links))

    named = groups.join(roots, groups["id"] == roots["node"], "left").select(*keys, F.coalesce("root", "id").alias("component_id"))
    return (sketches.select("id", *keys).join(named, keys, "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` on four-word shingles; the first document of each group is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
