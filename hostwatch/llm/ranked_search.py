"""Ranked lexical search: the highest-scoring documents for each text of a set of queries.

Documents are turned into term counts once. A query then skips whatever
can't reach its best documents so far. How much a document can still gain is
bounded by the highest score of each term and, for pairs of a query's terms,
by the highest score that one document reaches with both, which is known
before the search. Bounds only decide what is skipped, so results are exact.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostwatch.session import run_folder
from hostwatch.sources.tables import read_table

# Queries are searched for in blocks of about this many terms, which bounds what a task holds.
BLOCK_TERMS = 20_000
_CELLS = 1 << 22
_SLICE = 1 << 20
# Digits, letters and everything beyond ASCII make terms; A-Z count as lower case.
_TERM = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")


def term_counts(data: bytes) -> Counter:
    """How often each term stands in a UTF-8 text."""
    counts, start = Counter(), 0
    while start < len(data):
        gap = _GAP.search(data, start + _SLICE)
        end = gap.start() if gap else len(data)
        counts.update(data[start:end].translate(_TERM).split())
        start = end
    return counts


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, ends, terms, counts = [], [0], [], []
        for text in pc.fill_null(batch.column(batch.num_columns - 1), "").cast(pa.large_string()).cast(pa.large_binary()):
            found = term_counts(text.as_py())
            totals.append(found.total())
            terms.extend(found.keys())
            counts.extend(found.values())
            ends.append(len(terms))
        ends = pa.array(ends, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(totals, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(terms, pa.binary()).cast(pa.string())),
             pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))], [*batch.schema.names[:-1], "n", "terms", "counts"])


def _indexed(df: DataFrame, text_col: str, **keys: Column) -> DataFrame:
    """Per row the ``keys``, its number of terms ``n``, and its distinct ``terms`` with their ``counts``; written and read back."""
    rows = df.select(*[column.alias(name) for name, column in keys.items()], F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema[name] for name in keys])
    schema.add("n", T.LongType()).add("terms", T.ArrayType(T.StringType())).add("counts", T.ArrayType(T.LongType()))
    folder = run_folder(df.sparkSession, "term-counts")
    rows.mapInArrow(_count_terms, schema).write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


class Block(NamedTuple):
    """Some queries, and what is known of their terms over all documents."""

    documents: int  # documents with a term
    length: int  # terms of all documents, repeats included
    terms: pa.Array
    weights: np.ndarray
    highest: np.ndarray  # the highest score of each term in a document
    queries: dict[int, np.ndarray]  # for each query its terms in pairs [pair, 2]; the number after the last term stands for none

    def scores(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Scores [term, document] for runs of documents, with the row that a run starts at. The last term is none."""
        n = batch.column("n").to_numpy()
        long = 8 * (10 + 90 * n * self.documents // max(1, self.length))
        lists = batch.column("terms")
        term = pc.index_in(lists.flatten(), value_set=self.terms)
        known = pc.is_valid(term).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(n)), pc.list_value_length(lists).to_numpy())[known]
        term, times = term.drop_null().to_numpy(), batch.column("counts").flatten().to_numpy()[known]
        score = self.weights[term] * (10**9 * times // (1000 * times + long[row]))
        step = max(1, _CELLS // (len(self.terms) + 1))
        for first in range(0, len(n), step):
            some = slice(*np.searchsorted(row, [first, first + step]))
            table = np.zeros((len(self.terms) + 1, min(step, len(n) - first)), np.int64)
            table[term[some], row[some] - first] = score[some]
            yield first, table


def _block(index: DataFrame, queries: DataFrame, documents: int, length: int) -> Block:
    """Look up the terms of ``queries`` in all documents."""
    reach = F.expr(f"1000000000L * counts div (1000 * counts + 8 * (10 + 90 * n * {documents}L div {max(1, length)}L))")
    wanted = queries.select(F.explode("terms").alias("terms")).distinct()
    found = (index.select("n", F.inline(F.arrays_zip("terms", "counts"))).join(F.broadcast(wanted), "terms")
             .groupBy("terms").agg(F.count("*").alias("documents"), F.max(reach).alias("reach")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * row["documents"] + 1))) for row in found], np.int64)
    highest = np.append(weights * np.array([row["reach"] for row in found], np.int64), 0)
    numbers, paired = {row["terms"]: i for i, row in enumerate(found)}, {}
    for query, terms in queries.select("query", "terms").collect():
        known = np.array([numbers[term] for term in terms if term in numbers], np.int64)
        # Terms of like bounds go together; an odd one is paired with none.
        known = known[np.argsort(highest[known], kind="stable")]
        paired[query] = np.append(known, [len(found)] * (len(known) % 2)).astype(np.int64).reshape(-1, 2)
    return Block(documents, length, pa.array(list(numbers), pa.string()), weights, highest, paired)


def joint_scores(index: DataFrame, block: Block, pairs: np.ndarray) -> np.ndarray:
    """For each pair of terms the highest score that a document holding both has from them, or 0."""
    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros(len(pairs), np.int64)
        for batch in batches:
            for _, table in block.scores(batch):
                step = max(1, _CELLS // table.shape[1])
                for i in range(0, len(pairs), step):
                    a, b = table[pairs[i:i + step, 0]], table[pairs[i:i + step, 1]]
                    np.maximum(best[i:i + step], np.where((a > 0) & (b > 0), a + b, 0).max(axis=1), out=best[i:i + step])
        found = np.flatnonzero(best)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(best[found])], ["pair", "score"])

    joint = np.zeros(len(pairs), np.int64)
    for row in index.mapInArrow(highest, "pair long, score long").groupBy("pair").agg(F.max("score").alias("score")).collect():
        joint[row["pair"]] = row["score"]
    return joint


class _Best:
    """The best documents that one task has found for a query."""

    def __init__(self, pairs: np.ndarray, bounds: np.ndarray, k: int):
        order = np.argsort(bounds, kind="stable")
        self.pairs, self.k, self.hits = pairs[order], k, []
        # What a document can have from a pair and all pairs before it.
        self.reach = np.cumsum(bounds[order])

    def look(self, table: np.ndarray, ids: list) -> None:
        least = self.hits[-1][0] if len(self.hits) == self.k else 1
        # The first pairs can't lift a document to the least score by themselves, so they only count for those that may get there.
        skipped = int(np.searchsorted(self.reach, least))
        score = table[self.pairs[skipped:].ravel()].sum(axis=0)
        rows = np.flatnonzero(score + (self.reach[skipped - 1] if skipped else 0) >= least)
        score = score[rows] + table[self.pairs[:skipped].reshape(-1, 1), rows].sum(axis=0)
        if len(rows) > self.k:
            least = max(least, np.partition(score, -self.k)[-self.k])
        new = [(s, ids[row]) for s, row in zip(score[score >= least].tolist(), rows[score >= least].tolist())]
        self.hits = sorted([*self.hits, *new], key=lambda hit: (-hit[0], hit[1]))[:self.k]


def search_block(index: DataFrame, block: Block, k: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of each task's best documents, the ``k`` best of all among them."""
    pairs, at = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *block.queries.values()]), axis=0, return_inverse=True)
    # A document holds both terms of a pair, or one of them at most.
    bounds = np.maximum(joint_scores(index, block, pairs), block.highest[pairs].max(axis=1, initial=0))[at.ravel()]
    bounds = dict(zip(block.queries, np.split(bounds, np.cumsum([len(terms) for terms in block.queries.values()])[:-1])))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids = {query: _Best(terms, bounds[query], k) for query, terms in block.queries.items()}, pa.array([], pa.null())
        for batch in batches:
            ids = batch.column("id")
            names = ids.to_pylist()
            for first, table in block.scores(batch):
                for found in best.values():
                    found.look(table, names[first:first + table.shape[1]])
        rows = [(query, name, score) for query, found in best.items() for score, name in found.hits]
        if rows:
            query, names, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(names, ids.type), pa.array(score, pa.int64())], ["query", "id", "score"])

    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", index.schema["id"].dataType), T.StructField("score", T.LongType())])
    return index.where("id is not null").mapInArrow(hits, schema)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Terms are runs of digits, letters and non-ASCII characters, with A-Z in
    lower case. A document scores for each of a query's terms by how rare
    the term is, how often it stands there and how long the document is;
    only scores above 0 count, and of equal scores the smaller id comes
    first. Null, empty and blank texts have no terms and are never found.
    Each distinct query row is searched for by itself, also where ids
    repeat. Repeated documents are found once for each row; documents without
    an id count for the statistics only.
    """
    index = _indexed(docs, text_col, id=F.col(id_col))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    asked = _indexed(asked, "text", query=F.monotonically_increasing_id(), query_id=F.col("query_id"))
    documents, length = index.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = 1 + asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0] // BLOCK_TERMS
    folder = run_folder(docs.sparkSession, "search-hits")
    for number in range(blocks):
        part = asked.where((F.size("terms") > 0) & (F.pmod(F.xxhash64("query"), F.lit(blocks)) == number))
        search_block(index, _block(index, part, documents, length), k).write.mode("append").parquet(folder)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = docs.sparkSession.read.parquet(folder).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that score highest for each item of ``benchmark``."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
