"""Find passages of a benchmark in documents by shared shingles and exact checks."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm.words import roll, split_words, text_runs
from hostwatch.sources.tables import read_table

SHINGLE = 5
MIN_WORDS = 8
ITEMS_AT_ONCE = 10_000
# Most shingles are ruled out by their last bits.
_LAST_BITS = np.uint64((1 << 22) - 1)


class Items(NamedTuple):
    """Benchmark items ready for the search: ``keys`` are sorted shingles, ``owners`` their items and ``places`` where they stand in them."""

    ids: list
    hashes: list[np.ndarray]
    weights: list[np.ndarray]
    keys: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def _telling(hashes: np.ndarray, weights: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of an item, with their places, of which every similar enough passage has at least one.

    Such a passage shares ``similarity`` of the item's weight or more, so it
    can't lack shingles that weigh more than the rest.
    """
    shingles, sums = roll(hashes, SHINGLE), np.concatenate([[0], np.cumsum(weights)])
    kinds, kind = np.unique(shingles, return_inverse=True)
    weight = np.bincount(kind, weights=sums[SHINGLE:] - sums[:-SHINGLE])
    order = np.argsort(-weight, kind="stable")
    needed = np.searchsorted(np.cumsum(weight[order]), (1 - similarity) * weight.sum() + 1e-6, "right") + 1
    at = np.flatnonzero(np.isin(kind, order[:needed]))
    return shingles[at], at


def _prepare(rows: list, similarity: float) -> Items:
    ids, hashes, weights, keys, owners, places = [], [], [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, data, texts in text_runs(pa.array([text for _, text in rows], pa.string())):
        words = split_words(data, texts)
        for a, b in zip(words.offsets[:-1], words.offsets[1:]):
            hashes.append(words.hashes[a:b])
            weights.append((words.ends - words.starts)[a:b])
            if b - a >= MIN_WORDS:
                found, at = _telling(hashes[-1], weights[-1], similarity)
                keys.append(found)
                owners.append(np.full(len(at), len(ids)))
                places.append(at)
            ids.append(rows[len(ids)][0])
    keys, owners, places = map(np.concatenate, (keys, owners, places))
    order = np.argsort(keys, kind="stable")
    return Items(ids, hashes, weights, keys[order], owners[order], places[order])


def weighted_similarity(x: np.ndarray, x_weights: np.ndarray, y: np.ndarray, y_weights: np.ndarray) -> float:
    """Jaccard similarity of two word sequences' shingles, each weighted by its letters and times of use."""
    def bag(hashes: np.ndarray, weights: np.ndarray) -> dict:
        found = defaultdict(int)
        sums = np.concatenate([[0], np.cumsum(weights)])
        for shingle, weight in zip(roll(hashes, SHINGLE).tolist(), (sums[SHINGLE:] - sums[:-SHINGLE]).tolist()):
            found[shingle] += weight
        return found

    x, y = bag(x, x_weights), bag(y, y_weights)
    common = sum(min(w, y[s]) for s, w in x.items() if s in y)
    total = sum(x.values()) + sum(y.values()) - common
    return common / total if total else 0.0


def _starts(items: Items, hashes: np.ndarray, offsets: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Where items may start, as distinct columns of text, item and word; a start may lie before its text."""
    shingles = roll(hashes, SHINGLE)
    at = np.flatnonzero(used[shingles & _LAST_BITS])
    low, high = (np.searchsorted(items.keys, shingles[at], side) for side in ("left", "right"))
    n = high - low
    entry = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
    at = np.repeat(at, n)
    rows = np.searchsorted(offsets, at, "right") - 1
    whole = at + SHINGLE <= offsets[rows + 1]
    return np.unique(np.stack([rows, items.owners[entry], at - items.places[entry]])[:, whole], axis=1)


def leaks(column: pa.Array, items: Items, similarity: float) -> Iterator[tuple[int, int, int, int, float]]:
    """For each leak in a column of texts: row, item, first word, number of words and similarity."""
    used = np.zeros(int(_LAST_BITS) + 1, bool)
    used[items.keys & _LAST_BITS] = True
    for first, data, texts in text_runs(column):
        words = split_words(data, texts)
        letters, best, tried = words.ends - words.starts, defaultdict(list), set()

        def compare(row: int, item: int, start: int, n: int, trim: bool = False) -> float:
            """The similarity of ``n`` words from ``start`` on, kept if it is enough; ``trim`` cuts ends that the item lacks."""
            end = min(start + n, int(words.offsets[row + 1]))
            start = max(start, int(words.offsets[row]))
            if trim:
                shared = np.flatnonzero(np.isin(roll(words.hashes[start:end], SHINGLE), roll(items.hashes[item], SHINGLE)))
                if not len(shared):
                    return 0.0
                start, end = start + int(shared[0]), start + int(shared[-1]) + SHINGLE
            alike = weighted_similarity(words.hashes[start:end], letters[start:end], items.hashes[item], items.weights[item])
            if alike >= similarity:
                best[row, item].append((-alike, start, end))
            return alike

        for row, item, start in _starts(items, words.hashes, words.offsets, used).T.tolist():
            n = len(items.hashes[item])
            if similarity / 2 <= compare(row, item, start, n) < similarity:
                # Words that were added or left out move the passage's ends.
                reach = int(n * (1 - similarity)) + 1
                for near in range(start - reach, start + reach + 1):
                    if (row, item, near) not in tried:
                        tried.add((row, item, near))
                        compare(row, item, near, n, trim=True)
                        compare(row, item, near, n + reach, trim=True)
        for (row, item), spans in best.items():
            taken = []
            for less, start, end in sorted(spans):
                if all(end <= a or b <= start for a, b in taken):
                    taken.append((start, end))
                    yield first + row, item, start - int(words.offsets[row]), end - start, -less


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, similarity: float) -> Iterator[Items]:
    rows = []
    for row in benchmark.select(id_col, text_col).toLocalIterator():
        rows.append(tuple(row))
        if len(rows) == ITEMS_AT_ONCE:
            yield _prepare(rows, similarity)
            rows = []
    if rows:
        yield _prepare(rows, similarity)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Passages of ``docs`` that repeat a benchmark item, word for word or nearly.

    Returns ``id``, ``item_id``, ``first_word``, ``n_words`` and
    ``similarity``, one row per place. Null and empty texts have none; items
    of fewer than eight words are too common to tell a leak and are left
    out. The benchmark is a query set: it is searched for in blocks of
    10,000 items, each in one pass over the documents.
    """
    kinds = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    schema = f"id {kinds[0]}, item_id {kinds[1].simpleString()}, first_word long, n_words long, similarity double"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def search(items: Items) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(leaks(batch.column(1), items, similarity))
                row, item, first, n, alike = zip(*found) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array([items.ids[i] for i in item], pa.int64() if kinds[1].simpleString() == "bigint" else None),
                     pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(alike, pa.float64())], ["id", "item_id", "first_word", "n_words", "similarity"])

        return texts.mapInArrow(scan, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark, item_col, item_text, similarity):
        result = result.unionByName(search(items))
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, text_col: str = "text",
                  item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    place = docs.columns.index(text_col)

    def clean(rows: DataFrame, items: Items) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for row, *_ in leaks(batch.column(place), items, similarity)]] = False
                yield batch.filter(pa.array(keep))

        return rows.mapInArrow(scan, docs.schema)

    for items in _blocks(benchmark, item_col, item_text, similarity):
        docs = clean(docs, items)
    return docs


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    found = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
