"""Identify a text's languages as a mixture, from letter n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostwatch.llm.words import mix, text_runs
from hostwatch.sources.tables import read_table

BUCKETS = 1 << 15
UNKNOWN = "und"
_ROUNDS = 12
_GRAM = 3


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each run of texts the buckets of its n-grams and the offsets of the texts in them.

    Texts are put in lower case; whatever isn't a letter counts as one
    blank, so marks and digits say nothing about the language.
    """
    column = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(column, "")), r"\PL+", " ")
    for _, data, texts in text_runs(column):
        n = max(len(data) - _GRAM + 1, 0)
        codes = np.zeros(n, np.uint64)
        for j in range(_GRAM):
            codes = codes * np.uint64(256) + data[j:j + n]
        ends = np.maximum(texts[1:] - _GRAM + 1, texts[:-1])
        inside = np.zeros(n + 1, np.int32)
        np.add.at(inside, np.minimum(texts[:-1], n), 1)
        np.add.at(inside, np.minimum(ends, n), -1)
        keep = np.cumsum(inside[:n]) > 0
        offsets = np.concatenate([[0], np.cumsum(ends - texts[:-1])])
        yield (mix(codes[keep]) % np.uint64(BUCKETS)).astype(np.int64), offsets


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        labels = batch.column(1).to_pylist()
        first = 0
        for buckets, offsets in _grams(batch.column(0)):
            run = np.array(labels[first:first + len(offsets) - 1], object)
            owners = np.repeat(np.arange(len(run)), np.diff(offsets))
            for label in {*run}:
                counts = np.bincount(buckets[(run == label)[owners]], minlength=BUCKETS)
                totals[label] = totals.get(label, 0) + counts
            first += len(run)
    for label, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["label", "gram", "n"])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log-probabilities of hashed n-grams in each language, from all labelled texts.

    Rows without text or language are left out. The result has one row per
    bucket and a column per language, so it doesn't grow with the texts.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("label")).where("text is not null and label is not null")
    counted = labelled.mapInArrow(_count, "label string, gram long, n long").groupBy("label", "gram").agg(F.sum("n").alias("n")).toPandas()
    labels = sorted(counted["label"].unique())
    counts = np.full((BUCKETS, len(labels)), 0.5)
    for i, label in enumerate(labels):
        own = counted[counted["label"] == label]
        counts[own["gram"].to_numpy(), i] += own["n"].to_numpy()
    return labels, np.log(counts / counts.sum(axis=0))


def mixture(logs: np.ndarray, penalty: float) -> np.ndarray:
    """Language proportions of one text, given the log-likelihood of each n-gram in each language.

    Expectation-maximisation over all languages; then the least used one is
    dropped as long as that loses less log-likelihood than ``penalty``.
    """
    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
    shares = np.full(logs.shape[1], 1 / logs.shape[1])

    def fit(shares: np.ndarray) -> tuple[np.ndarray, float]:
        for _ in range(_ROUNDS):
            joint = odds * shares
            shares = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return shares, float(np.log(odds @ shares).sum())

    shares, fitted = fit(shares)
    while (shares > 0).sum() > 1:
        fewer = shares.copy()
        fewer[np.argmin(np.where(shares > 0, shares, 2))] = 0
        fewer, less = fit(fewer / fewer.sum())
        if fitted - less > penalty:
            break
        shares, fitted = fewer, less
    return shares


def _predictor(labels: list[str], table: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            lettered = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_pylist()
            for buckets, offsets in _grams(batch.column(1)):
                logs = table[buckets]
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    if not labels or not lettered[len(names)]:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    # Neighbouring n-grams share letters; a group of them is one observation.
                    pieces = np.add.reduceat(logs[a:b], np.arange(0, b - a, 8)) / _GRAM if b > a else np.zeros((1, len(labels)))
                    shares = mixture(pieces, np.log(len(pieces) + 1))
                    names.append(labels[int(shares.argmax())])
                    scores.append(float(min(1, shares.max())))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, labels: list[str], table: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The main language of every text and its share of the text.

    Returns one row per input row: ``id``, ``lang_pred`` and ``score``. Null
    texts and texts without a letter are ``und`` with score 0. Only the text
    is looked at.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _predictor(labels, table), f"id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of ``documents``, learnt from the four fifths that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5, F.lit(1))
    labels, table = learn_languages(docs.where(fold != 0))
    found = identify_languages(docs, labels, table)
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 5, F.lit(1)) == 0
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score")
