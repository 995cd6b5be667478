"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hostwatch.llm import ranked_search as R

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def brute(docs, queries, k):
    counted = [(i, terms(text)) for i, text in docs]
    n, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    for query, text in queries:
        scored = []
        for i, c in counted:
            average = 10 + 90 * c.total() * n // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * average))
                        for t in terms(text) if t in c)
            if score > 0 and i is not None:
                scored.append((-score, i))
        yield from ((query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("block_terms,cells", [(20_000, 1 << 22), (10, 50)])
def test_equals_scoring_everything(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(R, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(R, "_CELLS", cells)
    monkeypatch.setattr(R, "_SLICE", 40)
    draw = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(60)]
    odds = np.arange(1, 61) ** -1.0
    docs = [(i, " ".join(draw.choice(vocabulary, draw.integers(1, 40), p=odds / odds.sum()))) for i in range(400)]
    docs += [(400 + i, docs[3][1]) for i in range(15)] + [(500, None), (501, " ,;"), (502, "Été É-été W1_w2 W3"), (None, docs[3][1]), (503, "w9 " * 3000)]
    queries = [(1, docs[3][1]), (2, "w1 W1 w2, absent"), (3, None), (4, "absent"), (5, " ".join(vocabulary)), (6, "été"), (6, "w59 w58"), (None, "w7")]
    table = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, n int, score int").repartition(3)
    asked = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    found = R.search(table, asked, k=10).collect()
    key = lambda row: (row[0] or 0, row[3], row[1])
    assert sorted(map(tuple, found), key=key) == sorted(brute(docs, queries, 10), key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert R.search(docs.where("false"), items).count() == 0
    assert R.search(docs, items.where("false")).count() == 0
