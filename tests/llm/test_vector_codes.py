"""Vector codes against plain numpy, on small tables with odd rows."""

import numpy as np
import pytest

from hostwatch.llm.vector_codes import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute(vectors, positions, size, rounds):
    """Codebooks and codes of vectors in the order of their ids."""
    parts = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64).reshape(len(vectors), positions, -1)
    books = parts[:size].transpose(1, 0, 2).copy()

    def assign():
        return np.stack([((parts[:, p, None] - books[p]) ** 2).sum(-1) for p in range(positions)], 1)

    for _ in range(rounds):
        nearest = assign().argmin(-1)
        for p in range(positions):
            for entry in range(books.shape[1]):
                mine = parts[nearest[:, p] == entry, p]
                if len(mine):
                    books[p, entry] = mine.sum(0) // len(mine)
    return books, assign()


@pytest.mark.parametrize("rounds", [1, 4])
def test_codes_equal_plain_lloyd(spark, rounds):
    draw = np.random.default_rng(5)
    good = [[float(x) for x in row] for row in draw.normal(0, 0.3, (300, 8)).astype(np.float32)]
    good[40:140] = [good[40]] * 100
    rows = [(i, v, i % 3 or None, "clash") for i, v in enumerate(good)]
    odd = [(1000, None, 1, "x"), (1001, [1.0] * 7 + [None], 1, "x"), (1002, [float("nan")] + [0.0] * 7, 1, "x"),
           (1003, [float("-inf")] * 8, 1, "x"), (1004, [0.5] * 3, 1, "x"), (1005, [], 1, "x")]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    codes, books = vector_codes(df, positions=4, size=8, rounds=rounds, keep=["label"])
    expected_books, apart = brute(good, 4, 8, rounds)
    assert (books == expected_books).all()
    found = {r["id"]: r for r in codes.collect()}
    assert sorted(found) == list(range(300))
    for i in range(300):
        assert list(found[i]["code"]) == apart[i].argmin(-1).tolist()
        assert found[i]["error"] == apart[i].min(-1).sum() and found[i]["label"] == (i % 3 or None)


def test_few_repeated_and_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0, 3.0], 1, ""), (7, [1.0, 2.0, 3.0], 1, ""), (7, [1.0, 2.0, 3.0], 1, ""), (8, [1e30, 0.0, 0.0], 1, "")], SCHEMA)
    codes, books = vector_codes(df, positions=2)
    assert books.shape == (2, 4, 2)
    assert sorted((r["id"] or 0, r["error"]) for r in codes.collect()) == [(0, 0), (7, 0), (7, 0), (8, 0)]
    codes, books = vector_codes(df.where("false"))
    assert codes.count() == 0 and books.size == 0
