"""SimHash fingerprints and their groups against plain Python."""

import numpy as np
import pytest
import xxhash

from hostwatch.llm import simhash_groups as S


def plain_fingerprint(text, words):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_and_groups(spark, monkeypatch):
    monkeypatch.setattr(S, "_SLICE", 50)
    draw = np.random.default_rng(3)
    long = " ".join(draw.choice([f"w{i}" for i in range(500)], 3000))
    texts = [(1, None), (2, " \n"), (3, "One Two"), (4, "one\ttwo"), (5, long), (6, long + " end"), (6, long), (None, long), (8, "É é"), (9, "x" * 200 + " y z")]
    df = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, fingerprint string")
    found = S.simhash_groups(df, words=3).collect()
    prints = sorted((i or 0, plain_fingerprint(t, 3)) for i, t in texts)
    assert sorted((r["id"] or 0, r["fingerprint"] % 2**64) for r in found) == prints
    component = {r["id"]: r["component_id"] for r in found}
    assert component[1] == component[2] == 1 and component[3] == component[4] == 3 and component[None] is None
    assert S.simhash_groups(df.where("false")).count() == 0


@pytest.mark.parametrize("crowd", [0, 32])
def test_pairs_connect_all_within_two_bits(spark, monkeypatch, crowd):
    """A family within a few bits and strangers, compared pair by pair and as a crowd."""
    monkeypatch.setattr(S, "CROWD", crowd)
    draw = np.random.default_rng(8)
    seeds = draw.integers(-2**63, 2**63 - 1, 6)
    values = {int(s) ^ S._signed(int(sum(1 << int(b) for b in draw.choice(64, n, replace=False)))) for s in seeds for n in [0, 1, 1, 2, 3, 4, 5] * 4}
    pairs = [tuple(r) for r in S.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()]

    def components(links):
        root = {v: v for v in values}

        def find(v):
            while root[v] != v:
                v = root[v]
            return v

        for a, b in links:
            root[find(a)] = find(b)
        members = {}
        for v in values:
            members.setdefault(find(v), set()).add(v)
        return sorted(map(sorted, members.values()))

    close = [(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in pairs)
    assert close and components(pairs) == components(close)
