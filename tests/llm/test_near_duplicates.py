"""SimHash components against all pairs, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import xxhash

from dealerlens.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in [None, "", "One", "one two", "ÉT É a B c d", "x " * 700, "a b c " * 300 + "d"]:
        assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def roots(nodes, links):
    up = {n: n for n in nodes}

    def find(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        up[high] = low
    return {n: find(n) for n in nodes}


def test_vantage_points_miss_no_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([
        rng.integers(0, 2**63, 3000, dtype=np.uint64),
        *(centres ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64))
          ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(60))]))
    near = [(a, b) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 2]]
    expected = roots(prints.tolist(), [(int(a), int(b)) for a, b in near])
    assert simhash.forest(prints, 2).tolist() == [expected[p] for p in prints.tolist()]
    top = simhash.grow(prints[::7], 3, 2)
    shards = [set(own.tolist()) for _, own in simhash.route(top, prints, 2)]
    assert len(shards) > 4
    assert all(any(int(a) in s and int(b) in s for s in shards) for a, b in near)


def test_components_of_documents(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(5, " ".join(words)), (3, " ".join([*words, "end"])), (9, "other words " * 9), (7, None),
            (6, ""), (None, " ".join(words)), (5, " ".join(words)), (8, "\t\n")]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows],
                                 "doc_id long, text string, bits string, component_id int")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 3), (3, 3), (5, 3), (5, 3), (6, 6), (7, 6), (8, 6), (9, 9)]
    assert sorted(r.doc_id for r in simhash.keep_first(docs).collect()) == [3, 6, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (102, 100), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {
        *((i, 0) for i in range(1, 51)), (101, 100), (102, 100)}
