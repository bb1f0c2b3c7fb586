"""Repeated passages and byte strings against plain search, on made-up rows."""

from __future__ import annotations

import collections

import numpy as np
import pytest

from dealerlens.llm import repeated_bytes, repeated_passages, texts

SCHEMA = "doc_id long, text string, key string, places int"


def rows():
    rng = np.random.default_rng(2)
    word = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    shared, other = word(70), word(120)
    return [(9, shared), (3, f"{word(20)} {shared} {word(9)}"), (4, f"{word(31)}\n{shared}\t{word(3)}"),
            (5, other), (6, other), (6, other), (1, f"{word(77)} {other} {other[:300]}"), (7, None),
            (8, ""), (2, " \n"), (None, f"{shared} é {word(60)}"), (None, word(40)), (10, "ab" * 300),
            (11, "same " * 400), (12, f"{word(60)} {shared[5:]}"), (13, "é" * 150)]


def frame(spark, given):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in given], SCHEMA)


def test_every_difference_is_in_the_cover():
    cover = repeated_passages.COVER
    assert {(a - b) % repeated_passages.PERIOD for a in cover for b in cover} == {
        *range(repeated_passages.PERIOD)}


def test_passages_equal_plain_search(spark):
    given = [(i, (t or "").encode().split()) for i, t in rows()]
    first = {}
    rank = lambda i: 99 if i is None else i
    for i, words in given:
        for k in range(len(words) - 49):
            window = tuple(words[k:k + 50])
            first[window] = min(first.get(window, 99), rank(i))
    expected = []
    for i, words in given:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < rank(i)
                for j in range(50)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((rank(i), len(words), len(gone), kept))
    found = repeated_passages.remove_repeated_passages(frame(spark, rows())).collect()
    assert sorted((rank(r[0]), *r[1:]) for r in found) == sorted(expected)
    assert repeated_passages.remove_repeated_passages(frame(spark, [])).count() == 0


@pytest.mark.parametrize("together", [1000, 1])
def test_bytes_equal_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(repeated_bytes, "SORTED_TEXTS", together)
    given = [(i, (t or "").encode()) for i, t in rows()]
    often = collections.Counter(t[k:k + 200] for _, t in given for k in range(len(t) - 199))
    expected = []
    for i, t in given:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if often[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        expected.append((str(i), len(t), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))),
                         bytes(b for b, x in zip(t, gone, strict=True) if not x)))
    found = repeated_bytes.remove_repeated_bytes(frame(spark, rows())).collect()
    assert sorted((str(r[0]), *r[1:4], bytes(r[4])) for r in found) == sorted(expected)
    assert repeated_bytes.remove_repeated_bytes(frame(spark, [])).count() == 0


def test_joins_lose_no_match_and_move_few_other_rows(spark):
    some = spark.range(0, 100_000, 37).selectExpr("id AS key", "id * 2 AS double").checkpoint()
    every = spark.range(100_000).selectExpr("id AS key", "'x' AS double_text")
    tested = texts._tested(every, some, "key")
    assert tested.where("NOT met AND key % 37 = 0").count() == 0
    assert tested.where("met AND key % 37 != 0").count() < 300
    assert texts.matched(every, some).where("double = 2 * key").count() == 2703
    left = texts.attached(every, some)
    assert (left.count(), left.where("double IS NOT NULL").count()) == (100_000, 2703)
    assert texts.attached(every, some.limit(0)).where("double IS NULL").count() == 100_000


def test_blind_trie_finds_the_first_equal_suffix():
    rng = np.random.default_rng(4)
    own = [bytes(x) for x in rng.integers(97, 99, (400, 9), dtype=np.uint8)]
    assert repeated_bytes.blind_trie(own) == [own.index(x) for x in own]
