"""Fingerprints for edit distance against a plain version, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from dealerlens.llm import order_minhash
from dealerlens.llm.order_minhash import ORDERS, fingerprint, likeness

WORDS = [f"w{i}" for i in range(3000)]


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r[0] for r in rows.orderBy("i").select(fingerprint(F.col("text"))).collect()]


def plain_signs(runs, hashed):
    """The two smallest numbered runs in each order, in the order of the text."""
    seen, numbers = Counter(), []
    for place, run in enumerate(runs):
        numbers.append((hashed[run, seen[run]], place))
        seen[run] += 1
    return [tuple(h for h, _ in sorted(sorted((h ^ order << 58, p) for h, p in numbers)[:2],
                                       key=lambda x: x[1])) for order in range(ORDERS)]


def test_signs_are_shared_where_the_picked_runs_are(spark):
    rng = random.Random(1)
    base = [rng.choice(WORDS[:60]) for _ in range(400)]
    texts = [base, base[:200] + WORDS[:200], base[200:] + base[:200], ["a"] * 50, ["a"] * 60, WORDS[:2],
             WORDS[:3], base + base]
    runs = [[" ".join(t[i:i + 3]) for i in range(max(1, len(t) - 2))] for t in texts]
    # The operator's own numbers: each run's hash, and another one for each repetition.
    mask = ~order_minhash.PLACES
    every = {(run, n) for own in runs for run, count in Counter(own).items() for n in range(count)}
    frame = spark.createDataFrame([(run, run.split(" "), n) for run, n in sorted(every)],
                                  "run string, w array<string>, n int")
    word = [F.get("w", F.lit(k)) for k in range(3)]
    first = F.xxhash64(*word).bitwiseAND(F.lit(mask))
    number = F.when(F.col("n") == 0, first).otherwise(
        F.xxhash64(first, F.col("n") - 1).bitwiseAND(F.lit(mask)))
    hashed = {(r[0], r[1]): r[2] % 2**64 for r in frame.select("run", "n", number).collect()}
    signed = {k: v ^ 1 << 63 for k, v in hashed.items()}
    plain = [plain_signs(own, signed) for own in runs]
    found = prints(spark, [" ".join(t) for t in texts])
    for a in range(len(texts)):
        for b in range(a):
            expected = sum(x == y for x, y in zip(plain[a], plain[b]))
            same = sum(found[a][i:i + 4] == found[b][i:i + 4] for i in range(0, 4 * ORDERS, 4))
            assert same == expected, (a, b)


def test_likeness_falls_with_edits(spark):
    rng = random.Random(2)
    base = [rng.choice(WORDS) for _ in range(600)]
    few, more = list(base), list(base)
    for i in rng.sample(range(600), 6):
        few[i] = "new"
    for i in rng.sample(range(600), 60):
        more[i] = "new"
    moved = base[300:] + base[:300]
    found = prints(spark, [" ".join(t) for t in (base, few, more, moved, WORDS[:600])])
    frame = spark.createDataFrame([(found[0], f) for f in found], "a string, b string")
    near = [r[0] for r in frame.select(likeness(F.col("a"), F.col("b"))).collect()]
    assert near[0] == 1 and near[0] > near[1] > near[2] > near[4] and near[3] < 0.8 and near[4] < 0.05


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one  two", "one two", "\tone\ntwo ", "x " * 200_000, "é 𝄞 漢字"]
    found = prints(spark, texts)
    assert all(len(f) == 4 * ORDERS for f in found)
    assert found[0] == found[1] == found[2] and found[4] == found[5] == found[6]
    assert len(set(found)) == 5
    empty = spark.createDataFrame([], "text string, place long")
    assert empty.select(fingerprint(F.col("text")), likeness(F.col("text"), F.col("text"))).collect() == []
