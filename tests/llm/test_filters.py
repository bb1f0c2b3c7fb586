"""Quality rules, line runs and benchmark leaks on rows made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import pytest
import regex

from dealerlens.llm import decontamination, line_runs, quality_rules

SCHEMA = "doc_id long, text string, id string, hash string"
WORDS = [f"word{i}" for i in range(200)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def counted(text):
    """The measures by plain loops."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}))


def test_measures_equal_plain_counting(spark):
    texts = [None, "", " \n\t ", "a b c d e", "a b c d e a b c d e", "x " * 40,
             "same line here\nother\nsame line here\n\n\n", " ".join(WORDS * 2), "é* ü$  x |",
             "1 2 3 4 5 6 1 2 3 4 5 6 7 2 3 4 5 6"]
    found = {r.doc_id: r for r in quality_rules.judge(frame(spark, enumerate(texts))).collect()}
    for i, text in enumerate(texts):
        assert found[i][1:6] == counted(text), text


def test_rules_keep_prose_and_name_what_is_wrong(spark):
    prose = " ".join(WORDS)
    rows = [(1, prose), (1, prose), (2, "too short"), (3, "again and again we say " * 10),
            (4, " ".join(f"{w}***" for w in WORDS)), (5, prose.upper()), (None, None)]
    verdicts = {(r.doc_id, r.broken_rule, r.kept) for r in quality_rules.judge(frame(spark, rows)).collect()}
    assert verdicts == {(1, None, True), (2, "too_short", False), (3, "repeated_words", False),
                        (4, "symbols", False), (5, "no_lower_case", False),
                        (None, "too_short", False)}
    kept = quality_rules.keep_good(frame(spark, rows))
    assert [tuple(r) for r in kept.collect()] == [(1, prose, "x", "y")] * 2


def test_rules_on_an_empty_table(spark):
    assert quality_rules.judge(frame(spark, [])).count() == 0
    assert quality_rules.keep_good(frame(spark, [])).count() == 0


def test_line_runs_leave_the_first_copy(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c \ny"), (3, "b\nx\nc"), (3, "q\nr\ns\nq\nr"),
            (None, "a\nb"), (4, None), (5, ""), (6, "a\nb\nc\nd"), (6, "a\nb\nc\nd")]
    found = line_runs.remove_repeated_runs(frame(spark, rows))
    assert sorted([(r.doc_id or 99, r.text, r.n_lines_removed, r.n_runs_removed, r.id)
                   for r in found.collect()], key=str) == sorted([
        (1, "a\nb\nc\nd", 0, 0, "x"), (2, "x\ny", 3, 1, "x"), (3, "b\nx\nc", 0, 0, "x"),
        (3, "q\nr\ns", 2, 1, "x"), (99, "", 2, 1, "x"), (4, None, 0, 0, "x"), (5, "", 0, 0, "x"),
        (6, "", 4, 1, "x"), (6, "", 4, 1, "x")], key=str)


@pytest.mark.parametrize("min_lines", [1, 2, 3, 5])
def test_line_runs_equal_plain_search(spark, min_lines):
    texts = ["\n".join("abcdefg"[(i * k) % 7] for k in range(12)) for i in range(1, 7)]
    seen, expected = set(), []
    for text in texts:
        lines, gone = text.split("\n"), set()
        for i in range(len(lines) - min_lines + 1):
            run = tuple(lines[i:i + min_lines])
            if run in seen:
                gone |= {*range(i, i + min_lines)}
            seen.add(run)
        expected.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    found = line_runs.remove_repeated_runs(frame(spark, enumerate(texts)), min_lines=min_lines)
    assert [r.text for r in found.orderBy("doc_id").collect()] == expected


def test_single_lines_count_from_five_words_on(spark):
    passage = " ".join(WORDS[:70])
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\n {passage}\nfour"), (3, passage),
            (4, "a b c d e\nfive\na b c d"), (5, "a b c d\nsix\na b c d e\nseven\na b c d e")]
    found = line_runs.remove_repeated_runs(frame(spark, rows)).where("n_lines_removed > 0")
    assert [(r.doc_id, r.text, r.n_lines_removed, r.n_runs_removed)
            for r in found.orderBy("doc_id").collect()] == [
        (2, "three\nfour", 1, 1), (3, "", 1, 1), (5, "a b c d\nsix\nseven", 2, 2)]


def test_leaks_with_other_numbers_and_names(spark):
    # Made up for the test: a question and variants of it.
    asked = ("A train leaves Paris at 9 with 120 guests and stops for 15 minutes before "
             "it meets the coach from Paris that carries 120 more people to the lake")
    other = asked.replace("120", "75").replace("15 minutes", "2 hours").replace("Paris", "Lyon")
    mixed = other.replace("carries 75", "carries 80")
    filler = " ".join(WORDS[:37])
    rows = [(1, f"{filler} {asked} {filler}"), (2, f"{filler} {other}"), (3, filler), (4, mixed),
            (5, None), (6, ""), (7, asked[:40]), (None, asked), (8, other), (8, other)]
    benchmark = spark.createDataFrame([(7, asked), (7, asked), (8, None), (9, "short one")],
                                      "item_id long, text string")
    found = decontamination.leaks(frame(spark, rows), benchmark)
    assert {r.key.id: r.item_ids for r in found.collect()} == {
        1: [7], 2: [7], None: [7], 8: [7]}
    left = decontamination.without_leaks(frame(spark, rows), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 6, 7]
    assert decontamination.without_leaks(frame(spark, rows), benchmark.limit(0)).count() == len(rows)


def test_leaks_are_found_at_every_offset(spark):
    # Made up for the test: a question, and the same with another name and other numbers.
    asked = ("Tom has 3 apples and 4 pears. Tom eats 2 of them each day. "
             "Tom then buys 5 more. How many are left?")
    other = ("Ann has 6 apples and 9 pears. Ann eats 7 of them each day. "
             "Ann then buys 8 more. How many are left?")
    rows = [(i, " ".join([*WORDS[:i], other, *WORDS[50:60]])) for i in range(6)]
    benchmark = spark.createDataFrame([(1, asked)], "item_id long, text string")
    found = decontamination.leaks(frame(spark, rows), benchmark)
    assert sorted((r.key.id, r.item_ids, r.shared_words) for r in found.collect()) == [
        (i, [1], 20) for i in range(6)]


def plain_leaks(doc, item):
    """Longest overlap of a document with an item that counts, alignment by alignment."""
    def read(text):
        marked = text
        for pattern, placeholder in ((decontamination.NAME, "<name>"), (decontamination.NUMBER, "<number>"),
                                     (decontamination.UNIT, "<unit>")):
            marked = regex.sub(pattern, placeholder, marked)
        return text.split(), marked.lower().split()

    (words, own), (asked, template) = read(doc), read(item)
    best = 0
    for shift in range(-len(asked), len(words)):
        same = [0 <= shift + j < len(own) and own[shift + j] == t for j, t in enumerate(template)]
        shared = [j for j, x in enumerate(same) if x]
        slots = {(asked[j], words[shift + j]) for j in shared
                 if regex.search("<(name|number|unit)>", template[j])}
        if (any(all(same[j:j + 6]) for j in range(len(same) - 5)) and len(slots) == len({a for a, _ in slots})
                and len(shared) >= 11 and (2 * len(shared) >= len(asked) or len(shared) >= 25)):
            best = max(best, len(shared))
    return best


def test_leaks_equal_a_plain_search(spark):
    # Made up for the test: questions with numbers and names, cut, changed and mixed into texts.
    rng = random.Random(8)
    parts = ["boxes", "and", "then", "Tom", "Ann", "3", "12", "7 days", "with", "the", "red", "cart", "buys"]
    items = {i: "One " + " ".join(rng.choice(parts) for _ in range(rng.randint(9, 40))) for i in range(12)}
    docs = {}
    for i in range(150):
        own = rng.choice(list(items.values())).split()
        own = own[rng.randrange(4):len(own) - rng.randrange(4)]
        for _ in range(rng.randrange(4)):
            own[rng.randrange(len(own))] = rng.choice(["5", "Eve", "new", "12"])
        docs[i] = " ".join([*WORDS[:rng.randrange(9)], *own, *WORDS[60:60 + rng.randrange(9)]])
    found = decontamination.leaks(frame(spark, docs.items()),
                                  spark.createDataFrame(list(items.items()), "item_id long, text string"))
    expected = {}
    for i, doc in docs.items():
        shared = {k: n for k, item in items.items() if (n := plain_leaks(doc, item))}
        if shared:
            expected[i] = (sorted(shared), max(shared.values()))
    assert {r.key.id: (r.item_ids, r.shared_words) for r in found.collect()} == expected
    assert 20 < len(expected) < 150


def test_long_lists_of_numbers_take_linear_time(spark):
    rows = [(1, " ".join(str(i % 997) for i in range(60_000)))]
    benchmark = spark.createDataFrame([(1, "Go on with 1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    found = decontamination.leaks(frame(spark, rows), benchmark).collect()
    assert [r.item_ids for r in found] == [[1]]
