"""Repair of conversations whose turns were lost, repeated, cut off or mislabelled.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Rows are kept, given the other role or deleted, and empty
turns are inserted, at the least total cost.  Of equally cheap repairs the one
whose edits spell the least word is taken.

The costs are found backwards, row by row, for many conversations at once.
What is left is a graph of the edits that belong to some cheapest repair.  They
are ranked by their own initial, then by the word of two edits that they begin,
then of four, eight and so on: each doubling joins the ranks of an edit and of
the best edit that follows so many steps later, and keeps a pointer to that
one.  The pointers then lead through the least word.

Only a few numbers for each row travel to find the repair.  The texts follow on
their own, streamed past the edits, so that no task holds a conversation whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3
#: The edits' initials: delete, insert, keep, re-role.  Their order decides between equal costs.
LETTERS = np.frombuffer(b"DIKR", np.uint8)
#: The role that an edit may give after each state: nothing yet, system, user, assistant.
GIVEN = ("user", "user", "assistant", "user")
NEXT = np.array([2, 2, 3, 2])
#: State after keeping a row whose role begins with s, u, a or another letter; -1 where it can't stay.
KEPT = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
#: Cost of ending in each state: a last user turn, or a lone system turn, needs more turns.
AT_END = np.array([0, 2 * INSERT, INSERT, 0])
NEVER = 1 << 40


def _marked(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The rows with NULL roles and texts as a blank, and two hashes that tell them apart."""
    return turns.select(
        turns[conv_id].alias("conv_id"), turns[turn].cast("long").alias("turn"),
        F.coalesce(turns[role], F.lit(" ")).alias("role"), F.coalesce(turns[text], F.lit(" ")).alias("text"),
    ).withColumns({"mark": F.xxhash64("role", "text"), "mark2": F.xxhash64(F.lit(1), "text", "role")})


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in parts that end where a conversation does."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ids = batch.column("conv_id")
        if held and held[-1].column("conv_id")[-1].as_py() != ids[0].as_py():
            yield pa.Table.from_batches(held)
            held = []
        last = starts(ids)[-1]
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def starts(ids: pa.Array) -> np.ndarray:
    """Where each run of equal values begins; NULLs are equal."""
    codes = ids.dictionary_encode("encode").indices.to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])


def seen_before(conversation: np.ndarray, mark: np.ndarray, mark2: np.ndarray) -> np.ndarray:
    """Mask of the rows that an earlier row of the conversation equals."""
    order = np.lexsort((mark2, mark, conversation))
    same = np.ones(len(order) - 1, bool)
    for values in (conversation, mark, mark2):
        same &= values[order][1:] == values[order][:-1]
    out = np.zeros(len(order), bool)
    out[order[1:]] = same
    return out


def costs_left(begin: np.ndarray, end: np.ndarray, initial: np.ndarray, gone: np.ndarray,
               cut: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Least cost from each place and state to the end, and the costs of keeping and re-roling.

    A conversation of n rows has n + 1 places, one before each row and one at
    the end.  Rows that are ``gone`` can only be deleted.  The list has, for
    keep and re-role, what a row costs in each state and the state after it.
    """
    to = KEPT[:, initial].T
    price = np.where(gone, NEVER, CUT_OFF * cut)[:, None]
    choices = [(np.where(to < 0, NEVER, price), np.maximum(to, 0)),
               (np.broadcast_to(price + RELABEL, to.shape), np.broadcast_to(NEXT, to.shape))]
    count = np.arange(len(begin))
    left = np.zeros((len(initial) + len(begin), 4), np.int64)
    left[end + count] = AT_END
    order = np.argsort(begin - end, kind="stable")
    length = (end - begin)[order]
    for back in range(1, int(length[0]) + 1):
        open_ = order[:np.searchsorted(-length, -back, side="right")]
        row = end[open_] - back
        after = left[row + open_ + 1]
        best = DELETE + after
        for price, to in choices:
            best = np.minimum(best, price[row] + np.take_along_axis(after, to[row], 1))
        left[row + open_] = np.minimum(best, np.minimum(
            INSERT + best[:, NEXT], 2 * INSERT + best[:, NEXT[NEXT]]))
    return left, choices


def cheapest_edits(place: np.ndarray, left: np.ndarray,
                   choices: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Every edit of some cheapest repair: the node it leaves, its letter's number and the node it leads to.

    A node is a place and a state; ``place`` gives the place before each row.
    """
    state = np.arange(4)
    after = left[place + 1]
    found = []
    options = [(0, place, DELETE + after, (place[:, None] + 1) * 4 + state),
               (1, np.arange(len(left)), INSERT + left[:, NEXT], np.arange(len(left))[:, None] * 4 + NEXT),
               *((letter, place, price + np.take_along_axis(after, to, 1), (place[:, None] + 1) * 4 + to)
                 for letter, (price, to) in enumerate(choices, 2))]
    for letter, at, cost, target in options:
        row, q = np.nonzero(cost == left[at])
        found.append(np.stack([at[row] * 4 + q, np.full(len(row), letter), target[row, q]]))
    edits = np.concatenate(found, 1)
    return edits[:, np.argsort(edits[0], kind="stable")]


def least_words(edits: np.ndarray, first: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Letters of the least word from each of the nodes ``first``, and the words' lengths.

    ``edits`` is sorted by the node that an edit leaves.
    """
    source, letter, end = edits
    group = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
    own = np.arange(len(source))

    def best(rank: np.ndarray) -> np.ndarray:
        """The edit with the least rank at each node, or -1."""
        out = np.full(nodes, -1)
        out[source[group]] = np.minimum.reduceat(rank * len(source) + own, group) % len(source)
        return out

    rank = letter + 1
    jumps = []
    while True:
        follow = best(rank)[end]
        going = follow >= 0
        if not going.any():
            break
        jumps.append(follow)
        pair = rank * (int(rank.max()) + 1) + np.where(going, rank[follow], 0)
        rank = np.unique(pair, return_inverse=True)[1] + 1
        end = np.where(going, end[follow], end)

    edit, step, word = best(rank)[first], np.zeros(len(first), np.int64), np.arange(len(first))
    for k in range(len(jumps) - 1, -1, -1):
        later = jumps[k][edit]
        going = later >= 0
        edit = np.r_[edit, later[going]]
        step, word = np.r_[step, step[going] + (1 << k)], np.r_[word, word[going]]
    return LETTERS[letter[edit[np.lexsort((step, word))]]], np.bincount(word, minlength=len(first))


def _judge(rows: pa.Table) -> pa.RecordBatch:
    """One row for each conversation of ``rows``: its faults and its repair."""
    def numbers(name: str) -> np.ndarray:
        return rows.column(name).combine_chunks().to_numpy(zero_copy_only=False)

    ids = rows.column("conv_id").combine_chunks()
    begin = starts(ids)
    end = np.r_[begin[1:], len(ids)]
    conversation = np.repeat(np.arange(len(begin)), end - begin)
    initial, blank = numbers("initial"), numbers("blank")
    repeated = ~blank & seen_before(conversation, numbers("mark"), numbers("mark2"))
    cut = numbers("cut") & ~blank & ~repeated

    known = ~numbers("no_turn")
    turn = rows.column("turn").combine_chunks().fill_null(0).to_numpy()
    inside = conversation[1:] == conversation[:-1]
    new_turn = known & ~np.r_[False, inside & known[:-1] & (turn[1:] == turn[:-1])]
    some = np.logical_or.reduceat(known, begin)
    lowest = np.minimum.reduceat(np.where(known, turn, np.iinfo(np.int64).max), begin)
    span = np.where(some, turn[end - 1] - np.where(some, lowest, 0) + 1, 0)
    pair = initial[:-1] * 4 + initial[1:]
    illegal = np.r_[inside & ~np.isin(pair, [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1]), False]

    left, choices = costs_left(begin, end, initial, blank | repeated, cut)
    place = np.arange(len(ids)) + conversation
    edits = cheapest_edits(place, left, choices)
    letters, size = least_words(edits, place[begin] * 4, 4 * len(left))
    stops = np.cumsum(size)
    text = letters.tobytes().decode("ascii")

    def total(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask.astype(np.int64), begin)

    return pa.RecordBatch.from_pydict({
        "conv_id": ids.take(pa.array(begin)), "gaps": span - total(new_turn), "blank": total(blank),
        "duplicate": total(repeated), "truncated": total(cut), "illegal": total(illegal),
        "cost": left[place[begin], 0],
        "audit": pa.array([text[a:b] for a, b in zip(stops - size, stops, strict=True)])})


class _Repaired:
    """Applies the edits of one conversation to its rows and hashes what they leave."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, 0
        self.hash = hashlib.sha256()
        self.first = True

    def _emit(self, role: str, text: str, state: int) -> None:
        self.hash.update(f"{'' if self.first else chr(10)}{role}:{text}".encode("utf-8", "replace"))
        self.first, self.state = False, state

    def insert(self) -> None:
        """Applies the insertions that are next."""
        while self.audit.startswith("I", self.at):
            self._emit(GIVEN[self.state], "", int(NEXT[self.state]))
            self.at += 1

    def take(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self._emit(role, text, int(KEPT[self.state]["sua".index(role[0])]))
        elif edit == "R":
            self._emit(GIVEN[self.state], text, int(NEXT[self.state]))

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def _initial(role: Column) -> Column:
    """Number of the role's first letter in ``KEPT``."""
    return (F.when(role.startswith("s"), 0).when(role.startswith("u"), 1)
            .when(role.startswith("a"), 2).otherwise(3))


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The faults and the cheapest repair of every conversation in ``turns``.

    Rows are taken by turn, NULL turns first; rows that share a turn come in a
    fixed order that depends on their contents only.  A row's first fault
    counts: blank, equal to an earlier row in role and text, or cut off (its
    last visible character ends no sentence).  Blank and repeated rows must go.
    A NULL role or text counts as one blank, and a role that begins with none
    of s, u and a can't stay.

    Returns ``conv_id``, ``gaps`` (turns missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours in
    the wrong order), ``cost``, ``audit`` (initials of the edits: Delete,
    Insert, Keep, Re-role) and ``repaired_sha256`` of the repaired
    conversation's ``role:text`` lines.  Rows with a NULL ``conv_id`` are one
    conversation.  Other columns are ignored, and no rows give no result.
    """
    rows = _marked(turns, conv_id, turn, role, text)
    judged = T.StructType([T.StructField("conv_id", rows.schema["conv_id"].dataType), *(
        T.StructField(name, T.LongType())
        for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        T.StructField("audit", T.StringType())])
    last = F.right(F.btrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    narrow = rows.select(
        "conv_id", "turn", F.col("turn").isNull().alias("no_turn"), _initial(F.col("role")).alias("initial"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"), "mark", "mark2")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole(b for b in batches if b.num_rows):
            yield _judge(part)

    found = (narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "mark", "mark2")
             .mapInArrow(judge, judged))

    result = T.StructType([*judged.fields, T.StructField("repaired_sha256", T.StringType())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, body = None, None
        for batch in batches:
            done = []
            for i, (audit, who, what) in enumerate(zip(*(
                    batch.column(n).to_pylist() for n in ("audit", "role", "text")), strict=True)):
                if audit is None:
                    body.take(who, what)
                else:
                    if body:
                        done.append(head.append_column("repaired_sha256", pa.array([body.digest()])))
                    head, body = batch.select(judged.fieldNames()).slice(i, 1), _Repaired(audit)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if body:
            yield head.append_column("repaired_sha256", pa.array([body.digest()]))

    both = found.unionByName(rows, allowMissingColumns=True)
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "mark", "mark2")
            .drop("turn", "mark", "mark2").mapInArrow(finish, result))
