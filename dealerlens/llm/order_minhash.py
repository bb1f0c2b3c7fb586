"""Document fingerprints that tell how far apart two texts are in edits.

A text is taken as its runs of ``RUN_WORDS`` words, each numbered by how often
it came before, so that repetitions count.  Each of ``ORDERS`` orders of these
runs picks its two smallest; their order in the text is kept, and a hash of the
two in that order is one sign of the fingerprint.  Two texts share a sign if
they share both runs and have them in the same order, so moved passages count
as edits, which a plain comparison of word sets would not see.

A fingerprint is a Spark expression over one row: no shuffle and no state, and
its size doesn't depend on the text's length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlens.llm.words import let, words

RUN_WORDS = 3
#: A power of two: the first bits of a run's number tell which order it comes first in.
ORDERS = 64
PICKED = 2
SIGN_DIGITS = 4

#: A run is one number: a hash in the upper bits, its place in the text in the lower.
PLACE_BITS = 30
PLACES = (1 << PLACE_BITS) - 1


def _hash(run: Column) -> Column:
    return run.bitwiseAND(F.lit(~PLACES))


def _place(run: Column) -> Column:
    return run.bitwiseAND(F.lit(PLACES))


def _runs(tokens: Column, size: int) -> Column:
    """The runs of ``size`` words as sorted numbers; all words if they are fewer."""
    def numbers(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(1))), lambda x, i: (
            _hash(F.xxhash64(x, *(F.get(w, i + k) for k in range(1, size)))).bitwiseOR(i.cast("long"))))

    return F.sort_array(let(tokens, numbers))


def _numbered(runs: Column) -> Column:
    """Sorted ``runs`` with a number of its own for each repetition of a run."""
    def again(r: Column, same: bool) -> Column:
        def test(x: Column, i: Column) -> Column:
            equal = F.coalesce(_hash(F.get(r, i - 1)) == _hash(x), F.lit(False))
            return equal if same else ~equal
        return F.filter(r, test)

    def number(more: Column) -> Column:
        """``more`` holds each run's second occurrence and later ones, in order."""
        starts = F.filter(F.sequence(F.lit(0), F.size(more) - 1), lambda i: F.coalesce(
            _hash(F.get(more, i - 1)) != _hash(F.get(more, i)), F.lit(True)))
        return let(starts, lambda s: F.flatten(F.transform(s, lambda a, j: F.transform(
            F.slice(more, a + 1, F.coalesce(F.get(s, j + 1), F.size(more)) - a),
            lambda x, n: _hash(F.xxhash64(_hash(x), n)).bitwiseOR(_place(x))))))

    return let(runs, lambda r: let(again(r, True), lambda more: F.when(F.size(more) == 0, r).otherwise(
        F.sort_array(F.concat(again(r, False), number(more))))))


def fingerprint(text: Column, run_words: int = RUN_WORDS) -> Column:
    """The fingerprint of ``text``, ``ORDERS * SIGN_DIGITS`` hexadecimal digits.

    Words are separated by ASCII white space.  Texts with the same words have
    the same fingerprint; a NULL text counts as empty.  A text of fewer than
    ``run_words`` words is one run.  Very long texts are taken whole.

    The orders differ in the first bits of the numbers only.  The smallest runs
    of an order are therefore among the smallest of each group of runs that
    agree in these bits, and only those are looked at.
    """
    shift = 64 - (ORDERS.bit_length() - 1)

    def smallest(r: Column) -> Column:
        return F.filter(r, lambda x, i: F.coalesce(
            F.shiftright(F.get(r, i - PICKED), shift) != F.shiftright(x, shift), F.lit(True)))

    def sign(left: Column, order: Column) -> Column:
        flip = F.shiftleft(order, shift)
        picked = F.slice(F.sort_array(F.transform(left, lambda x: x.bitwiseXOR(flip))), 1, PICKED)
        return let(picked, lambda p: F.right(F.lpad(F.hex(
            F.when(_place(F.get(p, F.lit(0))) <= _place(F.get(p, F.lit(1))),
                   F.xxhash64(_hash(F.get(p, F.lit(0))), _hash(F.get(p, F.lit(1)))))
            .otherwise(F.xxhash64(_hash(F.get(p, F.lit(1))), _hash(F.get(p, F.lit(0)))))),
            16, "0"), F.lit(SIGN_DIGITS)))

    return F.lower(let(let(_numbered(_runs(words(text), run_words)), smallest), lambda left: F.array_join(
        F.transform(F.sequence(F.lit(0).cast("long"), F.lit(ORDERS - 1).cast("long")),
                    lambda order: sign(left, order)), "")))


def likeness(a: Column, b: Column) -> Column:
    """Share of the signs that two fingerprints have in common, 0 to 1; NULL if one is NULL."""
    def part(of: Column, i: Column) -> Column:
        return F.substr(of, i * SIGN_DIGITS + 1, F.lit(SIGN_DIGITS))

    same = F.filter(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda i: part(a, i) == part(b, i))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(same) / F.lit(float(ORDERS)))
