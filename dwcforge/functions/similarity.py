"""String similarity as native Spark expressions.

The score is ``round_half_even(100 * 2 * LCS(a, b) / (len(a) + len(b)))`` with
LCS the longest common subsequence of characters: equal strings score 100 and
a pair with one empty string scores 0. It is not normalised edit distance.

The fast path computes the LCS with Spark's built-in ``levenshtein``: put
``len(b)`` copies of a character that ``b`` lacks before, between and after the
characters of ``a``; then ``LCS(a, b) = length(padded) - levenshtein(padded, b)``.
With that many spare characters in every gap, substituting a character of ``b``
for padding always costs the same as an insertion, so the cheapest edit keeps
exactly a longest common subsequence. The padding character is U+FFFF, a
Unicode noncharacter.

Padding makes the cost grow with the square of ``b``'s length. For a long ``b``, and
for the rare one that holds U+FFFF, a form on bits takes over, whose cost grows no
faster than the product of both lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PAD_CHAR = "\uffff"
#: Characters of ``b`` beyond which bits are faster than padding.
LONG_TEXT = 32

_WORD = 62  # two such words and a carry add up within a 64-bit integer
_ONES = (1 << _WORD) - 1


def _lcs_by_padding(a: Column, b: Column) -> Column:
    n = F.length(b)
    gap = F.repeat(F.lit(PAD_CHAR), n)
    # Padding between every two characters; an empty a gives two gaps, which
    # still yields an LCS of 0.
    spread = F.regexp_replace(a, F.lit("(?s)(?<=.)(?=.)"), gap)
    padded = F.concat(gap, spread, gap)
    return F.length(padded) - F.levenshtein(padded, b)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often a lambda in ``use`` reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lcs_by_bits(a: Column, b: Column) -> Column:
    """Exact LCS with one bit for each character of ``b``, which is not empty, in words of 62 bits.

    A bit turns to 0 where the longest common subsequence grows. Each character of
    ``a`` updates a word by one addition, whose carry goes on to the next word.
    """
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.length(b) - 1, F.lit(0)), F.lit(_WORD)),
        lambda start: F.split(F.substring(b, start + 1, F.lit(_WORD)), ""),
    )

    def places(pieces: Column, char: Column) -> Column:
        """Per piece of b, the bits where it holds ``char``; its last character is the lowest."""
        def add(bits: Column, other: Column) -> Column:
            return bits * 2 + F.when(other == char, F.lit(1)).otherwise(F.lit(0)).cast("long")

        return F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0).cast("long"), add))

    chars = F.split(a, "")
    known = _once(
        pieces, lambda p: F.map_from_entries(F.transform(F.array_distinct(chars), lambda c: F.struct(c, F.reverse(places(p, c)))))
    )

    def next_row(row: Column, both: Column) -> Column:
        def next_word(done: Column, pair: Column) -> Column:
            word, held = pair["word"], pair["held"]
            total = word + word.bitwiseAND(held) + done["carry"]
            new = total.bitwiseAND(F.lit(_ONES)).bitwiseOR(word.bitwiseAND(F.bitwise_not(held)))
            return F.struct(F.shiftright(total, _WORD).alias("carry"), F.concat(done["words"], F.array(new)).alias("words"))

        start = F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("words"))
        pairs = F.zip_with(row, both, lambda word, held: F.struct(word.alias("word"), held.alias("held")))
        return F.aggregate(pairs, start, next_word, lambda done: done["words"])

    # Low bits are b's last characters, so both strings are read from their ends.
    ones = F.transform(pieces, lambda _: F.lit(_ONES))
    last = _once(known, lambda k: F.aggregate(F.reverse(chars), ones, lambda row, c: next_row(row, F.element_at(k, c))))
    return F.aggregate(last, F.lit(0), lambda n, word: n + F.lit(_WORD) - F.bit_count(word))


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two non-null strings."""
    by_bits = (F.length(b) > LONG_TEXT) | (F.instr(b, PAD_CHAR) > 0)
    return F.when(by_bits, _lcs_by_bits(a, b)).otherwise(_lcs_by_padding(a, b))


def similarity_score(a: Column, b: Column) -> Column:
    """Integer score 0..100; equal strings give 100, one empty string gives 0."""
    total = F.length(a) + F.length(b)
    ratio = (F.lit(2) * lcs_length(a, b)) / total
    score = F.bround(F.lit(100.0) * ratio, 0).cast("int")
    return (
        F.when(a == b, F.lit(100))
        .when((F.length(a) == 0) | (F.length(b) == 0), F.lit(0))
        .otherwise(score)
    )


def reaches_score(a: Column, b: Column, threshold: int) -> Column:
    """Whether ``similarity_score`` is at least ``threshold``; lengths that rule it out are not compared further."""
    shorter = F.least(F.length(a), F.length(b))
    within = F.lit(200.0) * shorter >= F.lit(threshold - 0.5) * (F.length(a) + F.length(b))
    return F.when(within, similarity_score(a, b) >= threshold).otherwise(F.lit(threshold <= 0))
