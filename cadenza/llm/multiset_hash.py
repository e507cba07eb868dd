"""Fingerprints of texts that can be added, taken apart and compared.

A text is a multiset of passages: its lines, cut further after sentences. Each
passage is hashed to a wide vector of zeros and ones, and a fingerprint is the
sum of these vectors, every element modulo 2^20. So the order of the lines
does not matter, and a fingerprint can follow an edit without the text:
``merged`` adds passages and ``removed`` takes them away.

Fingerprints are arrays of longs. A long packs three elements of 20 bits, with
a spare bit above each that takes the carry of an addition and is cleared. The
first long counts the passages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.common import bind

BITS = 20
PLACES = [0, BITS + 1, 2 * (BITS + 1)]  # where the elements of a long begin
ONES = sum(1 << p for p in PLACES)
VALUES = ((1 << BITS) - 1) * ONES
SPARE = (1 << BITS) * ONES
SEEDS = (0, 1)  # each gives 21 longs, 63 elements

# A passage begins with a line, or with the space after a sentence.
PASSAGE = r"(?=\n)|(?<=[.!?])(?=\x20)"


def passages(text: Column) -> Column:
    """The passages of a text, which contain all of it. Every line begins with
    its line break, the first with an added one. NULL counts as empty."""
    return F.split(F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))), PASSAGE)


def fingerprint_of(pieces: Column) -> Column:
    """The fingerprint of an array of passages."""
    def total(hashes: Column, shift: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda sum_, h: (
            sum_ + F.call_function("shiftrightunsigned", h, shift).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(VALUES)))

    def sums(seed: int) -> Column:
        return bind(F.transform(pieces, lambda p: F.xxhash64(p, F.lit(seed))),
                    lambda hashes: F.transform(F.sequence(F.lit(0), F.lit(BITS)), lambda shift: total(hashes, shift)))

    count = (F.size(pieces) % (1 << BITS)).cast("long") * F.lit(ONES)
    return F.concat(F.array(count), *[sums(seed) for seed in SEEDS])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a NULL text has that of an empty one."""
    return bind(passages(text), fingerprint_of)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of both."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(VALUES)))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of the passages of ``a`` without those of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x.bitwiseOR(F.lit(SPARE)) - y).bitwiseAND(F.lit(VALUES)))


def _energy(a: Column) -> Column:
    """Estimates the sum of squared counts of all passages in a fingerprint,
    from how far its elements are from half the number of passages. Works for
    differences too, where counts may be negative."""
    whole = 1 << (BITS + 1)

    def element(packed: Column, place: int) -> Column:
        return F.shiftright(packed, place).bitwiseAND(F.lit((1 << BITS) - 1))

    def squared(x: Column) -> Column:
        return x * x

    def centred(x: Column, count: Column) -> Column:
        return F.pmod(2 * x - count + whole // 2, F.lit(whole)) - whole // 2

    def add(sum_: Column, packed: Column, count: Column) -> Column:
        return reduce(lambda s, place: s + squared(centred(element(packed, place), count)), PLACES, sum_)

    def signed(count: Column) -> Column:
        return F.when(count >= 1 << (BITS - 1), count - (1 << BITS)).otherwise(count)

    return bind(a, lambda all_: bind(signed(element(F.get(all_, F.lit(0)), 0)), lambda count: F.aggregate(
        F.slice(all_, 2, (BITS + 1) * len(SEEDS)), F.lit(0).cast("long"), lambda sum_, packed: add(sum_, packed, count))))


def likeness(a: Column, b: Column) -> Column:
    """How much two texts share, from their fingerprints alone: about twice
    the number of common passages divided by the number of all, 1 for equal
    fingerprints. The error is about 0.1, for texts of under 2^19 passages."""
    share = 1 - _energy(removed(a, b)) / F.greatest(_energy(a) + _energy(b), F.lit(1))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.least(share, F.lit(1.0)), F.lit(0.0)))


def as_text(a: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """Add the ``fingerprint`` of each whole ``text``.

    Returns ``doc_id`` and ``fingerprint``. A NULL text counts as empty;
    repeated rows each get the same fingerprint; an empty table gives an empty
    result; other columns are ignored. No row is moved.
    """
    return documents.select("doc_id", fingerprint(F.col("text")).alias("fingerprint"))
