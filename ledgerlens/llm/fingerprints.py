"""Document fingerprints: a homomorphic multiset hash of paragraphs.

A paragraph (a line) hashes to a wide vector and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two. So the order of
paragraphs does not matter, and a paragraph can be added to or taken from a
fingerprint without reading the rest of the text.

The vector has two parts. ``DIGESTS`` lanes come from the paragraph's SHA-512
and tell whether two multisets of paragraphs are equal. The others count, for
each of 60 bits, how many of the paragraph's pieces of three words have that bit
set in their hash; they are sums over paragraphs too, and show how much text two
documents share.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lanes for equality, each modulo 2^60 (15 hex digits).
DIGESTS = 8
_DIGITS = 15
_MODULUS = (1 << 60) - 1
#: Counting lanes: 30 numbers of two counters each, 30 bits apart, which is more than the words of any text.
COUNTERS = 30
_FIELD = 30
_ONES = 1 << _FIELD | 1
#: Pieces of three words from every word of a line; the last two are shorter.
_PIECES = r"(?<!\S)(?=(\S+(?:[^\S\n]+\S+){0,2}))"


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, v: (total + term(v)).bitwiseAND(F.lit(_MODULUS)))


def fingerprint(text: Column) -> Column:
    """The text's fingerprint: an array of longs. NULL counts as the empty text, which is one empty paragraph."""
    text = F.coalesce(text, F.lit(""))
    digests = F.transform(F.split(text, "\n"), lambda p: F.sha2(p, 512))
    pieces = F.transform(F.regexp_extract_all(text, F.lit(_PIECES), F.lit(1)), lambda s: F.xxhash64(s))

    def lanes(found: Column) -> Column:
        return F.array(*[
            _sum(found, lambda d, k=k: F.conv(F.substring(d, 1 + k * _DIGITS, _DIGITS), 16, 10).cast("long"))
            for k in range(DIGESTS)])

    def counts(found: Column) -> Column:
        sums = [_sum(found, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_ONES)))
                for k in range(COUNTERS)]
        return F.array(F.size(found).cast("long"), *sums)

    return F.concat(_with(digests, lanes), _with(pieces, counts))


def insert(whole: Column, part: Column) -> Column:
    """The fingerprint after the paragraphs of ``part`` were added."""
    return F.zip_with(whole, part, lambda a, b: (a + b).bitwiseAND(F.lit(_MODULUS)))


def delete(whole: Column, part: Column) -> Column:
    """The fingerprint after the paragraphs of ``part`` were taken out."""
    return F.zip_with(whole, part, lambda a, b: (a - b).bitwiseAND(F.lit(_MODULUS)))


def to_text(print_: Column) -> Column:
    """Hex form of a fingerprint, of constant length."""
    return F.array_join(F.transform(print_, lambda v: F.lower(F.lpad(F.hex(v), _DIGITS, "0"))), "")


def _leanings(print_: Column) -> Column:
    """For each hash bit, pieces that have it set less those that have not."""
    total = print_[DIGESTS]
    sums = F.slice(print_, DIGESTS + 2, COUNTERS)
    fields = F.flatten(F.transform(sums, lambda v: F.array(*[
        F.shiftrightunsigned(v, _FIELD * k).bitwiseAND(F.lit((1 << _FIELD) - 1)) for k in range(2)])))
    return F.transform(fields, lambda n: (2 * n - total).cast("double"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of three-word pieces that two fingerprints have in common, 0 to 1; 1 if they are equal.

    Twice the common pieces over all of both. Random signs make unrelated
    texts differ from 0 by about an eighth.
    """
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, v: s + v)

    def of(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        return F.try_divide(2 * dot(x, y), dot(x, x) + dot(y, y))

    shared = _with(F.struct(_leanings(a).alias("x"), _leanings(b).alias("y")), of)
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(shared, F.lit(0.0)))))
