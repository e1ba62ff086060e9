"""Document fingerprints that can be added up.

A text is a multiset of paragraphs, its lines. Each paragraph is hashed to a wide
vector, and a text's fingerprint is the sum of its paragraphs' vectors, each lane
modulo ``2**BITS``. So the order of paragraphs does not matter, and paragraphs can
be added to a fingerprint or taken out of it without the rest of the text.

The first lanes of a vector hold a digest of the whole paragraph, which tells
unequal texts apart. In the others each phrase of the paragraph casts a vote by
every bit of its hash; three counts share a lane. Texts with common phrases have
similar counts, which gives their likeness. The last lane counts the phrases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BITS = 60
DIGESTS = 4
HASHES = 2
COUNT = BITS // 3  # bits of a count: three share a lane, so a hash fills as many lanes
PHRASE = r"[^\p{P}\n]{1,64}"  # up to the next punctuation mark, cut after 64 characters
ALL = 2**BITS - 1
VOTES = 1 + 2**COUNT + 2**(2 * COUNT)


def _sum(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(ALL)))


def _zeros(lanes: int) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), lanes)


def _digests(text: Column) -> Column:
    """Sum of the paragraphs' digests, each cut into lanes."""
    places = F.sequence(F.lit(1), F.lit(15 * DIGESTS), F.lit(15))

    def lanes(digest: Column) -> Column:
        return F.transform(places, lambda i: F.conv(F.substr(digest, i, F.lit(15)), 16, 10).cast("long"))

    digests = F.transform(F.split(text, "\n"), lambda paragraph: F.sha2(paragraph, 256))
    return F.aggregate(digests, _zeros(DIGESTS), lambda total, digest: _sum(total, lanes(digest)))


def _votes(phrases: Column, number: int) -> Column:
    """Sum of the phrases' votes by one of their hashes."""
    shifts = F.sequence(F.lit(0), F.lit(COUNT - 1))
    hashes = F.transform(phrases, lambda phrase: F.xxhash64(phrase, F.lit(number)))
    return F.aggregate(hashes, _zeros(COUNT), lambda total, h: F.zip_with(
        total, shifts, lambda x, i: (x + F.call_function("shiftrightunsigned", h, i).bitwiseAND(F.lit(VOTES))).bitwiseAND(F.lit(ALL))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of lanes; null counts as the empty text."""
    text = F.coalesce(text, F.lit(""))
    phrases = F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0))
    return F.concat(_digests(text), *(_votes(phrases, i) for i in range(HASHES)), F.array(F.size(phrases).cast("long")))


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both ``a`` and ``b``."""
    return _sum(a, b)


def without(a: Column, b: Column) -> Column:
    """The fingerprint that is left of ``a`` once the paragraphs of ``b`` are taken out."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(ALL)))


def likeness(a: Column, b: Column) -> Column:
    """How much the texts of two fingerprints have in common, from 0 to 1.

    Votes for less those against have an expected product of the number of common
    phrases; twice the product over the squares is 1 for equal texts and near 0
    for unrelated ones, with a deviation of about 0.1.
    """
    def balance(lanes: Column) -> Column:
        packed = F.slice(lanes, DIGESTS + 1, HASHES * COUNT)
        counts = F.flatten(F.transform(packed, lambda x: F.array(*(F.shiftright(x, i * COUNT).bitwiseAND(F.lit(2**COUNT - 1)) for i in range(3)))))
        return F.transform(counts, lambda c: (2 * c - F.element_at(lanes, -1)).cast("double"))

    pairs = F.arrays_zip(balance(a).alias("x"), balance(b).alias("y"))
    product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + 2 * p["x"] * p["y"])
    squares = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["x"] * p["x"] + p["y"] * p["y"])
    share = F.coalesce(F.try_divide(product, squares), F.lit(0.0))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def as_text(lanes: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.lpad(F.hex(x), BITS // 4, "0"))), "")
