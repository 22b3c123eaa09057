"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

The share of hashes kept does not depend on a text's length, so fingerprints of very
unequal texts can be compared, and the fingerprint of several texts together is the
union of theirs. All of it is Spark expressions; no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
KEPT = 8  # one hash in so many is kept
HASH_DIGITS = 16


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _below_fraction(hashes: Column, kept: int) -> Column:
    low = F.filter(hashes, lambda h: h <= F.lit(2**64 // kept - 2**63 - 1))
    return _with(low, lambda found: F.when(F.size(found) > 0, found).otherwise(F.array(F.array_min(hashes))))


def fingerprint(text: Column, kept: int = KEPT) -> Column:
    """The kept shingle hashes of a text, distinct and ascending, as an array of longs.

    Shingles are windows of five words (the whole text, if it has fewer); words are
    separated by white space and letter case doesn't count. Of a text whose hashes all lie
    above the fraction, the least one is kept, so only null, empty and blank texts have
    an empty fingerprint. Equal texts have equal fingerprints.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\t-\r ]+"), "")

    def hashes(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(found) - WORDS, F.lit(0)))
        windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(WORDS)]))
        return F.when(F.size(found) > 0, _with(windows, lambda h: _below_fraction(h, kept))).otherwise(
            F.array().cast("array<bigint>")
        )

    return F.array_sort(F.array_distinct(_with(F.transform(words, lambda w: F.xxhash64(w)), hashes)))


def merged(one: Column, other: Column) -> Column:
    """The fingerprint of two texts taken together."""
    return F.array_sort(F.array_union(one, other))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` holds too, from their fingerprints.

    A text without words is contained in every text.
    """
    shared = F.size(F.array_intersect(part, whole))
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(shared / F.size(part))


def likeness(one: Column, other: Column) -> Column:
    """Estimated containment of the shorter text in the longer one, 0 to 1.

    Two texts without words are alike (1); a text with words and one without are not (0).
    """
    least = F.least(F.size(one), F.size(other))
    shared = F.size(F.array_intersect(one, other))
    return F.when(least > 0, shared / least).otherwise((F.size(one) == F.size(other)).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), HASH_DIGITS, "0")), "")
