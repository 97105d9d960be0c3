"""Document fingerprints by one-permutation MinHash, as DataFrame expressions.

Every shingle of five words (a shorter text is one) is hashed once; its first bits choose a bin,
and each bin keeps its lowest hash. An empty bin copies the first filled one in a fixed order of
its own, pseudo-random and the same for all documents (optimal densification). Four low bits a
bin are packed into the fingerprint; ``likeness`` corrects for bins that agree by chance and
estimates the Jaccard similarity of the shingle sets.

Equal texts have equal fingerprints. Words stand between ASCII white space. Null, empty and
blank texts share the fingerprint of a text without words, unlike that of any other.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
BITS = 4              # stored of each bin
PROBES = 6            # tried one by one before an empty bin looks at all others

_REST = 64 - BIN_BITS
_LARGEST = (1 << _REST) - 1
#: A marker per bin that sorts after all of its hashes.
_MARKERS = [(b << _REST) + _LARGEST for b in range(-BINS // 2, BINS // 2)]
_draw = random.Random(20).randrange
_STARTS = [_draw(BINS) for _ in range(BINS)]
_STEPS = [_draw(1, BINS, 2) for _ in range(BINS)]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _longs(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _lowest(hashes: Column) -> Column:
    """Lowest hash of every bin in order; the bin's marker where it has none."""
    def first_of_bin(ordered: Column) -> Column:
        def starts(value: Column, i: Column) -> Column:
            return (i == 0) | (F.shiftright(value, _REST) != F.shiftright(F.get(ordered, i - 1), _REST))
        return F.filter(ordered, starts)
    return _let(F.sort_array(F.concat(hashes, _longs(_MARKERS))), first_of_bin)


def _densified(bins: Column) -> Column:
    """Bins with the hash of another one where they are empty."""
    def hash_at(i: Column) -> Column:
        value = F.get(bins, i)
        return F.when(value.bitwiseAND(F.lit(_LARGEST)) != _LARGEST, value)

    def probe(i: Column, step: int | Column) -> Column:
        return F.pmod(F.get(F.array(*map(F.lit, _STARTS)), i) + F.get(F.array(*map(F.lit, _STEPS)), i) * step, F.lit(BINS))

    def fill(i: Column) -> Column:
        rest = F.transform(F.sequence(F.lit(PROBES), F.lit(BINS - 1)), lambda step: hash_at(probe(i, step)))
        return F.coalesce(hash_at(i), *(hash_at(probe(i, step)) for step in range(PROBES)),
                          F.get(F.array_compact(rest), F.lit(0)))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), fill)


def _packed(bins: Column) -> Column:
    per_word = 64 // BITS
    def join(word: Column) -> Column:
        return F.aggregate(F.slice(bins, word * per_word + 1, per_word), F.lit(0).cast("long"), lambda all_, value: (
            F.shiftleft(all_, BITS).bitwiseOR(value.bitwiseAND(F.lit((1 << BITS) - 1)))))
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // per_word - 1)), join)


def fingerprint(text: str | Column) -> Column:
    """Packed fingerprint of a text column: an array of longs."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    def hashes(own: Column) -> Column:
        last = F.greatest(F.size(own) - SHINGLE + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(own, i, SHINGLE)))
    return _let(_let(_lowest(_let(words, hashes)), _densified), _packed)


def fingerprint_text(packed: str) -> Column:
    """A packed fingerprint as hexadecimal digits, one a bin."""
    return F.lower(F.array_join(F.transform(packed, lambda word: F.lpad(F.hex(word), 16, "0")), ""))


def likeness(one: str, other: str) -> Column:
    """Estimated similarity, 0 to 1, of the texts behind two packed fingerprints."""
    def unlike(a: Column, b: Column) -> Column:
        bits = a.bitwiseXOR(b)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))
    apart = F.aggregate(F.zip_with(one, other, unlike), F.lit(0), lambda all_, n: all_ + n)
    chance = 1 / (1 << BITS)
    return F.greatest((1 - apart / BINS - chance) / (1 - chance), F.lit(0.0))
