"""64-bit SimHash fingerprints of hashed words, and keys that bring close ones together.

Bit b of a fingerprint is set when most of the words' hashes have bit b set.  Eight longs
count all 64 bits at once: long k holds, in eight lanes of one byte, the counts of the
bits k, k + 8, k + 16 and so on.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

LANES = 0x0101010101010101
# Up to this many words, a count and what is added to it stay below 128, within their byte.
MOST_WORDS = 63
BITS = 64


def _long(value: int) -> Column:
    """A 64-bit pattern as a signed literal."""
    return F.lit(value - (1 << 64) if value >= 1 << 63 else value).cast("bigint")


def _lane(word_hash: Column, k: int) -> Column:
    return F.shiftrightunsigned(word_hash, k).bitwiseAND(_long(LANES))


def _majority(counts: list[Column], words: Column) -> Column:
    """The fingerprint from eight lane counts: adding 63 - words / 2 lifts a majority to 64 or more."""
    lift = (F.lit(MOST_WORDS).cast("bigint") - F.floor(words / 2)) * _long(LANES)
    found = _long(0)
    for k, count in enumerate(counts):
        top = F.shiftrightunsigned((count + lift).bitwiseAND(_long(LANES << 6)), 6)
        found = found.bitwiseOR(F.shiftleft(top, k))
    return found


def of_columns(word_hashes: list[Column]) -> Column:
    """Fingerprint of a fixed number of hashed words, as plain arithmetic."""
    counts = []
    for k in range(8):
        total = _lane(word_hashes[0], k)
        for h in word_hashes[1:]:
            total = total + _lane(h, k)
        counts.append(total)
    return _majority(counts, F.lit(len(word_hashes)))


def lane_counts(word_hashes: Column) -> Column:
    """The eight lane counts of an array of at most 63 hashed words, as a struct."""
    zero = F.struct(*[_long(0).alias(f"c{k}") for k in range(8)])
    return F.aggregate(word_hashes, zero, lambda acc, h: F.struct(
        *[(acc[f"c{k}"] + _lane(h, k)).alias(f"c{k}") for k in range(8)]))


def of_counts(counts: str, words: Column) -> Column:
    return _majority([F.col(f"{counts}.c{k}") for k in range(8)], words)


def distance(a: Column, b: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def block_keys(fingerprint: Column, radius: int, equal: int = 1) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The bits are cut in ``radius + equal`` blocks.  At most ``radius`` of them can differ,
    so ``equal`` blocks agree, and there is one key for every choice of that many.  More
    blocks to a key make chance matches rarer and the keys more.
    """
    blocks = radius + equal
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), equal)):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(_long(mask))))
    return F.array(*keys)
