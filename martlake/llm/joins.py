"""Choice between a broadcast and a shuffle join by the measured size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows on a side to be broadcast hold a few keys and numbers, about 100 bytes.
MOST_BROADCAST_ROWS = 200_000
# Of a side whose rows hold arrays, the memory counts instead.
MOST_BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it has few rows; otherwise leave the join to shuffle."""
    return F.broadcast(df) if df.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS else df


def stored_side(df: DataFrame) -> DataFrame:
    """Store ``df`` and mark it for broadcast if its rows, arrays included, take little memory.

    As JSON a value takes two characters at least, and in memory eight bytes at most.
    """
    stored = df.checkpoint()
    size = 64 + 4 * F.char_length(F.to_json(F.struct(*stored.columns)))
    return F.broadcast(stored) if (stored.agg(F.sum(size)).first()[0] or 0) <= MOST_BROADCAST_BYTES else stored
