"""Column expressions on whole texts that several corpus operators share.

A word is a longest run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = "[^ \t\n\x0b\x0c\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column, lower: bool = False) -> Column:
    """The words of a text as an array; a NULL text has none.

    With ``lower`` only the letters A to Z are lower-cased, so that other scripts
    and accented letters stay as written.
    """
    text = F.coalesce(text, F.lit(""))
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER) if lower else text, F.lit(WORD), F.lit(0))


def hashes_of(words: Column) -> Column:
    """One 64-bit hash per word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def with_runs(df: DataFrame, hashes: str, out: str, size: int) -> DataFrame:
    """Add ``out``: one hash for every run of ``size`` neighbours in the array ``hashes``.

    Runs are in order and keep repeats; a shorter array has none.  Runs of twice the
    length come from hashing two neighbouring runs, so the work per element grows with
    the logarithm of ``size``.  Each step is a column of its own and is computed once.
    """
    def join_next(runs: str, following: str, gap: int) -> Column:
        # Past the end ``following`` is NULL; those elements are cut off below.
        rest = F.slice(following, gap + 1, F.greatest(F.size(following) - gap, F.lit(0)))
        return F.zip_with(runs, rest, lambda a, b: F.xxhash64(a, b))

    runs, length, made = hashes, 1, []
    for bit in bin(size)[3:]:
        for following, gap in [(runs, length)] + [(hashes, 2 * length)] * (bit == "1"):
            made.append(f"_{out}_{len(made)}")
            df = df.withColumn(made[-1], join_next(runs, following, gap))
            runs = made[-1]
        length = 2 * length + (bit == "1")
    return df.withColumn(out, F.slice(runs, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))).drop(*made)


def with_shingles(df: DataFrame, hashes: str, out: str, size: int) -> DataFrame:
    """Like ``with_runs``, but a shorter array that is not empty gives one run, its whole."""
    whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))
    return (with_runs(df, hashes, out, size)
            .withColumn(out, F.when(F.size(hashes) >= size, F.col(out)).otherwise(whole)))
