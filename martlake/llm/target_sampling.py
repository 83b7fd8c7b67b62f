"""Draw documents at random so that the drawn ones resemble a target collection.

Words are hashed into buckets.  The gain of a bucket is the logarithm of how much more often
the target uses it than the source does; a document's weight is the mean gain of its words.
Adding Gumbel noise to the weights and taking the highest sums draws without replacement, in
proportion to the exponential of the weights.  The highest are found by a distributed radix
sort: one stable counting sort for each digit of the score and id, from the lowest digit up.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.counting_sort import with_place
from martlake.llm.slices import slices_at_spaces
from martlake.session import checkpoint_dir

# Letters, digits and everything beyond ASCII make up words, A to Z being lower-cased; all else divides them.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Gains and noise are whole thousandths of a natural logarithm.
SCALE = 1000
DIGIT_BITS = 12
# Rows that one sorting task orders at once.
STRETCH = 1 << 20
# Words whose bucket is kept per task; the table is emptied when full.
REMEMBERED_WORDS = 1_000_000


class WordBuckets(dict):
    """The bucket of each word, given as UTF-8 bytes."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word) % self.buckets
        return bucket

    def of(self, text: bytes | None) -> Iterator[np.ndarray]:
        """The buckets of all words of a text, in arrays of bounded length."""
        for part in slices_at_spaces((text or b"").translate(LETTERS), b" "):
            words = part.split()
            yield np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def bucket_counts(docs: DataFrame, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many words of all texts fall in each bucket."""
    def run(batches):
        known, counts = WordBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in known.of(text.as_py()):
                    counts += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": counts})

    found = (docs.select(F.col(text_col).cast("string").cast("binary")).mapInArrow(run, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket, with one occurrence added to every count."""
    source_total, target_total = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * source_total / ((s + 1) * target_total)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight): the number of words and their mean gain, rounded down."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))

    def run(batches):
        known = WordBuckets(len(gains))
        for batch in batches:
            counts, weights = [], []
            for text in batch.column(1):
                number = total = 0
                for found in known.of(text.as_py()):
                    number += len(found)
                    total += int(gains[found].sum())
                counts.append(number)
                weights.append(total // number if number else 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(weights, pa.int64())],
                                             ["id", "n_features", "weight"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_features bigint, weight bigint")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, always the same for a key and seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _digits(column: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(column, shift).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int")
            for shift in range(0, bits, DIGIT_BITS)]


def with_rank(scored: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``rank`` from 1, by falling ``score`` and then rising id; a NULL id comes first.

    Each pass is a counting sort by one digit that keeps the order of the passes before.
    Digits in which no two rows differ are skipped.
    """
    checkpoint_dir(scored.sparkSession)
    sign = F.lit(-(1 << 63)).cast("bigint")
    rows = scored.withColumns({
        "_id": F.coalesce(F.col(id_col).cast("bigint").bitwiseXOR(sign), F.lit(0).cast("bigint")),
        "_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint()
    seen = rows.agg(F.max("score").alias("top"), F.min("score").alias("least"),
                    F.expr("bit_or(_id) ^ bit_and(_id)").alias("ids")).first()
    if seen["top"] is None:
        return rows.withColumn("rank", F.lit(None).cast("bigint")).drop("_id", "_part", "_at")
    id_bits = (seen["ids"] % (1 << 64)).bit_length()
    below_top = F.lit(seen["top"]) - F.col("score")
    for digit in _digits(F.col("_id"), id_bits) + _digits(below_top, (seen["top"] - seen["least"]).bit_length()):
        rows = with_place(rows.withColumn("_digit", digit), "_digit", "_part", ["_at"])
        rows = (rows.withColumns({"_at": F.col("place"), "_part": F.floor(F.col("place") / STRETCH).cast("int")})
                .drop("_digit", "place").checkpoint())
    if not id_bits and seen["top"] == seen["least"]:  # one id throughout: any order is right
        rows = with_place(rows.withColumn("_digit", F.lit(0)), "_digit", "_part", ["_at"]).withColumn("_at", F.col("place")).drop("_digit", "place")
    return rows.withColumn("rank", F.col("_at") + 1).drop("_id", "_part", "_at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000,
             seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` numbers the drawn documents from 1 and is NULL for the others.  Of the documents
    with at least ``least_words`` words, ``percent`` of a hundred are drawn.  A NULL or empty
    text has no words and weight 0; an empty target makes rare words weigh most.  Rows that
    share an id are drawn each for itself.
    """
    checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, text_col), bucket_counts(target, buckets, text_col))
    scored = (document_weights(docs, gains, id_col, text_col)
              .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)).checkpoint())
    eligible = F.col("n_features") >= least_words
    ranked = with_rank(scored.where(eligible), "id")
    drawn = scored.where(eligible).count() * percent // 100
    return (ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))
            .withColumnRenamed("id", id_col))
