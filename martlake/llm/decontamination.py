"""Find benchmark items that occur in documents, also with small changes.

Documents are cut into windows half as long as the shortest item, items into all windows
of that length.  Any passage that holds an item then holds at least one whole window of
it.  Windows are compared by SimHash: keys over blocks of their bits bring together all
fingerprints within the radius.  A match says where the item would start; there the
passage as long as the item is compared with it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm import simhash
from martlake.llm.joins import small_side
from martlake.llm.textcols import hashes_of

SHINGLE = 5
RADIUS = 3


def plain_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, so case and punctuation don't hide a copy."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _windows(df: DataFrame, id_col: str, hashes: str, size: int, step: int) -> DataFrame:
    """(id, at, fingerprint) of the windows that start at every ``step``-th word."""
    last = F.size(hashes) - size
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    cut = df.select(id_col, F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.slice(hashes, i + 1, size).alias("w")))).alias("window"))
    return cut.select(id_col, F.col("window.at").alias("at"),
                      simhash.of_columns([F.col("window.w")[k] for k in range(size)]).alias("fingerprint"))


def _shingles(words: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1)),
                                        lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _weight(shingles: Column) -> Column:
    """Total letters of the shingles: long, rare words say more than short ones."""
    return F.aggregate(shingles, F.lit(0), lambda acc, s: acc + F.char_length(s))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every item that a document holds.

    ``similarity`` is that of the best passage: the weight of the five-word shingles common
    to passage and item, over the weight of all their shingles.  Items of fewer than five
    words prove nothing and are left out, as are NULL texts.  An item listed twice under one
    id is compared in both wordings.
    """
    empty = docs.select(F.col(id_col), F.lit(None).cast("bigint").alias("item_id"), F.lit(0.0).alias("similarity"),
                        F.lit(0).alias("first_word")).limit(0)
    items = (benchmark.select("item_id", plain_words(F.col("text")).alias("item_words"))
             .where(F.size("item_words") >= SHINGLE).distinct())
    shortest = items.agg(F.min(F.size("item_words"))).first()[0]
    if shortest is None:
        return empty
    size = min(simhash.MOST_WORDS, (shortest + 1) // 2)

    probes = (_windows(items.select(F.struct("item_id", F.size("item_words").alias("words")).alias("item"),
                                    F.xxhash64("item_words").alias("wording"), hashes_of(F.col("item_words")).alias("h"))
                       .select(F.struct("item.*", "wording").alias("item"), "h"), "item", "h", size, 1)
              .select("item", F.col("at").alias("item_at"), F.col("fingerprint").alias("item_print"),
                      F.explode(simhash.block_keys(F.col("fingerprint"), RADIUS)).alias("key")))
    hashed = docs.select(F.col(id_col).alias("id"), hashes_of(plain_words(F.col(text_col))).alias("h"))
    found = (_windows(hashed, "id", "h", size, size)
             .select("id", "at", "fingerprint", F.explode(simhash.block_keys(F.col("fingerprint"), RADIUS)).alias("key"))
             .join(small_side(probes), "key")
             .where(simhash.distance(F.col("fingerprint"), F.col("item_print")) <= RADIUS)
             .select("id", "item", (F.col("at") - F.col("item_at")).alias("start")).distinct()
             .groupBy("id").agg(F.collect_list(F.struct("item", "start")).alias("places")).checkpoint())

    # Only documents with a match are read again for the exact comparison.
    passages = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(small_side(found), "id")
                .select("id", plain_words(F.col("text")).alias("words"), "places")
                .select("id", "words", F.explode("places").alias("p"))
                .select("id", F.col("p.item.item_id").alias("item_id"), F.col("p.item.wording").alias("wording"),
                        F.greatest("p.start", F.lit(0)).alias("first_word"),
                        F.slice("words", F.greatest("p.start", F.lit(0)) + 1, F.col("p.item.words")).alias("passage"))
                .where(F.size("passage") >= SHINGLE))
    wordings = items.select("item_id", F.xxhash64("item_words").alias("wording"), _shingles(F.col("item_words")).alias("there"))
    both = (passages.withColumn("here", _shingles(F.col("passage"))).join(small_side(wordings), ["item_id", "wording"])
            .withColumn("common", _weight(F.array_intersect("here", "there"))))
    share = F.col("common") / (_weight(F.col("here")) + _weight(F.col("there")) - F.col("common"))
    return (both.withColumn("similarity", share).where(F.col("similarity") >= least_similarity)
            .groupBy("id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first_word")).alias("at"))).alias("best"))
            .select(F.col("id").alias(id_col), "item_id", F.col("best.similarity").alias("similarity"),
                    (-F.col("best.at")).alias("first_word")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark, id_col=id_col).select(id_col).distinct(), id_col, "left_anti")
