"""Split documents into shards of near equal bytes, equal texts staying together.

Documents are ordered by a hash of their text, so equal texts are neighbours and form
one atomic group.  Shards are contiguous stretches of that order.  The smallest shard
capacity that still lets all groups fit is found by binary search, each guess being
checked by filling shards greedily; the order is then cut within that capacity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir

# Bytes that a document takes besides its text.
ROW_OVERHEAD = 8
# The order is summed up for the search by at most this many group ends, evenly spread
# in bytes, so a shard is exact to 1/65536 of all bytes or one group, if that is more.
CUT_PLACES = 65_536


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The least capacity with which greedy filling needs no more than ``shards`` shards.

    ``ends`` holds the running size at the end of each group, rising.
    """
    total = int(ends[-1])

    def fits(capacity: int) -> bool:
        start = 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, start + capacity, side="right")) - 1
            start = int(ends[at]) if at >= 0 else start
            if start == total:
                return True
        return False

    low, high = max(1, -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cut_places(ends: np.ndarray, shards: int) -> list[int]:
    """Indexes into ``ends`` after which a new shard begins (-1: at the very start).

    Every shard stays within the smallest capacity.  Where that leaves a choice, the cut
    nearest to an even share of what remains is taken, so that no shard is left short.
    """
    capacity, total = smallest_capacity(ends, shards), int(ends[-1])
    least = [total]  # least end of each shard, from the last to the first, so that the rest still fits
    for _ in range(shards - 1):
        before = np.searchsorted(ends, least[-1] - capacity, side="left")
        least.append(int(ends[before]) if least[-1] > capacity else 0)
    cuts, start = [], 0
    for shard in range(1, shards):
        aim = start + (total - start) / (shards - shard + 1)
        first = int(np.searchsorted(ends, max(start, least[shards - shard]), side="left"))
        last = int(np.searchsorted(ends, start + capacity, side="right")) - 1
        if start == 0 and least[shards - shard] == 0:
            first = -1
        near = int(np.searchsorted(ends, aim, side="left"))
        options = [min(max(i, first), last) for i in (near - 1, near)]
        at = min(options, key=lambda i: abs((int(ends[i]) if i >= 0 else 0) - aim))
        cuts.append(at)
        start = int(ends[at]) if at >= 0 else 0
    return cuts


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus a fixed overhead; a NULL text counts as an
    empty one.  ``slot`` numbers the documents of a shard from 0 without gaps.  A group
    larger than an even share makes its shard larger; the other shards share the rest.
    The texts themselves are read once and never shuffled.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_OVERHEAD).cast("bigint").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    # The id splits a large group over many tasks; the checkpoint fixes each row's partition.
    ranged = sized.repartitionByRange(F.col("group"), F.col("id")).withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    so_far = W.partitionBy("part").orderBy("group", "id").rowsBetween(W.unboundedPreceding, 0)
    # One row per partition, so the broadcast side is as small as the partition count.
    placed = (ranged.withColumns({"end": F.sum("size").over(so_far), "row": F.count(F.lit(1)).over(so_far)})
              .join(F.broadcast(offsets), "part")
              .withColumns({"end": F.col("end") + F.col("bytes_before"), "row": F.col("row") + F.col("rows_before")}))

    total = totals.agg(F.sum("bytes")).first()[0] or 0
    groups = placed.groupBy("group").agg(F.max("end").alias("end"), F.max("row").alias("row"))
    cell = F.floor(F.col("end") / F.lit(max(1.0, total / CUT_PLACES)))
    places = (groups.groupBy(cell).agg(F.max(F.struct("end", "row", "group")).alias("last"))
              .select("last.*").toPandas().sort_values("end"))
    cuts = cut_places(places["end"].to_numpy(), shards) if total else []
    shard, first_row = F.lit(0), F.lit(0).cast("bigint")
    for at in cuts:
        if at < 0:
            shard = shard + 1
            continue
        beyond = F.col("group") > F.lit(int(places["group"].iloc[at]))
        shard = shard + F.when(beyond, 1).otherwise(0)
        first_row = F.when(beyond, F.lit(int(places["row"].iloc[at])).cast("bigint")).otherwise(first_row)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", shard.cast("int").alias("shard"),
                         (F.col("row") - 1 - first_row).alias("slot"))
