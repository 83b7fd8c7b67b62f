"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import checkpoint_dir


# A link takes 16 bytes, so a task holds a few megabytes of them.
ROWS_IN_PART = 200_000


def _hooked(pairs: DataFrame) -> DataFrame:
    """Link each ``b`` of a node ``a`` to the least of all ``b`` and ``a`` itself."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a")


def in_few_parts(df: DataFrame, rows: int) -> DataFrame:
    """Merge the partitions of a small table, so that shuffling it again writes few files."""
    return df.coalesce(rows // ROWS_IN_PART + 1)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its least neighbour, then its smaller ones.  Each step at least halves the depth of
    the trees and never adds links, and a node with very many links is only a large join
    key, which adaptive execution splits.  Steps are checkpointed to the shared folder.
    """
    checkpoint_dir(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen, rows = None, links.count()
    while True:
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        larger = _hooked(in_few_parts(both.select("l.*"), 2 * rows)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller = _hooked(in_few_parts(in_few_parts(larger.where("a != b"), rows).distinct(), rows))
        links = (smaller.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                  F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
                 .select("l.*").where("a != b"))
        links = in_few_parts(in_few_parts(links, rows).distinct(), rows).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen, rows = now, now[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
