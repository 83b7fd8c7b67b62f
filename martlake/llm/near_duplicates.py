"""Groups of documents whose word shingles are nearly the same.

Each document keeps the smallest hash values of its shingles, all from one hash function
(a bottom-k sketch).  Inverted lists of the retained values propose pairs, an estimate from
the union of two sketches drops unlikely ones, and what is left falls into small clusters.
Inside a cluster every pair is compared exactly on its full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.joins import small_side
from martlake.llm.textcols import hashes_of, with_shingles, words_of
from martlake.session import checkpoint_dir

SKETCH = 24
# Lists are kept for the rarest half of a sketch.  Two documents of similarity 0.8 share
# each value with probability 0.89, so all their lists differ about twice in a million.
LISTED = 12
# Up to this many documents a list proposes all its pairs; in a longer one each document
# is proposed to this many of its members, the same ones in all lists they stand in.
SHORT_LIST = 24
HUBS = 6
# At similarity 0.8 an estimate under this has a chance of about one in 100,000.
LEAST_ESTIMATE = 10 / SKETCH
# Documents compared at once by a task.
BLOCK = 700


def shingle_sets(docs: DataFrame, size: int, id_col: str = "doc_id", text_col: str = "text", *keep: str) -> DataFrame:
    """(id, shingles): the sorted set of hashed word shingles; empty without words."""
    hashed = docs.select(F.col(id_col).alias("id"), *keep, hashes_of(words_of(F.col(text_col), lower=True)).alias("hashes"))
    return with_shingles(hashed, "hashes", "runs", size).select(
        "id", *keep, F.sort_array(F.array_distinct("runs")).alias("shingles"))


def shared_lists(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Inverted lists, given as rows (v, id), that hold two members or more.

    Returns the lists of exactly two as pairs (a, b), which make up most of them, and the
    rows (v, id, docs) of the longer ones, ``docs`` being the length of the list.
    """
    # The least and greatest member of a list of two are the whole list.
    listed = (ranked.groupBy("v").agg(F.count(F.lit(1)).alias("docs"), F.min("id").alias("a"), F.max("id").alias("b"))
              .where("docs > 1").checkpoint())
    longer = ranked.select("v", "id").join(small_side(listed.where("docs > 2").select("v", "docs")), "v").checkpoint()
    return listed.where("docs = 2").select("a", "b"), longer


def pairs_in_lists(twos: DataFrame, longer: DataFrame, short_list: int = SHORT_LIST, hubs_of_list: int = HUBS) -> DataFrame:
    """Distinct pairs (a, b) proposed by the lists that ``shared_lists`` returns.

    A short list proposes all its pairs.  In a longer one every member is paired with a few
    hubs only, so the pairs grow with the rows and not with the square of a list.
    """
    short = longer.where(F.col("docs") <= short_list).select("v", "id")
    pairs = (short.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select("ids", F.posexplode("ids").alias("at", "a"))
             .select("a", F.explode(F.slice("ids", F.col("at") + 2, short_list)).alias("b"))
             .unionByName(twos))
    long = longer.where(F.col("docs") > short_list).select("v", "id")
    hubs = None
    for turn in range(hubs_of_list):
        # The least member by a different hash each time, found by map-side aggregation.
        found = long.groupBy("v").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("h"), F.col("id").alias("hub")))
                                      .alias("least")).select("v", F.col("least.hub").alias("hub"))
        hubs = found if hubs is None else hubs.unionByName(found)
    stars = long.join(hubs.groupBy("v").agg(F.collect_set("hub").alias("hubs")), "v").select(
        F.col("id"), F.explode("hubs").alias("hub")).where("id != hub").select(
        F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
    return pairs.unionByName(stars).distinct()


def unconnected(long: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of those long lists (v, id, ...) that ``links`` do not connect to one group.

    Adds ``group``, the group of each member, and ``inside``, whether that is the list's largest.
    """
    groups = connected_components(links)
    placed = (long.join(groups, F.col("id") == F.col("node"), "left")
              .select(*long.columns, F.coalesce("component", "id").alias("group")).checkpoint())
    return lists_of_groups(placed)


def lists_of_groups(placed: DataFrame) -> DataFrame:
    """The lists (v, id, group, ...) that hold several groups, with ``inside`` for the largest one of each."""
    largest = (placed.groupBy("v", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("v")
               .agg(F.max(F.struct("n", "group")).alias("most"), F.count(F.lit(1)).alias("groups")).where("groups > 1"))
    return placed.join(largest, "v").select(*placed.columns, (F.col("group") == F.col("most.group")).alias("inside")).checkpoint()


def pairs_left_apart(placed: DataFrame, close: Callable[[Column, Column], Column]) -> DataFrame:
    """Pairs (a, b) of members that ``unconnected`` has put in different groups of a list.

    The hubs of a list connect nearly all of a large group of copies.  Members outside the
    list's largest group are compared with every member of another group, so no link is
    missed and pairs inside the large group are never made.  ``close`` tells from the column
    ``about`` of two members whether they can be linked.
    """
    one, other = placed.where("NOT inside").alias("one"), placed.alias("other")
    return (one.join(other, (F.col("one.v") == F.col("other.v")) & (F.col("one.group") != F.col("other.group"))
                     & (F.col("other.inside") | (F.col("one.id") < F.col("other.id")))
                     & close(F.col("one.about"), F.col("other.about")))
            .select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b"))
            .distinct().checkpoint())


def _proposed(classes: DataFrame) -> DataFrame:
    """Pairs (a, b) of classes whose sketches overlap enough to be near duplicates.

    They connect all classes that any chain of such pairs connects.
    """
    values = classes.select("id", F.explode("sketch").alias("v"))
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    # A value that only one class holds proposes nothing, but it takes a place among the rarest.
    ranked = (values.join(counts, "v").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("docs", "v"))).alias("shared"))
              .join(classes.select("id", F.size("sketch").alias("held")), "id")
              .select("id", F.explode(F.slice("shared", 1, F.greatest(F.lit(4), F.size("shared") + LISTED - F.col("held"))))
                      .alias("s")).select("id", "s.v").checkpoint())
    twos, longer = shared_lists(ranked)
    links = _likely(pairs_in_lists(twos, longer), classes).checkpoint()
    long = longer.where(F.col("docs") > SHORT_LIST)
    if long.isEmpty():
        return links

    # Near duplicates that meet in long lists only share two of them at least.  Lists of those
    # that hold the same two values are short, unless there are many copies.
    both = (unconnected(long, links).groupBy("id").agg(F.sort_array(F.collect_list("v")).alias("vs"))
            .select("id", "vs", F.posexplode("vs").alias("at", "first"))
            .select("id", "first", F.explode(F.slice("vs", F.col("at") + 2, F.size("vs"))).alias("second"))
            .select("id", F.xxhash64("first", "second").alias("v")).checkpoint())
    twos, longer = shared_lists(both)
    links = links.unionByName(_likely(pairs_in_lists(twos, longer), classes)).distinct().checkpoint()
    long = longer.where(F.col("docs") > SHORT_LIST)
    if long.isEmpty():
        return links
    sketched = long.join(classes.select("id", F.struct("n", "sketch").alias("about")), "id")
    apart = pairs_left_apart(unconnected(sketched, links), _overlap)
    return links.unionByName(apart)


def _overlap(a: Column, b: Column) -> Column:
    """Whether two classes (n, sketch) share enough of the smallest values of their union."""
    union = F.slice(F.sort_array(F.array_union(a["sketch"], b["sketch"])), 1, SKETCH)
    both = F.array_intersect(union, F.array_intersect(a["sketch"], b["sketch"]))
    return ((F.least(a["n"], b["n"]) * 100 >= F.greatest(a["n"], b["n"]) * 40)
            & (F.size(both) >= F.size(union) * LEAST_ESTIMATE))


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep pairs by the share of the union's smallest values that both sketches hold."""
    side = {s: classes.select(F.col("id").alias(s), F.struct("n", "sketch").alias(f"about_{s}")) for s in "ab"}
    return (pairs.join(side["a"], "a").join(side["b"], "b")
            .where(_overlap(F.col("about_a"), F.col("about_b"))).select("a", "b"))


def exact_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect every two documents joined by a chain of similar pairs.

    Counts common shingles of all pairs by multiplying document-by-shingle matrices, in
    slices of the shingles that occur twice or more.  Returns each linked document and the
    first document of its group.
    """
    count, sizes = len(ids), np.array([len(s) for s in sets])
    rows = np.repeat(np.arange(count), sizes)
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    shared = uses[columns] > 1
    rows, columns = rows[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((count, count), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((count, 4096), np.float32)
        part[rows[low:high], columns[low:high] - start] = 1
        common += part @ part.T
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(similar, True)
    label = np.arange(count)
    while True:
        least = np.where(similar, label[None, :], count).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = label != np.arange(count)
    return ids[moved], ids[label[moved]]


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``.

    Documents are linked when ``100 * common >= percent * union`` holds for their shingle
    sets; the component is the least id reachable over links.  A document without words has
    no shingles and is linked with nothing.  A document with fewer words than ``shingle``
    has one shingle, its whole text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    found = (shingle_sets(docs, shingle, id_col, text_col)
             .select("id", F.size("shingles").cast("bigint").alias("n"), F.xxhash64("shingles").alias("digest"),
                     F.slice("shingles", 1, SKETCH).alias("sketch")).checkpoint())
    # Equal sets form one class, so large groups of exact copies never meet in pairs.
    classes = (found.where("n > 0").groupBy("digest", "n")
               .agg(F.min("id").alias("id"), F.first("sketch").alias("sketch")).checkpoint())
    clusters = connected_components(_proposed(classes)).checkpoint()

    # Clusters are dealt to cells of about BLOCK documents.  A small cluster lies in one cell
    # with others; a large one is cut in blocks, and every two blocks meet in a cell.
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    total = clusters.count()
    dealt = (clusters.join(sizes, "component")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .select(F.col("node").alias(id_col),
                     F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(total // BLOCK + 1)))
                     .otherwise(F.col("component")).alias("cell"), (F.col("blocks") > 1).alias("cut"),
                     F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
             .groupBy(id_col).agg(F.collect_list(F.struct("cell", "cut", "i", "j")).alias("cells")))
    members = shingle_sets(docs.select(id_col, text_col).join(dealt, id_col), shingle, id_col, text_col, "cells")
    members = members.select("id", "shingles", F.explode("cells").alias("c")).select("id", "shingles", "c.*")

    def compare(table: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy() for s in table.column("shingles")]
        a, b = exact_links(table.column("id").to_numpy(), sets, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = members.groupBy("cell", "cut", "i", "j").applyInArrow(compare, "a bigint, b bigint")
    groups = connected_components(links)
    merged = (classes.select("digest", "n", "id").join(groups, F.col("id") == F.col("node"), "left")
              .select("digest", "n", F.coalesce("component", "id").alias("component_id")))
    return (found.select("id", "digest", "n").join(merged, ["digest", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the least of their near-duplicate group."""
    groups = near_duplicate_groups(docs, id_col=id_col, **options)
    return docs.join(groups.where(F.col(id_col) == F.col("component_id")).select(id_col), id_col, "left_semi")
