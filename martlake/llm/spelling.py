"""Group words with their misspellings.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Near words differ by at most two in their letter counts, so words are kept in k-d trees over
letter-count vectors, one tree for each word length.  A search visits only the boxes that
its word can reach by gaining or losing one letter; what it finds there is checked letter by
letter.

A coarse tree, balanced on a sample of the words, deals the boxes to tasks; each task builds
the fine tree of its box.  The sample decides how even the boxes are, not what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.llm.textcols import LOWER, UPPER
from martlake.session import checkpoint_dir

LETTER = r"A-Za-zÀ-ÿ"
SAMPLED_WORDS = 50_000
# Words of one box that a task compares at once; a larger box is cut in blocks.
BLOCK = 20_000
LEAF = 16
LETTER_COLUMNS = 96
# Comparisons held in memory at once.
PAIRS_AT_ONCE = 1 << 20

# What a search may still do with the letters of its word.  A letter's number means that it is done.
FREE, DENIED = -1, -2


def letter_runs(docs: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word): every longest run of at least ``least`` letters, with A to Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTER}]{{{least},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def letter_codes(words: pa.Array, length: int) -> np.ndarray:
    """The words, all of one length, as rows of letter codes."""
    text = "".join(words.to_pylist()).encode("utf-32-le")
    return np.frombuffer(text, "<u4").reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each word has each letter, up to 255 times.

    Columns follow the code points: a to z, then those from U+00C0 on, the last ones together.
    """
    counts = np.zeros((len(codes), LETTER_COLUMNS), np.uint8)
    rows = np.arange(len(codes))
    for column in codes.astype(np.int64).T:
        letter = np.where(column < 0xC0, np.minimum(column - ord("a"), 26), column - 0xC0 + 26)
        cell = (rows, np.clip(letter, 0, LETTER_COLUMNS - 1))
        counts[cell] += counts[cell] < 255
    return counts


class Box:
    """A node of a k-d tree: a cut by the count of one letter, or a leaf that holds rows."""

    def __init__(self, counts: np.ndarray, rows: np.ndarray, most: int):
        self.rows, self.letter, self.number = rows, None, None
        if len(rows) <= most:
            return
        here = counts[rows]
        cuts = np.floor(here.mean(0)).astype(np.uint8)
        above = (here > cuts).mean(0)
        letter = int(np.argmin(np.abs(above - 0.5)))
        if not 0 < above[letter] < 1:  # all words have the same letters
            return
        self.letter, self.cut, self.rows = letter, int(cuts[letter]), None
        right = here[:, letter] > self.cut
        self.below, self.above = Box(counts, rows[~right], most), Box(counts, rows[right], most)

    def leaves(self) -> Iterator[Box]:
        if self.letter is None:
            yield self
        else:
            yield from self.below.leaves()
            yield from self.above.leaves()

    def reach(self, counts: np.ndarray, rows: np.ndarray, gained: np.ndarray, lost: np.ndarray):
        """Yield each leaf with the rows that get there by gaining and losing one letter at most.

        A letter gained must come after the letter lost, so of two words that differ in one
        letter only one finds the other.
        """
        if not len(rows):
            return
        if self.letter is None:
            yield self, rows
            return
        letter, cut = self.letter, self.cut
        has = counts[rows, letter].astype(np.int16) + (gained == letter) - (lost == letter)
        lose = (has == cut + 1) & (lost == FREE) & ((gained < 0) | (gained > letter))
        gain = (has == cut) & (gained == FREE) & (lost < letter)
        low, high = (has <= cut) | lose, (has > cut) | gain
        yield from self.below.reach(counts, rows[low], gained[low], np.where(lose, letter, lost)[low])
        yield from self.above.reach(counts, rows[high], np.where(gain, letter, gained)[high], lost[high])

    def search(self, counts: np.ndarray, may_gain: bool, may_lose: bool):
        start = [np.full(len(counts), FREE if may else DENIED, np.int16) for may in (may_gain, may_lose)]
        return self.reach(counts, np.arange(len(counts)), *start)


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one letter differs between rows of equal length."""
    return (a != b).sum(1) == 1


def one_deleted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether deleting one letter from a row of ``b`` gives the row of ``a``."""
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= a.shape[1]


def near_rows(points: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of near pairs between ``points`` and ``words`` of the same length or one letter more.

    Of two words in both arrays only one finds the other.
    """
    same = points.shape[1] == words.shape[1]
    check = one_replaced if same else one_deleted
    tree = Box(letter_counts(points), np.arange(len(points)), LEAF)
    # Equal sums of codes and of their squares leave few pairs to be checked letter by letter.
    sums = [np.stack([(c.astype(np.int64) ** power).sum(1) for power in (1, 2)]) for c in (points, words)]
    found = [(np.zeros(0, np.int64),) * 2]
    for leaf, rows in tree.search(letter_counts(words), same, True):
        step = max(1, PAIRS_AT_ONCE // len(leaf.rows))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            (one, two) = sums[1][:, some, None] - sums[0][:, None, leaf.rows]
            # One letter x more: the sums differ by x and x * x.  One letter x for y: by x - y and (x - y)(x + y);
            # of such a pair the word with the lower letter finds the other.
            likely = (one < 0) & (two % np.minimum(one, -1) == 0) if same else two == one * one
            w, p = np.nonzero(likely)
            w, p = some[w], leaf.rows[p]
            right = check(points[p], words[w])
            found.append((p[right], w[right]))
    return tuple(np.concatenate(side) for side in zip(*found))


def _coarse_trees(words: DataFrame, total: int) -> dict[int, Box]:
    """A tree for each length among a sample of the words, with leaves that stand for about BLOCK / 4 words."""
    share = max(1, total // SAMPLED_WORDS)
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word", F.char_length("word").alias("length")).toPandas()
    trees = {}
    for length, group in sample.groupby("length"):
        counts = letter_counts(letter_codes(pa.array(group["word"]), int(length)))
        trees[int(length)] = Box(counts, np.arange(len(counts)), max(1, BLOCK // 4 // share))
        for number, leaf in enumerate(trees[int(length)].leaves()):
            leaf.number, leaf.rows = number, np.zeros(0, np.int64)
    return trees


def _dealt(words: DataFrame, trees, sizes: dict | None) -> DataFrame:
    """The words with the boxes they lie in, and with ``sizes`` also those they are searched in.

    Rows are (length, box, block, point, word, n).
    """
    def run(batches):
        everywhere = Box(np.zeros((0, LETTER_COLUMNS), np.uint8), np.zeros(0, np.int64), 1)
        everywhere.number = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            lengths = pc.utf8_length(table["word"]).to_numpy()
            for length in np.unique(lengths):
                group = table.filter(pa.array(lengths == length)).combine_chunks()
                counts = letter_counts(letter_codes(group["word"], int(length)))
                for shorter in (None, 0, 1) if sizes is not None else (None,):
                    target = int(length) - (shorter or 0)
                    for leaf, rows in trees.value.get(target, everywhere).search(counts, shorter == 0, shorter is not None):
                        found = group.take(pa.array(rows))
                        blocks = sizes.get((target, leaf.number), 0) if sizes is not None else 1
                        at = np.arange(len(rows)) % max(1, blocks)
                        for block in (range(blocks) if shorter is not None else (None,)):
                            yield from pa.table({
                                "length": np.full(len(rows), target, np.int32), "box": np.full(len(rows), leaf.number, np.int32),
                                "block": (at if block is None else np.full(len(rows), block)).astype(np.int32),
                                "point": np.full(len(rows), shorter is None), "word": found["word"], "n": found["n"]}).to_batches()

    return words.mapInArrow(run, "length int, box int, block int, point boolean, word string, n bigint")


def _near_in_block(table: pa.Table) -> pa.Table:
    """(word, n_near, near_n, near) of the words of one block: how many near words, and the most frequent."""
    found = [(np.zeros(0, np.int64),) * 2]
    length, point = table["length"][0].as_py(), table["point"].to_numpy()
    longer = pc.utf8_length(table["word"]).to_numpy() > length
    points = np.nonzero(point)[0]
    for others in (np.nonzero(~point & ~longer)[0], np.nonzero(~point & longer)[0]):
        if len(points) and len(others):
            size = length + int(longer[others[0]])
            p, w = near_rows(letter_codes(table["word"].take(pa.array(points)), length),
                             letter_codes(table["word"].take(pa.array(others)), size))
            found += [(points[p], others[w]), (others[w], points[p])]
    word, near = (np.concatenate(side) for side in zip(*found))
    pairs = pa.table({"word": table["word"].take(pa.array(word)), "near_n": table["n"].take(pa.array(near)),
                      "near": table["word"].take(pa.array(near))})
    pairs = pairs.sort_by([("near_n", "descending"), ("near", "ascending")])
    best = pairs.group_by("word", use_threads=False).aggregate([("near", "count"), ("near_n", "first"), ("near", "first")])
    return best.select(["word", "near_count", "near_n_first", "near_first"]).rename_columns(["word", "n_near", "near_n", "near"])


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for every word of ``counts`` (word, n) that has a near word.

    ``near`` is the most frequent near word, the first in code-point order among equals.
    """
    spark = counts.sparkSession
    trees = spark.sparkContext.broadcast(_coarse_trees(counts, counts.count()))
    # One row per box of the coarse trees, so no more than there are sampled words.
    sizes = {(r["length"], r["box"]): -(-r["n"] // BLOCK)
             for r in _dealt(counts, trees, None).groupBy("length", "box").agg(F.count(F.lit(1)).alias("n")).collect()}
    dealt = _dealt(counts, trees, sizes)
    found = dealt.groupBy("length", "box", "block").applyInArrow(_near_in_block, "word string, n_near bigint, near_n bigint, near string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
            .select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near")))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows (word, form, ...): the end of the chain of forms that starts at the word.

    Each turn doubles the steps that are followed; a form is much more frequent than its word, so chains are short.
    """
    rows = forms.withColumn("root", F.coalesce("form", "word")).checkpoint()
    while True:
        onward = rows.where("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = rows.join(onward, "root", "left")
        if moved.where("onward IS NOT NULL").isEmpty():
            return rows
        rows = moved.withColumn("root", F.coalesce("onward", "root")).drop("onward").select(rows.columns).checkpoint()


def spelling_forms(words: DataFrame, least_letters: int = 7, least_uses: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of ``words`` (one row per use).

    ``form`` is the most frequent near word if it is at least ``times`` as frequent as the word, else
    NULL, and ``root`` the word that the forms lead to.  Shorter and rarer words are left out, as are NULLs.
    """
    checkpoint_dir(words.sparkSession)
    counts = (words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") >= least_uses).checkpoint())
    is_form = F.col("near_n") >= times * F.col("n")
    forms = counts.join(near_words(counts), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n"))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
