"""Remove lines that repeat across documents, also when they differ slightly.

Lines are normalised and equal ones collapsed.  A SimHash of a whole line moves by about 8 of
64 bits when one of 10 words changes, too far for blocks of equal bits.  So the blocks of a line are
SimHashes of short runs of its words, picked by the words themselves: similar lines have a
picked run without edits in common and so agree in a block.  Lines that share
a block are checked by exact edit similarity, and of every connected group of lines one
occurrence stays, the first by document and line.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.components import connected_components
from martlake.llm.joins import stored_side
from martlake.llm.near_duplicates import SHORT_LIST, pairs_in_lists, pairs_left_apart, shared_lists, unconnected
from martlake.llm.textcols import WHITE_SPACE
from martlake.session import checkpoint_dir

# Shorter lines are kept: "Yes." in two documents is no copy.
LEAST_WORDS = 5
# Lines are similar when at most this share of the longer one's words has to be edited.
MOST_EDITED = 0.2
# Blocks picked of each long line, on average.  With a tenth of the words edited,
# all of them differ about once in 1,000 times; with a fifth edited, 4 times in 100.
BLOCKS = 8
# Lines of up to SHORT words allow one edit, and a block is the line without one word.  Runs have
# three words in lines of up to MIDDLE words and five in longer ones.  The ranges overlap, so that
# similar lines of different length have one kind of block in common.
SHORT, MIDDLE = 9, 15
# Words of two lines are told apart by numbers below this.
NUMBERS = 0xF0000
# Lines in a block of three to SHORT_LIST lines are compared with this many of them first.
HUBS = 2
# Rows of 64 bits that are sent to all tasks, 40 bytes each in memory.
MOST_BIT_ROWS = 2_000_000
# Lines that share a crowded block are told apart by this many times 64 bits.
MARKS = 8


def _trimmed(line: Column) -> Column:
    """``line`` without outer white space; most lines have none and skip the slow search for it."""
    bare = F.ascii(line) > 32
    for space in WHITE_SPACE:
        bare = bare & ~F.endswith(line, F.lit(space))
    return F.when(bare, line).otherwise(F.btrim(line, F.lit(WHITE_SPACE)))


def _normal(line: Column) -> Column:
    return F.lower(_trimmed(line))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, line_no, line) of the lines long enough to be compared, normalised."""
    return (docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "raw"))
            .where(F.char_length(_trimmed(F.col("raw"))) >= 2 * LEAST_WORDS - 1)
            .select("id", "line_no", _normal(F.col("raw")).alias("line")))


def _with_blocks(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by its ``digest``, number of ``words`` and ``blocks``."""
    def simhash(a: Column, b: Column, c: Column) -> Column:
        # Of three words: each bit as in most of them.  Where two are equal, that is their hash whatever the third one is,
        # so the bits that an odd number of words has are added.
        return F.xxhash64(a.bitwiseAND(b).bitwiseOR(c.bitwiseAND(a.bitwiseOR(b))), a.bitwiseXOR(b).bitwiseXOR(c))

    def starts(run: int) -> Column:
        return F.sequence(F.lit(0), F.greatest(F.col("words") - run, F.lit(0)))

    def runs(at: Column, run: int) -> Column:
        # The words are looked up once, however often their hashes are used.
        return F.transform(at, lambda i: F.struct(*[F.get("h", i + k).alias(f"h{k}") for k in range(run)]))

    words = F.col("words")
    hashed = lines.select(*[c for c in lines.columns if c != "line"], F.xxhash64("line").alias("digest"),
                          F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("h")).withColumns(
                              {"words": F.size("h"), "most": F.floor(F.lit((BLOCKS << 31) - 1) / F.size("h"))})
    # Two arrays have the same hash as one array of their elements.
    without_one = F.transform(starts(1), lambda i: F.xxhash64(F.slice("h", F.lit(1), i), F.slice("h", i + 2, words)))
    # The hash of its first word decides whether a run is kept, whatever else the line holds.
    kept = F.filter(starts(5), lambda i: F.shiftrightunsigned(F.get("h", i), 33) <= F.col("most"))
    none = F.array().cast("array<bigint>")
    return hashed.withColumn("blocks", F.array_distinct(F.concat(
        F.when(words.between(LEAST_WORDS - 1, SHORT), F.array_append(without_one, F.xxhash64("h"))).otherwise(none),
        F.when(words.between(SHORT - 1, MIDDLE), F.transform(runs(starts(3), 3), lambda r: simhash(r["h0"], r["h1"], r["h2"]))).otherwise(none),
        F.when(words > MIDDLE - 3, F.transform(runs(kept, 5), lambda r: F.xxhash64(
            simhash(r["h0"], r["h1"], r["h2"]), simhash(r["h2"], r["h3"], r["h4"])))).otherwise(none)))).drop("h", "most")


def _numbers(words: Column) -> Column:
    """A number below ``NUMBERS`` for each word; two words may have the same."""
    return F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(NUMBERS)))


def _letters(numbers: Column) -> Column:
    """One character for each number below ``NUMBERS``, so that edits are counted in words."""
    # The codes have five hexadecimal digits each and take eight.
    codes = F.transform(numbers, lambda n: F.hex(F.lit(0x10000) + n))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(codes, "000"))), "UTF-32")


def _holds(values: list[Column], condition: Callable[[Column, Column], Column]) -> Column:
    """Whether ``condition`` is true of two values, which are computed once however often it uses them."""
    pair = F.array(F.struct(values[0].alias("a"), values[1].alias("b")))
    return F.exists(pair, lambda p: condition(p["a"], p["b"]))


def _few_edits(a: Column, b: Column) -> Column:
    """Whether few enough characters differ.

    Most similar lines differ little, which a narrow limit finds at a fraction of the cost.
    """
    most = F.floor(F.greatest(F.char_length(a), F.char_length(b)) * MOST_EDITED).cast("int")
    # Beyond the limit the distance is -1.
    return (F.when(F.levenshtein(a, b, 8).between(0, most), True).when(most <= 8, False)
            .otherwise(F.call_function("levenshtein", a, b, most) >= 0))


def _similar(a: Column, b: Column) -> Column:
    """Whether two lines, as arrays of words, differ in few enough words.

    Words are first numbered by hash, so two of them may have the same number and lines look
    more alike than they are.  In that rare case the words are numbered anew, by their place
    among the words of both lines.
    """
    def alike(numbers: list[Column]) -> Column:
        return _holds([_letters(n) for n in numbers], _few_edits)

    # Most similar lines have a few words replaced and all others in their places.
    unlike = F.size(F.filter(F.zip_with(a, b, lambda v, w: v != w), lambda differs: differs))
    in_place = (F.size(a) == F.size(b)) & (unlike <= MOST_EDITED * F.size(a))
    anew = F.exists(F.array(F.array_union(a, b)), lambda words: alike(
        [F.transform(line, lambda w: F.array_position(words, w)) for line in (a, b)]))
    return in_place | _holds([_numbers(a), _numbers(b)], lambda v, w: alike([v, w]) & (
        (F.size(F.array_union(a, b)) == F.size(F.array_union(v, w))) | anew))


def _picked(rows: DataFrame, key: Column, places: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key``, a hash, is in the column ``place`` of ``places``, and a few others.

    They are picked by a table of bits that every task has, so no row is shuffled.  Places may share a bit.
    """
    bit_rows = min(places.count() // 8 + 1, MOST_BIT_ROWS)

    def row_and_bit(place: Column) -> list[Column]:
        return [F.pmod(place, F.lit(bit_rows)).alias("row"), F.shiftrightunsigned(place, 58).cast("int").alias("bit")]

    # A function of SQL, as the Python one takes no column for the number of places.
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))
    bits = places.select(*row_and_bit(F.col("place"))).groupBy("row").agg(F.bit_or(set_bit).alias("bits"))
    return (rows.select(*rows.columns, *row_and_bit(key)).join(F.broadcast(bits), "row")
            .where(F.getbit("bits", "bit") == 1).select(*rows.columns))


def _texts(needed: DataFrame, distinct: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(digest, words, line) of the needed digests only, each read again from its first place.

    The needed lines are a small part of all texts, so they are picked where the texts are read.  What is
    picked for nothing goes with the last join.
    """
    places = (distinct.join(needed, "digest").where("first.id IS NOT NULL")
              .select("digest", "words", F.xxhash64("first.id", "first.line_no").alias("place")).checkpoint())
    raw = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "raw"))
    picked = _picked(raw, F.xxhash64("id", "line_no"), places).select(_normal(F.col("raw")).alias("line"))
    lines = picked.groupBy(F.xxhash64("line").alias("digest")).agg(F.any_value("line").alias("line"))
    return lines.join(places.select("digest", "words"), "digest").checkpoint()


def _marks(hashes: Column) -> Column:
    """The number of words of a line, given by their hashes, and bits of which an edited word changes two at most.

    Each word flips one of the bits, so similar lines differ in few of them.
    """
    def flipped(part: int) -> Column:
        # A function of SQL, as the Python one takes no column for the number of places.
        return F.aggregate(F.filter(hashes, lambda h: F.pmod(h, F.lit(MARKS)) == part), F.lit(0).cast("bigint"),
                           lambda bits, h: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftright(h, 32).cast("int"))))

    return F.struct(F.size(hashes).alias("words"), *[flipped(part).alias(f"bits{part}") for part in range(MARKS)])


def _may_be_similar(a: Column, b: Column) -> Column:
    """Whether the marks of two lines allow that they are similar; no similar lines are ruled out."""
    most = F.greatest(a["words"], b["words"]) * MOST_EDITED
    changed = sum((F.bit_count(a[f"bits{part}"].bitwiseXOR(b[f"bits{part}"])) for part in range(MARKS)), F.lit(0))
    # Words that only the longer line has count as edits, whether or not others stand in their place.
    return changed + F.abs(a["words"] - b["words"]) <= 2 * most


def _worded_alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of line digests whose wording is similar."""
    side = {s: texts.select(F.col("digest").alias(s), F.col("words").alias(f"words_{s}"), F.col("line").alias(f"line_{s}"))
            for s in "ab"}
    close = (pairs.join(side["a"].drop("line_a"), "a").join(side["b"].drop("line_b"), "b")
             .where(F.abs(F.col("words_a") - F.col("words_b")) <= F.greatest("words_a", "words_b") * MOST_EDITED)
             .select("a", "b").checkpoint())
    # Pairs are few bytes but much work, so they are spread over all tasks of a shuffle.
    spread = close.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return (spread.join(side["a"], "a").join(side["b"], "b")
            .where(_holds([F.split("line_a", " "), F.split("line_b", " ")], _similar)).select("a", "b").checkpoint())


def _similar_pairs(distinct: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pairs (a, b) of line digests with similar wording.

    They connect all lines that any chain of such pairs connects.  A block that three lines
    or more share pairs them with few hubs only.  Where that leaves lines
    unconnected, each is compared with all lines of other groups that share the block, so no
    link is lost.
    """
    blocks = distinct.select(F.col("digest").alias("id"), F.explode("blocks").alias("v"))
    twos, longer = shared_lists(blocks)
    needed = twos.select(F.explode(F.array("a", "b")).alias("digest")).unionByName(longer.select(F.col("id").alias("digest")))
    texts = _texts(needed.distinct(), distinct, docs, id_col, text_col)
    crowded = F.col("docs") > SHORT_LIST
    pairs = pairs_in_lists(twos, longer.where(~crowded), short_list=2, hubs_of_list=HUBS)
    links = _worded_alike(pairs.unionByName(pairs_in_lists(twos.limit(0), longer.where(crowded))).distinct(), texts)
    if longer.isEmpty():
        return links
    placed = unconnected(longer, links)
    # As the one element of an array, the hashes are computed once and not for each part of the marks.
    hashes = F.array(F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
    compared = _picked(texts, F.col("digest"), placed.select(F.col("id").alias("place")).distinct())
    marks = compared.select(F.col("digest").alias("id"), F.get(F.transform(hashes, _marks), 0).alias("about"))
    marked = placed.join(marks, "id").checkpoint()
    return links.unionByName(_worded_alike(pairs_left_apart(marked, _may_be_similar), texts))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_nos): the numbers, from 0, of each document's lines that repeat an earlier one.

    "Earlier" is by document id and line number, over all documents.  Documents without such
    lines have no row; a NULL text has no lines.  Rows that share an id count as one document,
    whose line of a number stays or goes in all of them.
    """
    checkpoint_dir(docs.sparkSession)
    lines = _with_blocks(_lines(docs, id_col, text_col)).select("id", "line_no", "digest", "words", "blocks").checkpoint()
    distinct = (lines.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "line_no")).alias("first"),
                                            F.min("words").alias("words"), F.min("blocks").alias("blocks")).checkpoint())
    groups = connected_components(_similar_pairs(distinct, docs, id_col, text_col))
    grouped = (distinct.join(groups, F.col("digest") == F.col("node"), "left")
               .where((F.col("copies") > 1) | F.col("component").isNotNull())
               .select("digest", "first", F.coalesce("component", "digest").alias("component")))
    kept = grouped.groupBy("component").agg(F.min("first").alias("kept"))
    repeats = grouped.join(kept, "component").select("digest", "kept")
    return (lines.join(repeats, "digest").where(F.struct("id", "line_no") != F.col("kept"))
            .groupBy("id").agg(F.sort_array(F.collect_list("line_no")).alias("line_nos"))
            .select(F.col("id").alias(id_col), "line_nos"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           removed: str | None = None) -> DataFrame:
    """``docs`` with repeated lines cut from the texts, all columns and rows kept.

    With ``removed`` a column of that name counts the lines taken out of each text.
    """
    found = repeated_lines(docs, id_col, text_col)
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"))
    # Texts are shuffled only where the numbers of repeated lines are too many to be sent to all tasks.
    joined = rows.join(stored_side(found.select(F.col(id_col).alias("id"), "line_nos")), "id", "left")
    text = F.col("row").getField(text_col)
    left = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("line_nos", i))
    cut = F.when(F.col("line_nos").isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col)
    count = [F.coalesce(F.size("line_nos"), F.lit(0)).alias(removed)] if removed else []
    return joined.select(*[cut if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns], *count)
