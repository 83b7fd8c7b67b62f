"""Very long words, damaged archives, parallel reading and the stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import hashlib
import random
import time
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import joins, line_dedup, pseudonyms, warc

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, line string, id bigint, row string, a string"


def test_mail_names_are_found_as_by_the_plain_pattern(spark):
    # Addresses made up for the test
    text = "x@a.org_b@c.org, ann.lee@mail.example.com.\n1.2.3.4 and é+1@b-c.de..@ @x.y z@q"
    plain = r"[\p{L}\p{N}_.+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
    one = spark.createDataFrame([(text,)], "text string")
    found = [one.select(F.regexp_extract_all("text", F.lit(p), F.lit(0))).first()[0] for p in (plain, pseudonyms.EMAIL)]
    assert found[0] == found[1] and len(found[0]) == 4


def test_time_of_pseudonyms_grows_with_the_longest_word(spark):
    docs = spark.createDataFrame([(1, "a" * 1_000_000)], "doc_id bigint, text string")
    start = time.monotonic()
    assert pseudonyms.pseudonymize(docs, "key").first()["text"] == "a" * 1_000_000
    assert time.monotonic() - start < 30


def test_archives_are_read_by_several_tasks(spark, tmp_dir):
    pages = spark.range(0, 400, 1, 4).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 512), 20) AS html")
    files = warc.write_archives(pages, f"file://{tmp_dir}/a")
    records = warc.read_archives(spark, files, f"file://{tmp_dir}/a", range_bytes=3000)
    assert records.rdd.getNumPartitions() > 4
    assert sorted(r["page_id"] for r in records.select("page_id").collect()) == list(range(400))


def test_a_damaged_payload_is_an_error():
    record = zlib.decompress(warc._record(1, "u", b"whole text", hashlib.sha1(b"whole text").hexdigest(), None), 31)
    assert warc._parsed(record)["payload"] == b"whole text"
    with pytest.raises(ValueError):
        warc._parsed(record.replace(b"whole", b"other"))


def test_lines_with_replaced_added_and_moved_words(spark):
    words = [f"word{i}" for i in range(20)]
    cases = [
        (words, words[:5] + ["new"] + words[6:], True),
        (words, ["new"] * 5 + words[5:], False),
        (words, ["one", "two"] + words, True),
        (words, words[10:] + words[:10], False),
        (words, words[:16], True),
        (words, words[:15], False),
    ]
    rows = spark.createDataFrame([(" ".join(a), " ".join(b)) for a, b, _ in cases], "a string, b string")
    found = rows.select(line_dedup._similar(F.split("a", " "), F.split("b", " ")).alias("s")).collect()
    assert [r["s"] for r in found] == [similar for _, _, similar in cases]


def test_lines_with_the_same_repeated_word_share_no_block(spark):
    # Made up: every line has one word four times, two of them in each run of three, and no other word in common.
    lines = [" ".join(["the" if k in (1, 3, 5, 7) else f"w{i}x{k}" for k in range(12)]) for i in range(50)]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    blocks = line_dedup._with_blocks(rows).select(F.explode("blocks").alias("v"))
    assert blocks.count() == blocks.distinct().count() > 0


def test_marks_allow_all_similar_lines_and_rule_out_those_with_a_common_passage(spark):
    # Made up: lines with 15 words in common and 35 of their own, each with a copy of which up to ten words are edited.
    rng, pairs = random.Random(9), []
    for i in range(60):
        line = [f"shared{k}" for k in range(15)] + [f"own{i}x{k}" for k in range(35)]
        copy = list(line)
        for _ in range(rng.randint(1, 10)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = [f"new{rng.randrange(1000)}"] * rng.randint(0, 1)
        pairs.append((" ".join(line), " ".join(copy)))
    rows = spark.createDataFrame([(a, b, True) for a, b in pairs] + [(a[0], b[0], False) for a, b in zip(pairs, pairs[1:])],
                                 "a string, b string, similar boolean")
    words = {s: F.transform(F.split(s, " "), lambda w: F.xxhash64(w)) for s in "ab"}
    marked = rows.select("similar", *[line_dedup._marks(words[s]).alias(s) for s in "ab"])
    found = marked.select("similar", line_dedup._may_be_similar(F.col("a"), F.col("b")).alias("allowed")).collect()
    assert all(r.similar == r.allowed for r in found)


def test_picked_lines_are_all_those_asked_for_and_few_others(spark):
    lines = spark.range(20_000).select(F.xxhash64("id").alias("digest"), "id")
    asked = lines.where("id % 50 = 0").select(F.col("digest").alias("place"))
    picked = {r.id for r in line_dedup._picked(lines, F.col("digest"), asked).collect()}
    assert picked >= set(range(0, 20_000, 50)) and len(picked) < 5_000
    assert line_dedup._picked(lines, F.col("digest"), asked.limit(0)).isEmpty()


def test_white_space_around_lines_is_no_difference(spark):
    # Made up: one line with each kind of white space before and after it.
    line = "these five words stand here"
    docs = spark.createDataFrame([(i, f"{a}{line}{b}") for i, (a, b) in enumerate(
        [("", "")] + [(c, "") for c in " \t\x0b\x0c\r"] + [("", c) for c in " \t\x0b\x0c\r"])], "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == set(range(1, 11))


def test_only_lines_that_may_be_similar_are_shuffled(spark, monkeypatch):
    # Made up: 300 lines of random words, and one similar to the last of them.
    rng = random.Random(11)
    lines = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(2000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(lines + [lines[-1] + " end"])), "doc_id bigint, text string")
    store = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> dict[str, int]:
        return {str(f): f.stat().st_size for d in store.localDirsString() for f in Path(d).glob("*/shuffle_*.data")}

    # As with tables too large to be sent to all tasks.
    monkeypatch.setattr(joins, "MOST_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    before = shuffled()
    try:
        assert [r.doc_id for r in line_dedup.repeated_lines(docs).collect()] == [300]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    written = sum(size for name, size in shuffled().items() if name not in before)
    assert 0 < written < sum(map(len, lines)) / 10


@pytest.fixture(scope="module")
def odd_documents(spark):
    """NULL and empty texts, a repeated row, near copies and columns whose names clash with inner ones."""
    def prose(seed: int, n: int = 60) -> str:
        return " ".join(f"w{seed * 1000 + i * 7 % 97}" + "aeiou"[i % 5] for i in range(n))

    texts = {1: None, 2: "", 3: " \n\t\n", 4: prose(4), 5: prose(5), 6: prose(5).replace("w5007", "other"), 7: prose(7)}
    rows = [(i, t, None, None, None if t is None else len(t), "x", i, "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[-1]], DOCUMENTS)


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_documents, corpus_pipeline.cut_repeated_lines,
                                   corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks])
def test_stage_keeps_columns_and_takes_odd_rows(spark, data_root, odd_documents, stage):
    folder = f"{data_root}/sf0.001"
    out = stage(spark, odd_documents, folder)
    assert out.columns == odd_documents.columns
    kept = {r["doc_id"]: r for r in out.collect()}
    assert kept.keys() <= set(range(1, 8)) and (stage is corpus_pipeline.keep_good_documents or 4 in kept)
    if stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.drop_near_duplicates):
        assert 5 in kept and 6 not in kept
    empty = stage(spark, odd_documents.limit(0), folder)
    assert empty.columns == odd_documents.columns and empty.isEmpty()


def test_line_stage_finds_similar_lines_among_many_of_one_template(spark, tmp_dir):
    # Made up: six of ten words are the same in all 160 lines; each two neighbours share two more and are similar.
    lines = [f"x{i} was seen by the guard y{i} near gate{i // 2} room{i // 2}" for i in range(160)]
    docs = spark.createDataFrame([(i, t, None, None, len(t)) for i, t in enumerate(lines)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    left = corpus_pipeline.cut_repeated_lines(spark, docs, tmp_dir)
    assert {r["doc_id"] for r in left.collect()} == set(range(0, 160, 2))
