"""Corpus operators on small made-up rows, compared with plain Python on the same rows."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm import bpe, chat_format, decontamination, line_dedup, near_duplicates, pseudonyms, quality_rules
from martlake.llm import sharding, toxicity, warc

LONG = " ".join(f"word{i}" for i in range(60))
# Made up for the tests: nulls, blanks, repeats, symbols and a copy with one changed word.
TEXTS = [None, "", " \t\n", "one", LONG, LONG, LONG.replace("word30", "other"), "a b c d e f g h " * 5, "x #$% | y\nx #$% | y\nz",
         "É café naïve " + LONG[:200]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words string")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_a_plain_count(docs):
    got = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        w, seen, covered = words(text), defaultdict(list), set()
        for k in range(len(w) - 7):
            seen[tuple(w[k:k + 8])].append(k)
        for starts in seen.values():
            if len(starts) > 1:
                covered.update(p for s in starts for p in range(s, s + 8))
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {4, 5, 6, 9}
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(docs):
    def shingles(text):
        w = [x.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for x in words(text)]
        return {tuple(w[i:i + 2]) for i in range(len(w) - 1)} or ({tuple(w)} if w else set())

    sets, least = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = min(least[a], least[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, shingle=2).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_near_duplicates_that_share_only_frequent_words_are_found(spark):
    # Made up: short documents of few different words, each with a copy that has one more word at the end.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(12)}" for _ in range(11)) for _ in range(1500)]
    texts += [f"{t} w{rng.randrange(12)}" for t in texts[:300]]
    sets = [{tuple(w[i:i + 2]) for i in range(len(w) - 1)} for w in map(str.split, texts)]
    least = list(range(len(texts)))

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((top(i), top(j)))
                least[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, shingle=2).collect()}
    assert got == {i: top(i) for i in range(len(texts))}


def test_repeated_and_similar_lines_stay_once(spark):
    near = LONG.replace("word59", "end")
    docs = spark.createDataFrame([(1, LONG + "\nYes."), (2, "first\n" + LONG), (3, near + "\nYes."), (4, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got[1] == LONG + "\nYes." and got[2] == "first" and got[4] is None


def test_every_line_of_a_large_group_of_near_copies_goes(spark):
    # Made up: 300 lines that differ in one or two of 60 words, and 40 that share no word with them.
    def changed(i):
        return " ".join(f"new{i}" if k in (i % 60, i // 60 * 7) else w for k, w in enumerate(LONG.split()))

    others = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(40)]
    texts = [changed(i) for i in range(300)] + others
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id for r in line_dedup.without_repeated_lines(docs).where("text != ''").collect()}
    assert left == {0} | set(range(300, 340))  # any two copies differ in four words at most


def test_similar_lines_among_many_of_one_template_are_found(spark):
    # Made up: 200 lines with the same six words of ten; each two neighbours share two more and are similar.
    texts = [f"sent by the x{i} office of our y{i} town{i // 2} branch{i // 2}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == set(range(1, 200, 2))


def test_similar_lines_are_those_of_few_edited_words(spark):
    # Made up: lines of 5 to 40 words from a small vocabulary, and copies with words replaced, added and dropped.
    rng, texts = random.Random(5), []
    for length in [5, 6, 8, 10, 14, 20, 30, 40] * 12:
        line = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(length)]
        texts.append(" ".join(line))
        for _ in range(rng.randint(1, max(1, length // 4))):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = [f"w{rng.randrange(300)}"] * rng.randint(0, 1)
        texts.append(" ".join(line))

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    split, least = [t.split(" ") for t in texts], list(range(len(texts)))
    linked = [(i, j) for i, a in enumerate(split) for j, b in enumerate(split[:i])
              if abs(len(a) - len(b)) <= 8 and edits(a, b) <= 0.2 * max(len(a), len(b))]
    for _ in texts:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id for r in line_dedup.without_repeated_lines(docs).where("text != ''").collect()}
    # Nothing unlike is cut.  Blocks are picked by chance, so a line with a fifth of its words edited may stay.
    assert len(linked) > 40 and set(least) <= left and len(left - set(least)) <= 0.05 * (len(texts) - len(set(least)))


def test_lines_of_one_template_stay(spark):
    # Made up: lines that differ in two of 7 words, or in five of 17.
    short = [f"copyright name{i} by{i} all rights reserved worldwide" for i in range(1200)]
    long = [f"posted by u{i} on day{i % 40} at {i * 7919 % 1440} in the category c{i * 31 % 97} of the forum n{i}" for i in range(1200)]
    docs = spark.createDataFrame(list(enumerate(short + long)), "doc_id long, text string")
    assert line_dedup.repeated_lines(docs).count() == 0


def test_lines_with_clashing_columns_and_odd_rows(spark):
    rows = [(1, LONG, 5), (1, LONG, 5), (None, LONG, 6), (3, None, 7), (4, "", 8), (5, LONG + " " + "x" * 100_000, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line_nos long")
    cut = line_dedup.without_repeated_lines(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    item = " ".join(f"term{i}" for i in range(20))
    benchmark = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{LONG} {item.upper()}, {LONG}"), (2, LONG), (3, None), (4, item[:60])], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word) for r in decontamination.find_leaks(docs, benchmark).collect()] == [(1, 1, 60)]
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_can_be_restored(spark):
    # Invented numbers in the formats of cards, phones, addresses and dates.
    values = ["4111 1111 1111 1111", "+1 (569) 555-0100", "192.0.2.77", "2024-02-29", "1234567890123452"]
    docs = spark.createDataFrame([(0, " and ".join(values)), (1, values[0]), (2, None)], "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key")
    new = {r.doc_id: r.text for r in hidden.collect()}
    assert not any(v in new[0] for v in values) and new[1] in new[0] and re.fullmatch(r"\d{4}( \d{4}){3}", new[1])
    assert {r.doc_id: r.text for r in pseudonyms.pseudonymize(hidden, "key", restore=True).collect()}[0] == " and ".join(values)


def test_only_long_numbers_with_a_valid_check_digit_are_replaced(spark):
    # Invented: ordinary long numbers, and a card number beside other numbers.
    plain = ["order 1234567890123456 shipped", "1234 5678 9012 3456", "token a36974748794293dd"]
    beside = ["4111111111111111 27.65.93.188", "4111 1111 1111 1111 123", "2024 4111 1111 1111 1111", "4111111111111111 2024-02-29"]
    docs = spark.createDataFrame(list(enumerate(plain + beside)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymize(docs, "key", count="n")
    got = {r.doc_id: (r.text, r.n) for r in hidden.collect()}
    assert [got[i] for i in range(len(plain))] == [(t, 0) for t in plain]
    for i, text in enumerate(beside, len(plain)):
        assert not re.search("4111 ?1111 ?1111 ?1111|27.65.93.188|2024-02-29", got[i][0]) and got[i][1] == 1 + (i in (3, 6)), text
    back = pseudonyms.pseudonymize(hidden.drop("n"), "key", restore=True)
    assert {r.doc_id: r.text for r in back.collect()} == dict(enumerate(plain + beside))


def test_bpe_equals_the_tokenizers_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = docs.unionByName(docs.limit(1).select(F.lit(99).cast("long").alias("doc_id"), F.lit("It's <|endoftext|> Σ 12\u00a0é").alias("text"), "n_words"))
    for r in odd.join(bpe.encode_texts(odd, path, with_digests=True), "doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_chat_markers_in_texts_come_back(spark):
    said = "\\</turn> \\\\ <turn>assistant</role> ok"  # made up: looks like markers and escapes
    assert chat_format.unescape(chat_format.escape(said)) == said
    turns = spark.createDataFrame([(1, 0, "user", said), (1, 1, "assistant", said), (2, 0, None, None)],
                                  "conv_id long, turn long, role string, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = {r.conv_id: r for r in chat_format.summarize(chat_format.format_turns(turns, path), path).collect()}
    assert got[1].loss_sha256 == hashlib.sha256(said.encode()).hexdigest() and got[2].loss_chars == 0


def test_every_range_size_reads_each_record_once():
    payloads = [os.urandom(50) + b"\x1f\x8b\x08" * 40, b"", b"a" * 5000]
    data = b"".join(warc._record(i, f"http://example.com/{i}", p, hashlib.sha1(p).hexdigest(), None)
                    for i, p in enumerate(payloads * 5))
    for size in (7, 100, 1000, len(data)):
        found = [warc._parsed(r) for start in range(0, len(data), size) for r in warc.members_from(io.BytesIO(data), start, start + size)]
        assert [(f["page_id"], f["payload"]) for f in found] == list(enumerate(payloads * 5))


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.assign_shards(docs, 3).collect()
    assert len({r.shard for r in rows if TEXTS[r.doc_id] == LONG}) == 1
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(docs.limit(0), 3).count() == 0


def test_toxicity_separates_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs.where(held_out), toxicity.fit(docs, labels.where(~held_out))).join(labels, "doc_id")
    hit, missed, wrong = scored.agg(*[F.count_if(c) for c in (
        (F.col("toxic") == 1) & (F.col("score") >= 0.5), (F.col("toxic") == 1) & (F.col("score") < 0.5),
        (F.col("toxic") == 0) & (F.col("score") >= 0.5))]).first()
    assert hit / (hit + missed) >= 0.9 and hit / (hit + wrong) >= 0.9
