"""Resampling, packing and spelling groups on small made-up rows, compared with plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from martlake.llm import packing, spelling, target_sampling

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def rows_with_odd_ones(spark, texts):
    """The texts with ids, a null id, a repeated row and an extra column that clashes with a result."""
    rows = [(i, t, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id here", "mine"), rows[-1]], "doc_id long, text string, length string")


def test_ranks_follow_score_and_id(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(-5000, 5000) * 10**9, rng.randrange(-40, 40)) for _ in range(3000)] + [(None, 3), (7, 3), (7, 3)]
    ranked = target_sampling.with_rank(spark.createDataFrame(rows, "doc_id long, score long")).collect()
    ranked.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
    assert [(r.doc_id, r.score) for r in ranked] == sorted(rows, key=lambda r: (-r[1], r[0] is not None, r[0] or 0))


@pytest.mark.parametrize("rows", [[], [(4, 2)], [(4, 2), (4, 2)]])
def test_ranks_of_few_rows(spark, rows):
    ranked = target_sampling.with_rank(spark.createDataFrame(rows, "doc_id long, score long"))
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, len(rows) + 1))


def test_weights_are_mean_gains_of_the_words(spark):
    texts = [None, "", "Alpha beta, alpha!", "Élan 42 élan", "beta " * 30, "gamma delta " * 20]
    docs, target = rows_with_odd_ones(spark, texts), spark.createDataFrame([("alpha gamma gamma",), (None,)], "text string")

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return [zlib.crc32(re.sub("[A-Z]", lambda m: m[0].lower(), w).encode()) % 50 for w in words]

    found = [buckets(r.text) for r in docs.collect()]
    source, aim = Counter(b for f in found for b in f), Counter(buckets("alpha gamma gamma"))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (sum(source.values()) + 50) / ((source[b] + 1) * (3 + 50)))) for b in range(50)]
    expected = Counter((len(f), sum(gain[b] for b in f) // len(f) if f else 0) for f in found)
    drawn = target_sampling.resample(docs, target, percent=50, buckets=50).collect()
    assert Counter((r.n_features, r.weight) for r in drawn) == expected
    assert [r["rank"] for r in drawn if r["rank"]] == [1]  # half of the three documents with 20 words or more
    assert target_sampling.resample(docs.limit(0), target).count() == 0


def test_drawn_documents_resemble_the_target(spark):
    # Made up: half of the documents use the words of the target.
    rng = random.Random(2)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.randrange(50)}" for _ in range(40)) for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    target = spark.createDataFrame([(" ".join(f"a{i}" for i in range(50)),)] * 20, "text string")
    drawn = [r.doc_id for r in target_sampling.resample(docs, target).where("rank IS NOT NULL").collect()]
    assert len(drawn) == 200 and sum(i % 2 == 0 for i in drawn) > 150


def lay_out(plan, capacity):
    """The pieces in each sequence, as the plan places them."""
    sequences = defaultdict(list)
    for length, first, number, copies, offset in plan:
        for at in range(first, first + number):
            sequences[at] += [(offset + i * length, length) for i in range(copies)]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return sequences


@pytest.mark.parametrize("seed", range(40))
def test_packing_holds_every_piece_in_few_sequences(seed):
    rng = random.Random(seed)
    counts = Counter(min(100, int(rng.paretovariate(0.5 + seed % 4 / 2) * 3)) for _ in range(rng.randrange(1, 400)))
    sequences = lay_out(packing.plan_sequences(counts, 100), 100)
    assert Counter(length for pieces in sequences.values() for _, length in pieces) == counts
    total = sum(length * n for length, n in counts.items())
    large = sum(n for length, n in counts.items() if length > 50)
    assert len(sequences) <= 11 / 9 * max(-(-total // 100), large) + 1


def test_packed_pieces_are_the_ids_of_the_tokenizer(spark):
    texts = [None, "", "One small text.\nAnd\tanother  line", "Été İstanbul ΟΔΟΣ <|endoftext|>x", "long words " * 90, "x" * 300]
    docs = rows_with_odd_ones(spark, texts)
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), Counter()
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 64)):
            part = b"".join(i.to_bytes(4, "little") for i in ids[start:start + 64])
            expected[row.doc_id, piece, start, len(part) // 4, zlib.crc32(part)] += 1
    got = packing.pack(docs, TOKENIZER, capacity=64).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        assert [o for o, _ in sorted(pieces)] == [sum(n for _, n in sorted(pieces)[:i]) for i in range(len(pieces))]
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [spelling.BLOCK, 60])
def test_near_words_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng, words = random.Random(4), Counter({"abcdefg" * 60: 3, "abcdefg" * 60 + "a": 40})
    for _ in range(150):
        word = "".join(rng.choice("abcéßÀ") for _ in range(rng.randrange(7, 10)))
        words[word] += rng.choice([2, 30, 500])
        for _ in range(3):
            at = rng.randrange(len(word))
            words[word[:at] + rng.choice(["", "b", "ÿz"]) + word[at + rng.randrange(2):]] += rng.randrange(1, 4)
    uses = spark.createDataFrame([(w,) for w, n in words.items() for _ in range(n)] + [(None,), ("",)], "word string")
    counts = {w: n for w, n in words.items() if n > 1 and len(w) > 6}
    expected = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_edit(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 10 * n else None
        expected[word] = (form, n, len(near), counts.get(form))
    got = {r.word: r for r in spelling.spelling_forms(uses).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected
    for word, row in got.items():
        while got[word].form:
            word = got[word].form
        assert row.root == word
    assert spelling.spelling_forms(uses.limit(0)).count() == 0
