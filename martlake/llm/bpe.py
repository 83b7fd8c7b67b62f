"""Byte-pair encoding with word-end symbols, and its decoding.

The tokenizer file is the JSON form of the public ``tokenizers`` library: a
vocabulary, an ordered merge list, lower-casing and a split pattern.  Reserved
strings of the file found in a text become their reserved ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import sys
import unicodedata
from array import array
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Words whose ids are kept per worker process; the table is emptied when full.
REMEMBERED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge_symbols(symbols: list[str], ranks: dict[tuple[str, str], int]) -> list[str]:
    """Merge neighbouring symbols, always the pair of lowest rank, leftmost first.

    The symbols form a doubly linked list.  Candidate merges wait in a priority queue;
    an entry whose pair has changed since it was queued is skipped.
    """
    count = len(symbols)
    left, right = list(range(-1, count - 1)), [*range(1, count), -1]
    queue = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(queue)
    alive: list[str | None] = list(symbols)

    def offer(i: int) -> None:
        if i >= 0 and right[i] >= 0:
            pair = (alive[i], alive[right[i]])
            if pair in ranks:
                heapq.heappush(queue, (ranks[pair], i, pair))

    while queue:
        _, i, pair = heapq.heappop(queue)
        j = right[i]
        if alive[i] != pair[0] or j < 0 or alive[j] != pair[1]:
            continue
        alive[i], alive[j] = pair[0] + pair[1], None
        right[i] = right[j]
        if right[j] >= 0:
            left[right[j]] = i
        offer(left[i])
        offer(i)
    return [s for s in alive if s is not None]


class WordBpe:
    """Encoder and decoder built from the text of a tokenizer file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        model = spec["model"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.suffix = model["end_of_word_suffix"]
        self.reserved = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in (self.vocabulary | self.reserved).items()}
        splits = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}"))
        self.reserved_strings = regex.compile("(" + "|".join(map(regex.escape, self.reserved)) + ")")
        self.letters = byte_letters()
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.suffix
        ids = array("I", [self.vocabulary[s] for s in merge_symbols(symbols, self.ranks)]).tobytes()
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = ids
        return ids

    def _plain(self, text: str) -> Iterator[bytes]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, make = self.known.get, self._word
        for word in self.words.findall(text.lower()):
            yield known(word) or make(word)

    def encode(self, text: str) -> array:
        """The ids of a text, as an array of unsigned 32-bit integers."""
        out = array("I")
        if "<" in text and self.reserved_strings.search(text):
            for part in self.reserved_strings.split(text):
                out.frombytes(array("I", [self.reserved[part]]).tobytes() if part in self.reserved
                              else b"".join(self._plain(part)))
        else:
            out.frombytes(b"".join(self._plain(text)))
        return out

    def decode(self, ids) -> str:
        """The vocabulary strings of the ids, one space between them.

        The file names no decoder, so word ends stay visible as written in the vocabulary.
        """
        return " ".join(map(self.strings.__getitem__, ids))


_loaded: dict[str, WordBpe] = {}


def _tokenizer(file_text: str) -> WordBpe:
    """One tokenizer per worker process, kept between batches and tasks."""
    key = hashlib.sha1(file_text.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = WordBpe(file_text)
    return _loaded[key]


def _little_endian(ids: array) -> bytes:
    if sys.byteorder == "big":
        ids = array("I", ids)
        ids.byteswap()
    return ids.tobytes()


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = True, with_digests: bool = False) -> DataFrame:
    """Encode every text; one row per input row, with its id column and ``n_tokens``.

    ``with_ids`` adds the ids as an array; ``with_digests`` adds SHA-256 digests of the
    ids (little-endian unsigned 32-bit) and of the decoded text.  A NULL text is empty.
    The tokenizer file is read here and sent to the workers, a few megabytes at most.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"`{id_col}` {id_type}, n_tokens bigint" + ", ids array<bigint>" * with_ids
              + ", ids_sha256 string, decoded_sha256 string" * with_digests)

    def run(batches):
        bpe = _tokenizer(shared.value)
        for batch in batches:
            counts, all_ids, digests, decoded = [], [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                if with_ids:
                    all_ids.append(ids)
                if with_digests:
                    digests.append(hashlib.sha256(_little_endian(ids)).hexdigest())
                    decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            columns = [batch.column(0), pa.array(counts, pa.int64())]
            if with_ids:
                columns.append(pa.array(all_ids, pa.list_(pa.int64())))
            if with_digests:
                columns += [pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = [id_col, "n_tokens"] + ["ids"] * with_ids + ["ids_sha256", "decoded_sha256"] * with_digests
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, schema)
