"""Pack tokenized documents into training sequences of a fixed length.

Only the lengths matter for packing, and there are no more different lengths than a
sequence has tokens.  So the packing is worked out on the number of pieces of each length
and then applied to the pieces, which are numbered by a distributed counting sort.

Pieces longer than a third of a sequence fit in at most twice: the longest is matched with
the longest other one that still fits.  Shorter pieces, longest first, then go where they
leave the smallest gap.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm.counting_sort import with_place
from martlake.llm.slices import slices_at_spaces
from martlake.session import checkpoint_dir

# Words whose ids are kept per worker process; the table is emptied when full.
REMEMBERED_WORDS = 1_000_000


class WordIds(dict):
    """The ids, as bytes, of texts without white space.

    The tokenizer must ignore case, drop spaces and never join what a space divides.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        text = text.replace("\n", " ")
        if text.isascii():
            text = text.lower()  # fewer different words; the tokenizer would do it anyway
        return b"".join([b"".join(map(self.__getitem__, part.split(" "))) for part in slices_at_spaces(text, " ")])


_loaded: dict[int, WordIds] = {}


def _word_ids(tokenizer_file: str) -> WordIds:
    """One table per worker process, kept between batches and tasks."""
    key = zlib.crc32(tokenizer_file.encode())
    if key not in _loaded:
        _loaded[key] = WordIds(tokenizer_file)
    return _loaded[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's ids, cut where a sequence would be full."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches):
        words = _word_ids(shared.value)
        for batch in batches:
            owner, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = words.encode(text.as_py() or "") + end
                for number, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    owner.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["id", "piece", "start", "length", "ids_crc32"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Bins:
    """Sequences being filled, held as runs of neighbours that are filled alike."""

    def __init__(self, capacity: int):
        self.capacity, self.count = capacity, 0
        self.gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, number of sequences), smallest gap first
        self.placed: list[tuple[int, int, int, int, int]] = []  # (length, first sequence, sequences, copies in each, offset)

    def open(self, number: int) -> tuple[int, int, int]:
        self.count += number
        return self.capacity, self.count - number, number

    def put(self, run: tuple[int, int, int], length: int, number: int) -> int:
        """Fill the sequences of a run with pieces of one length; return how many found room."""
        gap, first, sequences = run
        each = gap // length
        full = min(sequences, number // each)
        rest = number - full * each if full < sequences else 0
        partly = int(rest > 0)
        for start, some, copies in ((first, full, each), (first + full, partly, rest),
                                    (first + full + partly, sequences - full - partly, 0)):
            if some:
                if copies:
                    self.placed.append((length, start, some, copies, self.capacity - gap))
                if gap > copies * length:
                    insort(self.gaps, (gap - copies * length, start, some))
        return full * each + rest


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts`` pieces by length; rows (length, first sequence, sequences, copies in each, offset).

    Pieces that fit in exactly are placed so; the number of rows depends on the number of
    different lengths only.
    """
    left, bins = dict(counts), Bins(capacity)
    large = sorted(n for n in counts if 3 * n > capacity)
    while large:
        longest = large[-1]
        at = bisect_left(large, capacity - longest + 1) - 1
        partner = large[at] if at >= 0 else None
        if partner is None:
            run = bins.open(left[longest])
            bins.put(run, longest, left[longest])
            left[longest] = 0
        elif partner == longest:
            run = bins.open(-(-left[longest] // 2))
            bins.put(run, longest, left[longest])
            left[longest] = 0
        else:
            pairs = min(left[longest], left[partner])
            _, first, _ = bins.open(pairs)
            bins.placed += [(longest, first, pairs, 1, 0), (partner, first, pairs, 1, longest)]
            if capacity > longest + partner:
                insort(bins.gaps, (capacity - longest - partner, first, pairs))
            left[longest] -= pairs
            left[partner] -= pairs
        large = [n for n in large if left[n]]
    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        number = counts[length]
        while number:
            at = bisect_left(bins.gaps, (length,))
            run = bins.gaps.pop(at) if at < len(bins.gaps) else bins.open(-(-number // (capacity // length)))
            number -= bins.put(run, length, number)
    return bins.placed


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: id, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document's ids are followed by ``end_id``.  Documents longer than ``capacity`` are cut
    into full pieces and a rest; the others stay whole.  A NULL or empty text is the end id
    alone.  Rows that share an id are packed each for itself.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = (token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
              .withColumn("part", F.spark_partition_id()).checkpoint())
    # At most ``capacity`` rows.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    length, first, sequences, copies, offset = plan.T
    ends = np.cumsum(sequences * copies)

    def run(batches):
        for batch in batches:
            place = batch.column("place").to_numpy()
            row = np.searchsorted(ends, place, side="right")
            nth = place - (ends - sequences * copies)[row]
            columns = {c: batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")}
            columns["sequence_id"] = pa.array(first[row] + nth // copies[row])
            columns["offset"] = pa.array(offset[row] + nth % copies[row] * length[row])
            yield pa.RecordBatch.from_pydict(columns)

    placed = with_place(pieces, "length", "part", ["id", "piece", "start", "ids_crc32"]).drop("part")
    id_type = pieces.schema["id"].dataType.simpleString()
    return placed.mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                  "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)
