"""Turn conversations into token sequences with a loss mask.

Each turn becomes ``<turn>role</role>text</turn>``.  The three markers are reserved
token ids behind the tokenizer's own vocabulary.  Role and text are encoded separately
and spliced between them, so no text can produce a marker id.  In the readable form,
markers that occur inside a role or text carry a backslash, as does a backslash itself.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

MARKERS = ("<turn>", "</role>", "</turn>")
CONTROL = re.compile("|".join(re.escape(m) for m in (*MARKERS, "\\")))
ESCAPED = re.compile(r"\\(" + CONTROL.pattern + ")")


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1], text)


_loaded: dict[str, Tokenizer] = {}


def _tokenizer(file_text: str) -> Tokenizer:
    key = hashlib.sha1(file_text.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Tokenizer.from_str(file_text)
        _loaded[key].encode_special_tokens = True  # reserved strings in a text are ordinary text
    return _loaded[key]


def _shared_file(df: DataFrame, path: str):
    """The tokenizer file (a few megabytes), read here and sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def assemble(segments: list[list[int]], first_marker: int, trained: np.ndarray):
    """Splice markers between role and text ids; return ids, loss mask and turn offsets.

    ``segments`` alternates role and text ids, ``trained`` says which turns count for the
    loss.  All positions come from prefix sums of the segment lengths, and the mask is the
    running sum of +1 where a trained text starts and -1 where it ends.
    """
    lengths = np.fromiter(map(len, segments), np.int64, len(segments)).reshape(-1, 2)
    turn_ends = np.cumsum(lengths.sum(axis=1) + len(MARKERS))
    turn_starts = turn_ends - lengths.sum(axis=1) - len(MARKERS)
    text_starts = turn_starts + lengths[:, 0] + 2
    size = int(turn_ends[-1]) if len(turn_ends) else 0
    ids, marked = np.empty(size, np.int32), np.zeros(size, bool)
    for k, places in enumerate((turn_starts, text_starts - 1, turn_ends - 1)):
        ids[places], marked[places] = first_marker + k, True
    ids[~marked] = np.fromiter((i for s in segments for i in s), np.int32, size - int(marked.sum()))
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, text_starts[trained], 1)
    np.add.at(steps, (turn_ends - 1)[trained], -1)
    return ids, np.cumsum(steps[:-1]) > 0, np.concatenate([[0], turn_ends])


def format_turns(turns: DataFrame, tokenizer_file: str, trained_role: str = "assistant") -> DataFrame:
    """One row per turn, in order within its conversation: conv_id, formatted, ids, loss_mask.

    Rows are ordered by turn, then role and text, NULLs first, so repeated turns have a
    defined order.  A NULL role or text is empty.  Turns stream through their task one
    batch at a time, so a very long conversation needs no more memory than a short one.
    """
    shared = _shared_file(turns, tokenizer_file)
    rows = (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))

    def run(batches):
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            roles = [r or "" for r in batch.column(1).to_pylist()]
            pieces = [escape(x) for pair in zip(roles, batch.column(2).to_pylist()) for x in (pair[0], pair[1] or "")]
            encoded = [e.ids for e in tokenizer.encode_batch(pieces, add_special_tokens=False)]
            ids, mask, offsets = assemble(encoded, tokenizer.get_vocab_size(), np.array([r == trained_role for r in roles], bool))
            texts = ["".join((MARKERS[0], role, MARKERS[1], text, MARKERS[2]))
                     for role, text in zip(pieces[::2], pieces[1::2])]
            offsets = pa.array(offsets, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                 pa.ListArray.from_arrays(offsets, pa.array(mask))], ["conv_id", "formatted", "ids", "loss_mask"])

    return rows.mapInArrow(run, "conv_id bigint, formatted string, ids array<int>, loss_mask array<boolean>")


def summarize(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read formatted turns back from their ids; one row of counts and digests per conversation.

    Expects the rows as ``format_turns`` returns them: a conversation's turns together and
    in order.  Digests are updated turn by turn.
    """
    shared = _shared_file(formatted, tokenizer_file)
    schema = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint")

    def run(batches):
        tokenizer = _tokenizer(shared.value)
        first = tokenizer.get_vocab_size()
        current, state = None, None

        def closed():
            n, turns, chars, loss, length = state
            return {"conv_id": current[0], "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": length}

        for batch in batches:
            done, segments = [], []
            for ids, mask in zip(batch.column(2), batch.column(3)):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                middle = int(np.flatnonzero(ids == first + 1)[0])
                segments += [ids[1:middle].tolist(), ids[middle + 1:-1].tolist(), ids[mask].tolist()]
            texts = [unescape(t) for t in tokenizer.decode_batch(segments, skip_special_tokens=False)]
            for k, (conv, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if current != (conv,):
                    if current:
                        done.append(closed())
                    current, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said, trained = texts[3 * k:3 * k + 3]
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            yield pa.RecordBatch.from_pylist(done, arrow_schema)
        if current:
            yield pa.RecordBatch.from_pylist([closed()], arrow_schema)

    arrow_schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                              ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "formatted", "ids", "loss_mask").mapInArrow(run, schema)
