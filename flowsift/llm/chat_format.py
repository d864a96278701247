"""Format conversations as token sequences with a loss mask over the assistant's words.

A turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``.  Role and text are
encoded by themselves, and the three marks are ids after the vocabulary, put
between the segments: no text can produce them.  Control strings that occur
*inside* a role or text are escaped all the same (a backslash after their first
character), so that the decoded sequence can be read back without doubt.

Encoding runs on the rows as they lie.  Only then are the turns of a
conversation brought together in order; they are joined as a stream, so a
conversation of any length takes the memory of one batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.bpe import codec
from flowsift.llm.text_arrays import portions

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
# Control strings of common chat templates; they are escaped as well, for those who read the decoded text.
FOREIGN = ("<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
TRAINED_ROLE = "assistant"

_CONTROL = "|".join(f"(?<={re.escape(c[0])})(?={{}}{re.escape(c[1:])})" for c in MARKS + FOREIGN)
_ESCAPE = re.compile(_CONTROL.format(*[r"\\*"] * len(MARKS + FOREIGN)))
_UNESCAPE = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in MARKS + FOREIGN))

FORMATTED = "conv_id long, position long, offset long, ids binary, loss binary"


def escape(text: str) -> str:
    """No control string is left in the result; :func:`unescape` gives the text back."""
    return _ESCAPE.sub(lambda _: "\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub("", text)


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, text), columns as in :data:`FORMATTED`.

    ``ids`` are little-endian 32-bit ids, ``loss`` has a byte per id (1: trained
    on), ``offset`` is the turn's first place in its conversation.  Null roles and
    texts count as empty; turns without a number come first; turns of equal number
    are ordered by role and text, and repeated rows are kept.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition)
        for part in portions(batches, "text"):
            segment = lambda name: pa.array([bpe.encode(escape(x or "")) for x in part.column(name).to_pylist()], pa.binary())
            trained = pa.array([r == TRAINED_ROLE for r in part.column("role").to_pylist()])
            yield pa.record_batch([part.column("conv_id"), part.column("turn"), segment("role"), segment("text"), trained], names=["conv_id", "turn", "role", "text", "trained"])

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_mark = np.uint32(len(codec(definition).strings))
        last, position, offset = object(), 0, 0
        for part in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            conversations = part.column("conv_id").to_pylist()
            role, text = ([np.frombuffer(x, "<u4") for x in part.column(c).to_pylist()] for c in ("role", "text"))
            mark = [np.array([first_mark + k], "<u4") for k in range(3)]
            ids = np.concatenate([x for r, t in zip(role, text) for x in (mark[0], r, mark[1], t, mark[2])])
            lengths = np.array([len(r) + len(t) + 3 for r, t in zip(role, text)])
            ends = np.cumsum(lengths)
            # The mask is the running sum of +1 where trained text begins and -1 where it ends.
            steps, trained = np.zeros(len(ids) + 1, np.int8), part.column("trained").to_numpy(zero_copy_only=False)
            np.add.at(steps, (ends - 1 - np.array([len(t) for t in text]))[trained], 1)
            np.add.at(steps, (ends - 1)[trained], -1)
            loss = np.cumsum(steps[:-1], dtype=np.int8)
            rows = []
            for conv, end, n in zip(conversations, ends.tolist(), lengths.tolist()):
                if conv != last:
                    last, position, offset = conv, 0, 0
                rows.append((conv, position, offset, ids[end - n : end].tobytes(), loss[end - n : end].tobytes()))
                position, offset = position + 1, offset + n
            yield pa.record_batch([pa.array(c, pa.binary() if k > 2 else pa.int64()) for k, c in enumerate(zip(*rows))], names=["conv_id", "position", "offset", "ids", "loss"])

    chosen = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string"))
    encoded = chosen.mapInArrow(encode, "conv_id long, turn long, role binary, text binary, trained boolean")
    return encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(join, FORMATTED)


def conversation_digests(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read formatted turns back and sum up every conversation: turns, trained text and length.

    Takes the rows as :func:`format_conversations` returns them, in their order.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(definition)
        first_mark = len(bpe.strings)
        strings = bpe.strings | {first_mark + k: m.encode() for k, m in enumerate(MARKS)}
        decode = lambda ids: b"".join(map(strings.__getitem__, ids.tolist())).decode("utf-8", "replace")
        open_one: list = []

        def close() -> tuple:
            conv, n, turns, chars, trained, length = open_one
            return conv, n, turns.hexdigest(), chars, trained.hexdigest(), length

        for batch in batches:
            done = []
            for conv, position, ids, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "ids", "loss"))):
                if position == 0:
                    if open_one:
                        done.append(close())
                    open_one = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(ids, "<u4")
                whole = decode(ids)
                role, text = whole.removeprefix(MARKS[0]).removesuffix(MARKS[2]).split(MARKS[1])
                trained = unescape(decode(ids[np.frombuffer(loss, np.int8) > 0]))
                open_one[1] += 1
                open_one[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                open_one[3] += len(trained)
                open_one[4].update(trained.encode())
                open_one[5] += len(whole)
            if done:
                yield _table(done)
        if open_one:
            yield _table([close()])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, pa.string() if k in (2, 4) else pa.int64()) for k, c in enumerate(zip(*rows))], names=[c.split()[0] for c in schema.split(", ")])

    return formatted.mapInArrow(read, schema)
