"""Pack documents' tokens into fixed-length training sequences with almost no padding.

Documents are tokenised, closed with a separator id and cut into pieces of at
most one sequence.  Pieces are dealt to Spark partitions at random and packed
in groups of :data:`GROUP` pieces: first-fit decreasing over a tournament tree
of the sequences' free room.  What the last sequences of a group hold then fills
the gaps that first-fit left in the others, and the one sequence that remains
part-full is cut at powers of two, the lengths that need no padding.

A group never holds more than :data:`GROUP` pieces of one sequence each, so
memory does not depend on the number or length of documents.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.llm.bpe import byte_letters
from flowsift.llm.text_arrays import portions

CAPACITY = 2048
GROUP = 4096
SEPARATOR = 1
# Words kept by each Python worker: about 80 MB, of which an executor holds one for each core.
_CACHED_WORDS = 300_000
# Letters below this one are single characters in either case.
_LATIN_END = "\u0130"
_SIGNS = string.punctuation
# Bytes of text that are encoded at once.
_PORTION = 8 << 20

_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space, one word at a time.

    Such a tokenizer never joins text across white space, so a text's ids are those
    of its words in a row.  Words are numbered once; :attr:`ids` holds the ids of all of
    them, word ``i`` from ``starts[i]`` on.

    The tokenizer drops case and splits letters from signs.  So a plain Latin word needs
    no second look after the same one in other case, and ASCII signs behind it are a token run of
    their own.  Such words skip the tokenizer's text rules, which would leave them as they
    are, and go straight to its merges, spelled in the vocabulary's letters for bytes.
    """

    def __init__(self, definition: bytes, separator: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = {b: c for c, b in byte_letters().items()}
        self.spelling = {i: "".join(letters[b] for b in chr(i).encode()) for i in range(ord(_LATIN_END))}
        self.separator = separator
        self.forget()

    def forget(self) -> None:
        """Start with the separator as the only word, number 0."""
        self.ids, self.starts = array("I", [self.separator]), array("q", [0, 1])
        self.known: dict[str, int] = {}

    def _add(self, word: str, ids: Iterable[int]) -> int:
        number = self.known[word] = len(self.starts) - 1
        self.ids.extend(ids)
        self.starts.append(len(self.ids))
        return number

    def _number(self, word: str) -> int:
        """The number of a word, encoded when it is new."""
        stem = word.rstrip(_SIGNS)
        if not stem.isalpha() or max(stem) >= _LATIN_END:
            return self._add(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        plain = stem.lower()
        number = self.known.get(plain)
        if number is None:
            number = self._add(plain, [t.id for t in self.tokenizer.model.tokenize(plain.translate(self.spelling))])
        if len(stem) == len(word):
            return number
        signs = word[len(stem):]
        end = self.known.get(signs)
        if end is None:
            end = self._add(signs, self.tokenizer.encode(signs, add_special_tokens=False).ids)
        return self._add(word, self._ids_of(number) + self._ids_of(end))

    def _ids_of(self, number: int) -> array:
        return self.ids[self.starts[number] : self.starts[number + 1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by the separator, and where each text begins (and the last ends)."""
        if len(self.known) > _CACHED_WORDS:
            self.forget()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = self.known
        numbers = np.array([n if (n := known.get(w)) is not None else self._number(w) for w in words.dictionary.to_pylist()], np.int64)
        ends = np.cumsum(split.value_lengths().to_numpy())
        word = np.insert(numbers[words.indices.to_numpy()], ends, 0)  # the separator is word 0
        starts, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32)
        sizes = starts[word + 1] - starts[word]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        found = ids[np.repeat(starts[word] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        del starts, ids  # an array cannot grow while a view of it exists
        return found, bounds[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]


_encoders: dict[tuple[int, int], WordEncoder] = {}


def _encoder(definition: bytes, separator: int) -> WordEncoder:
    """The worker's encoder; later tasks in the same Python process find its words again."""
    key = hash(definition), separator
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition, separator)
    return _encoders[key]


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """One row per piece: at most ``capacity`` consecutive ids of one document, its separator included.

    A null or empty text gives one piece that holds the separator alone.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition, separator)
        for part in portions(batches, "text", _PORTION):
            ids, bounds = encoder.encode(part.column("text"))
            total = np.diff(bounds)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            start = capacity * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            length = np.minimum(capacity, total[row] - start)
            offsets = 4 * np.concatenate([[0], np.cumsum(length)])
            held = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4", copy=False))])
            yield pa.record_batch([part.column("doc_id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(total[row]), held.cast(pa.binary())],
                                  names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, _PIECES)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items of each bin: every item, largest first, goes to the first bin with room for it.

    A tournament tree keeps the largest free room below each node, so the first
    fitting bin is found in logarithmic time.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins: list[list[int]] = []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        at = node - leaves
        if at == len(bins):
            bins.append([])
        bins[at].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_group(sizes: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of (item, start, length); all are full but some of power-of-two length."""
    bins = [[(i, 0, int(sizes[i])) for i in items] for items in first_fit_decreasing(sizes, capacity)]
    bins.sort(key=lambda b: -sum(n for _, _, n in b))
    used = [sum(n for _, _, n in b) for b in bins]
    to, giver = 0, len(bins) - 1
    while to < giver:
        gap = capacity - used[to]
        if not gap:
            to += 1
            continue
        item, start, n = bins[giver].pop()
        if n > gap:
            bins[giver].append((item, start + gap, n - gap))
            n = gap
        bins[to].append((item, start, n))
        used[to] += n
        used[giver] -= n
        giver -= not used[giver]
    full, rest = [b for b, n in zip(bins[:giver + 1], used) if n == capacity], [b for b, n in zip(bins[:giver + 1], used) if 0 < n < capacity]
    for pieces in rest:
        left = sum(n for _, _, n in pieces)
        while left:
            length = room = 1 << (left.bit_length() - 1)
            part = []
            while room:
                item, start, n = pieces.pop()
                if n > room:
                    pieces.append((item, start + room, n - room))
                    n = room
                part.append((item, start, n))
                room -= n
            full.append(part)
            left -= length
    return full


def _packed_rows(pieces: pa.Table, capacity: int, first_id: int) -> tuple[pa.RecordBatch, int]:
    doc, start, total, ids = (pieces.column(c).to_pylist() for c in ("doc_id", "start", "doc_tokens", "ids"))
    rows = []
    sequences = pack_group(pieces.column("length").to_numpy(), capacity)
    for number, parts in enumerate(sequences, first_id):
        offset = 0
        for item, at, n in parts:
            rows.append((doc[item], start[item] + at, n, total[item], number, offset, ids[item][4 * at : 4 * (at + n)]))
            offset += n
    columns = [pa.array(c, pa.binary() if k == 6 else pa.int64()) for k, c in enumerate(zip(*rows))]
    return pa.record_batch(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]), first_id + len(sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Place every token piece in a sequence; columns as in :data:`PACKED`.

    ``offset`` is the piece's place in its sequence, gapless from 0.  A sequence
    holds ``capacity`` tokens or a power of two.  Rows are spread by a hash of
    document and position and ordered by it, so a task that runs again packs alike.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []
        n = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, group - n)
                batch = batch.slice(part.num_rows)
                held.append(part)
                n += part.num_rows
                if n == group:
                    out, number = _packed_rows(pa.Table.from_batches(held), capacity, number)
                    yield out
                    held, n = [], 0
        if n:
            yield _packed_rows(pa.Table.from_batches(held), capacity, number)[0]

    dealt = pieces.withColumn("_at", F.xxhash64("doc_id", "start", "ids"))
    return dealt.repartition("_at").sortWithinPartitions("_at", "doc_id", "start").drop("_at").mapInArrow(place, PACKED)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """Tokenise and pack all ``documents`` (doc_id, text); other columns are ignored.

    Null ids and repeated rows are packed like any other row; an empty table gives no rows.
    """
    return pack(token_pieces(documents, tokenizer_file, capacity, separator), capacity)
