"""Byte-level BPE encoding and decoding of whole texts, from a tokenizer's published definition.

A text is split at the tokenizer's special strings, then by its word pattern,
and each word's bytes are merged by rank: a priority queue holds the possible
merges, the symbols form a doubly linked list, and queue entries whose symbols
have changed since are skipped.  Decoding concatenates the vocabulary's strings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

import numpy as np
import regex

# How byte-level vocabularies split text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CACHED_WORDS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes stand for
    themselves, the others for the characters from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for one tokenizer definition (the JSON of the ``tokenizers`` library)."""

    def __init__(self, definition: bytes):
        loaded = json.loads(definition)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = loaded["model"]["vocab"]
        self.strings: dict[int, bytes] = {i: spell(t) for t, i in vocabulary.items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.strings |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [vocabulary[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        # (left id, right id) -> (rank, id of the merged symbol)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(loaded["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.find_words = regex.compile(WORD_PATTERN).findall
        self.known: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the merge of lowest rank first, the leftmost among equals."""
        merges = self.merges
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(m[0], i, m[1], ids[i], ids[i + 1]) for i in range(n - 1) if (m := merges.get((ids[i], ids[i + 1])))]
        heapify(queue)
        while queue:
            _, at, merged, left, right = heappop(queue)
            then = after[at]
            if ids[at] != left or then >= n or ids[then] != right:
                continue  # a symbol of this pair has been merged since
            ids[at], ids[then] = merged, -1
            after[at] = then = after[then]
            if then < n:
                before[then] = at
                if m := merges.get((merged, ids[then])):
                    heappush(queue, (m[0], at, m[1], merged, ids[then]))
            if (prior := before[at]) >= 0 and (m := merges.get((ids[prior], merged))):
                heappush(queue, (m[0], prior, m[1], ids[prior], merged))
        return [i for i in ids if i >= 0]

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids; a null text has none."""
        known, out = self.known, []
        for k, part in enumerate(self.split_special.split(text or "") if self.split_special else [text or ""]):
            if k % 2:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            words = self.find_words(part)
            if len(known) > _CACHED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                known[word] = np.array(self.merge(word.encode()), "<u4").tobytes()
            out += map(known.__getitem__, words)
        return b"".join(out)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, special strings included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, ByteBpe] = {}


def codec(definition: bytes) -> ByteBpe:
    """The worker's codec for a definition; later tasks in the same Python process find its words again."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = ByteBpe(definition)
    return _codecs[key]
