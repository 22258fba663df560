"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For each prefix of a word exactly one token can be the last token of its encoding. All tokens
that end at a position come from one automaton over the vocabulary; the right one is the one
that the last token of the remaining prefix can stand beside. Following these choices back
from the end gives the same ids as applying the merges one by one, in linear time.
"""

from __future__ import annotations

import json
import re
import struct

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowcast.llm.columns import with_results

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Splits text into words before encoding: contractions, letters, numbers, other signs, white space.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A single space before a visible character always starts a new word.
GAP = re.compile(f" (?=[^{SPACE}])")
WIDE_GAP = re.compile(f" [{SPACE}]| $")
CACHED_WORDS = 700_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Beside(dict):
    """Pairs of tokens seen so far (the left one in the upper 32 bits), and whether they can stand side by side."""

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, pair: int) -> bool:
        if len(self) > 4 * CACHED_WORDS:
            self.clear()
        self[pair] = answer = self.coder.can_stand_beside(pair >> 32, pair & 0xFFFFFFFF)
        return answer


class Pieces(dict):
    """Packed ids of stretches of text that follow a single space."""

    def __init__(self, coder: BytePairCoder):
        super().__init__()
        self.coder = coder

    def __missing__(self, piece: str) -> bytes:
        packed = self.coder.encode_piece(" " + piece)
        if len(piece) < 50:
            self[piece] = packed
        return packed


class BytePairCoder:
    """Encoder and decoder for a byte-level vocabulary in the ``tokenizers`` JSON format."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split_special = re.compile("|".join(f"({re.escape(t)})" for t in sorted(self.special, key=len, reverse=True)) or "(?!)")
        self.text_of = {i: t.encode() for t, i in self.special.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for r, m in enumerate(merges):
            left, right = m.split(" ") if isinstance(m, str) else m
            pair = vocab[left], vocab[right]
            self.rank[pair] = r
            self.parts.setdefault(vocab[left + right], (r, *pair))
        self.found = ahocorasick.Automaton()
        for token, i in vocab.items():
            if token not in self.special:
                raw = bytes(letters[c] for c in token)
                self.text_of[i] = raw
                if len(raw) == 1 or i in self.parts:
                    self.found.add_word(raw.decode("latin-1"), (i, len(raw)))
        self.found.make_automaton()
        self.beside = Beside(self)
        self.known_words: dict[str, bytes] = {}
        self.pieces = Pieces(self)

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one edge of ``token`` while it is built, each with the rank of the merge that ends it."""
        steps, ends = [], float("inf")
        while True:
            steps.append((token, ends))
            if token not in self.parts:
                return steps[::-1]
            ends, token = self.parts[token][0], self.parts[token][side]

    def can_stand_beside(self, left: int, right: int) -> bool:
        """Whether no merge joins the two tokens across their border while both are built."""
        a, b, i, j = self.edge(left, 2), self.edge(right, 1), 0, 0
        while i < len(a) and j < len(b):
            (x, x_ends), (y, y_ends) = a[i], b[j]
            merge = self.rank.get((x, y))
            if merge is not None and merge < x_ends and merge <= y_ends:
                return False
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1
        return True

    def encode_word(self, word: str) -> bytes:
        """Packed ids of one word: the last token of every prefix, then back from the end."""
        raw = word.encode().decode("latin-1")
        known, beside = self.known_words.get(raw), self.beside
        if known is not None:
            return known
        last, sizes = [-1] * (len(raw) + 1), [0] * (len(raw) + 1)
        for end, (token, size) in self.found.iter(raw):
            end += 1
            if not sizes[end]:
                before = last[end - size]
                if end == size or before >= 0 and beside[before << 32 | token]:
                    last[end], sizes[end] = token, size
        ids, at = [], len(raw)
        while at:
            ids.append(last[at])
            at -= sizes[at]
        packed = struct.pack(f"<{len(ids)}I", *reversed(ids))
        if len(self.known_words) > CACHED_WORDS:
            self.known_words.clear()
        if len(raw) < 50:
            self.known_words[raw] = packed
        return packed

    def encode_piece(self, piece: str) -> bytes:
        if piece[1:].isalpha() and piece[0] == " ":
            return self.encode_word(piece)
        return b"".join(map(self.encode_word, WORDS.findall(piece)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(t in text for t in self.special):
            return b"".join(struct.pack("<I", self.special[part]) if part in self.special else self.encode_plain(part)
                            for part in self.split_special.split(text) if part)
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        first, *rest = GAP.split(text) if WIDE_GAP.search(text) else text.split(" ")
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        return b"".join([self.encode_piece(first), *map(self.pieces.__getitem__, rest)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.text_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder_for(definition: str) -> BytePairCoder:
    """One coder per vocabulary and Python process, as its tables and known words serve all tasks."""
    if definition not in _coders:
        _coders.clear()
        _coders[definition] = BytePairCoder(definition)
    return _coders[definition]


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed little-endian 32-bit), ``n_tokens`` and ``decoded`` of every whole text.

    ``tokenizer_json`` is the path of the vocabulary file, read once on the driver and sent to the
    tasks. A null or empty text has no tokens and decodes to an empty text. Repeated rows are
    encoded alike, other columns stay.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        coder = coder_for(definition.value)

        def run(texts):
            rows = []
            for t in texts:
                ids = coder.encode(t or "")
                rows.append({"ids": ids, "n_tokens": len(ids) // 4, "decoded": coder.decode(ids)})
            return rows
        return run

    return with_results(docs, [F.col(text)], "ids binary, n_tokens bigint, decoded string", make)
