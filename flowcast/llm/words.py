"""Words and stable 64-bit hashes of texts, shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash

#: Maps A-Z to lower case and all other ASCII signs but digits and letters to a space.
LETTERS_AND_DIGITS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
CACHED_WORDS = 100_000


def plain_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters, as UTF-8."""
    return (text or "").encode().translate(LETTERS_AND_DIGITS).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Runs between ASCII white space with A-Z in lower case, as UTF-8."""
    return (text or "").encode().lower().split()


class WordHashes(dict):
    """64-bit hashes of words, the same in every process; keeps the words it has seen."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words in order; a shorter text is one run as a whole."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    total = hashes[: len(hashes) - size + 1].copy()
    for k in range(1, size):
        total = mix(total) + hashes[k : len(hashes) - size + 1 + k]
    return mix(total)
