"""Words and word shingles as 64-bit hashes, vectorised per text.

A word is a run of characters other than space and the five ASCII control blanks
(``\\t \\n \\v \\f \\r``); A-Z are lower-cased and all other characters stay as they are.
``bytes.lower`` and ``bytes.split`` follow exactly these rules on UTF-8 text.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

CACHE_WORDS = 500_000
_U = np.uint64
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for null or blank text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordHasher(dict):
    """Maps words to 64-bit hashes and remembers up to ``CACHE_WORDS`` of them."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        if len(self) < CACHE_WORDS:
            self[word] = value
        return value

    def hashes(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.__getitem__, words), _U, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order; a shorter non-empty text gives one
    shingle, its whole word sequence."""
    n = len(word_hashes)
    if n == 0:
        return word_hashes
    take = min(width, n)
    out = np.full(n - take + 1, take, _U)
    for i in range(take):
        out = mix(out + word_hashes[i:n - take + 1 + i] * _U(_MULTIPLIERS[i % 8]) + _U(i))
    return out


def shingle_set(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles in ascending order of their hash."""
    return np.unique(shingles(word_hashes, width))
