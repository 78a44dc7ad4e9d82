"""Words and word shingles of whole texts as 64-bit hashes, in numpy.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r; upper-case A-Z
count as lower case. Every function takes UTF-8 bytes.
"""

from __future__ import annotations

import numpy as np
import xxhash

CACHED_WORDS = 400_000


class _WordHashes(dict):
    """Hash of each word seen, emptied when full: a lookup costs less than a hash."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def word_hashes(text: bytes | None) -> np.ndarray:
    """The text's words in order, as unsigned 64-bit hashes."""
    words = (text or b"").lower().split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble unsigned 64-bit values so that all bits depend on all bits."""
    x = values + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``words`` words.

    A shorter text is one shingle, its whole word sequence; a text without words has none.
    """
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mixed(total) + hashes[k:k + count]
    return np.unique(mixed(total))
