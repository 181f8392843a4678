"""Word shingles as 64-bit hashes.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
text's shingles are its runs of five words; a shorter text is one shingle,
and a text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """One well-mixed hash for each run of `width` neighbours."""
    count = len(hashes) - width + 1
    total = hashes[:count].copy()
    for i in range(1, width):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[i : i + count]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    return total


def shingle_hashes(text: bytes) -> np.ndarray:
    """The hash of every shingle of a text, in order of place."""
    words = text.lower().split()
    return combine(word_hashes(words), min(SHINGLE_WORDS, len(words))) if words else np.empty(0, np.uint64)


def shingle_words(text: bytes, width: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """The distinct shingles of a text as tuples of words."""
    words = text.lower().split()
    width = min(width, len(words))
    return set(zip(*(words[i:] for i in range(width)), strict=False))


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted."""
    hashes = np.sort(shingle_hashes(text))
    return hashes[runs(hashes)]
