"""Vectorised 64-bit hashing of the words of a text."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words whose hashes one worker remembers before it starts afresh.
REMEMBERED_WORDS = 150_000


class WordHashes(dict):
    """64-bit hashes of the words of lower-cased text; each distinct word is hashed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


HASHES = WordHashes()


def split_words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct hashes, sorted, of ``size`` consecutive words; a shorter text is one shingle, none without words."""
    words = HASHES.of(split_words(text))
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    runs = words[:n]
    for k in range(1, min(size, len(words))):
        runs = mix(runs) + words[k:k + n]
    return np.unique(mix(runs))
