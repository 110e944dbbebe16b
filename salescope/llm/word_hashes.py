"""Words as 64-bit hashes in numpy arrays, for operators that compare runs of words."""

from __future__ import annotations

import sys

import numpy as np
import xxhash

# Bytes that a task remembers of what it computed; then it starts anew.
REMEMBERED = 1 << 25
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Remembered(dict):
    """What ``compute`` gives for each text, computed when the text first occurs."""

    held = 0

    def compute(self, text: str | bytes) -> int | bytes:
        raise NotImplementedError

    def __missing__(self, text: str | bytes) -> int | bytes:
        if self.held >= REMEMBERED:
            self.clear()
            self.held = 0
        value = self[text] = self.compute(text)
        self.held += sys.getsizeof(text) + sys.getsizeof(value) + 100  # for its place in the dictionary
        return value


class WordHashes(Remembered):
    """The hash of each word."""

    def compute(self, word: str) -> int:
        return xxhash.xxh64_intdigest(word)

    def array(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, base, np.uint64))))


# A random number for each letter, and powers for most stretches of ``WORDS`` words.
LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
WORDS = 4096
POWERS, INVERSE = (_powers(base, 1 << 16) for base in (int(FACTOR), pow(int(FACTOR), -1, 1 << 64)))


def hash_words(data: bytes, last: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a text in UTF-8, A-Z as a-z, and that of its ``last`` bytes.

    A word's hash is the sum of its letters' numbers times powers by their places,
    and is taken from running sums, so that no word is handled for itself.
    """
    letters = np.frombuffer(data.lower(), np.uint8)
    edges = np.flatnonzero(np.diff(IS_SPACE[letters], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    out = np.empty((2, len(starts)), np.uint64)
    for at in range(0, len(starts), WORDS):
        first, end = starts[at : at + WORDS], ends[at : at + WORDS]
        size = end[-1] - first[0]
        powers, inverse = (POWERS, INVERSE) if size < len(POWERS) else (_powers(int(x[1]), size) for x in (POWERS, INVERSE))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(LETTERS[letters[first[0] : end[-1]]] * powers[:size], out=sums[1:])
        for row, begin in enumerate((first, np.maximum(first, end - last))):
            out[row, at : at + WORDS] = (sums[end - first[0]] - sums[begin - first[0]]) * inverse[begin - first[0]]
    return mixed(out[0]), mixed(out[1])


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with all bits spread over each number."""
    values = (values ^ (values >> np.uint64(31))) * FACTOR
    return values ^ (values >> np.uint64(29))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words; none if there are fewer words."""
    out = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for k in range(1, width):
        out = out * FACTOR + hashes[k : k + len(out)]
    return mixed(out)
