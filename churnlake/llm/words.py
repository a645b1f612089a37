"""Words of a text as numpy arrays: where they stand in its UTF-8 bytes, and 64-bit hashes of words and word runs.

ASCII letters are lower-cased; every other character stays as it is. All
separators here are ASCII characters, so words can be told apart on bytes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

#: Words are runs of anything but white space.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Words are runs of digits, letters a to z and non-ASCII characters.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_UP = _powers(_BASE)
_DOWN = _powers(pow(_BASE, -1, 1 << 64))


@dataclass
class Words:
    """A text's lower-cased bytes, and for each word its first byte, the byte after it and its hash."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def text(self, first: int, count: int) -> str:
        """``count`` words from word ``first`` on, separated by single spaces."""
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes()
                         for i in range(first, first + count)).decode("utf-8", "replace")


def split_words(text: str | None, in_word: np.ndarray) -> Words:
    """The words of ``text``; ``in_word`` tells for each byte value whether words hold it. None has no words."""
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, _word_hashes(data, starts, ends))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes from running sums, in blocks of 64 KB so that a long text needs little memory."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        until = int(np.searchsorted(ends, first + _BLOCK, side="right"))
        if until == at:  # one word longer than a block
            word = data[first:ends[at]].tobytes()
            hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            at += 1
            continue
        block = data[first:ends[until - 1]]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _UP[:len(block)], out=sums[1:])
        low, high = starts[at:until] - first, ends[at:until] - first
        hashes[at:until] = mix((sums[high] - sums[low]) * _DOWN[low])
        at = until
    return hashes


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive word hashes; empty if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0 or length <= 0:
        return np.empty(0, dtype=np.uint64)
    hashes = np.full(count, length, dtype=np.uint64)
    for offset in range(length):
        hashes = hashes * np.uint64(_BASE) + words[offset:offset + count]
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes)
