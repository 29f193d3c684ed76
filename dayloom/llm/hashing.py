"""Vectorised word splitting and rolling hashes over many texts at once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@dataclass
class Flat:
    """Texts laid end to end with one space after each.

    ``begin`` and ``end`` are the byte range of each text in ``data``.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray


@dataclass
class Words:
    """Words of all texts in order: byte range, and for each text its range of words."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first)), self.last - self.first)


def flatten(texts: list[bytes]) -> Flat:
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    end = np.cumsum(sizes + 1) - 1
    return Flat(data, end - sizes, end)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def words(flat: Flat, is_word: np.ndarray | None = None) -> Words:
    """Maximal runs of word bytes; by default all but ASCII white space (9 to 13 and 32)."""
    if is_word is None:
        is_word = (flat.data != 32) & ((flat.data < 9) | (flat.data > 13))
    edge = np.diff(is_word.astype(np.int8), prepend=0, append=0)
    start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return Words(start, stop, np.searchsorted(start, flat.begin), np.searchsorted(start, flat.end))


_tables = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the tables grow with the longest input so far."""
    global _tables
    if len(_tables[0]) < size:
        up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _tables = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _tables


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Rolling:
    """Hashes of any span of a sequence of 64-bit values (or bytes), each in constant time.

    A ``second`` hash of the same bytes is independent of the first; the two together have 128 bits.
    """

    def __init__(self, values: np.ndarray, second: bool = False):
        if values.dtype == np.uint8:
            values = (mix(_byte_values() + np.uint64(1)) if second else _byte_values())[values]
        up, self.down = _powers(max(1 << 16, len(values) + 1))
        self.total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self.total[1:])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length`` values, by start."""
        count = len(self.total) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.total[length:] - self.total[:count]) * self.down[:count])


def grams(found: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and first word of every run of ``n`` words inside one text."""
    rolled = Rolling(hashes).windows(n)
    owner = found.owner()
    first = np.flatnonzero(owner[: len(rolled)] == owner[n - 1 :]) if len(rolled) else np.zeros(0, np.int64)
    return rolled[first], owner[first], first
