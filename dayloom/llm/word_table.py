"""Token ids of many texts at once, with each distinct word encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from dayloom.llm.hashing import mix

SLOTS = 1 << 21
MOST_WORDS = 1 << 20
SHORT = 16
"""Parts up to this many bytes are found by their bytes, held as two numbers; longer ones by a dictionary."""

MOST_LONG_BYTES = 1 << 25

_MARK, _LETTER = np.zeros(256, bool), np.zeros(256, bool)
_MARK[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def ragged(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start[i] .. start[i] + sizes[i] - 1`` for every i, one after the other."""
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class WordTable:
    """A cache from words to token ids for tokenizers that never join a space to what precedes it.

    Texts are cut before every space that follows a visible character.  ``learn`` encodes a
    list of such parts and returns all their ids and where each part's ids end.  Parts are
    found again by all of their bytes; memory stays bounded, as the table starts anew when full.
    With ``lead``, each text is taken to begin with one more space.  With ``marks``, texts are
    also cut between a letter and a punctuation mark, unless one of ``whole`` occurs.
    """

    def __init__(
        self,
        learn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        lead: bool = False,
        marks: bool = False,
        whole: tuple[bytes, ...] = (),
    ):
        self.learn, self.lead, self.marks, self.whole = learn, lead, marks, whole
        self._clear()

    def _clear(self) -> None:
        self.keys, self.sizes, self.places = np.zeros((2, SLOTS), np.uint64), np.zeros(SLOTS, np.int8), np.full(SLOTS, -1, np.int32)
        self.long: dict[bytes, int] = {}
        self.long_bytes = 0
        self.ids, self.ends, self.words = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64), 0

    def _store(self, ids: np.ndarray, ends: np.ndarray) -> int:
        first, used = self.words, int(self.ends[self.words])
        while used + len(ids) > len(self.ids):
            self.ids = np.append(self.ids, np.zeros_like(self.ids))
        while first + len(ends) + 1 > len(self.ends):
            self.ends = np.append(self.ends, np.zeros_like(self.ends))
        self.ids[used : used + len(ids)] = ids
        self.ends[first + 1 : first + len(ends) + 1] = used + ends
        self.words += len(ends)
        return first

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        joined = b" ".join([b"", *texts])
        data = np.frombuffer(joined, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        end = np.cumsum(sizes + 1)
        begin = end - sizes - (1 if self.lead else 0)
        filled = sizes > 0

        marks = self.marks and not any(w in joined for w in self.whole)
        start, stop = _parts(data, begin[filled], end[filled], end - sizes - 1, marks)
        places = self._places(joined, start, stop)
        counts = self.ends[places + 1] - self.ends[places]
        ids = self.ids[ragged(self.ends[places], counts)]
        total = np.concatenate(([0], np.cumsum(counts)))
        return ids, total[np.searchsorted(start, end)] - total[np.searchsorted(start, begin)]

    def _places(self, joined: bytes, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        if self.words > MOST_WORDS or self.long_bytes > MOST_LONG_BYTES:
            self._clear()
        size = stop - start
        low, high = _numbers(joined, start, size)
        slot = (mix(low ^ mix(high + size.astype(np.uint64))) & np.uint64(SLOTS - 1)).astype(np.int64)
        same = (self.keys[0, slot] == low) & (self.keys[1, slot] == high) & (self.sizes[slot] == size)
        places = np.where(same, self.places[slot], -1).astype(np.int64)

        new: dict[bytes, int] = {}
        rows, wanted = np.flatnonzero(places < 0), []
        for row, a, b in zip(rows.tolist(), start[rows].tolist(), stop[rows].tolist()):
            part = joined[a:b]
            known = self.long.get(part, -1) if b - a > SHORT else -1
            wanted.append(-1 - new.setdefault(part, len(new)) if known < 0 else known)
        if new:
            base = self._store(*self.learn(list(new)))
            for part, at in new.items():
                if len(part) > SHORT:
                    self.long[part] = base + at
                    self.long_bytes += len(part)
        if wanted:
            found = np.array(wanted)
            places[rows] = np.where(found < 0, base - 1 - found, found) if new else found
            short = rows[size[rows] <= SHORT]
            self.keys[0, slot[short]], self.keys[1, slot[short]] = low[short], high[short]
            self.sizes[slot[short]], self.places[slot[short]] = size[short], places[short]
        return places


def _numbers(joined: bytes, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first 8 bytes of each part as a number, and the next 8; bytes beyond the part are 0."""
    padded = joined + bytes(SHORT)
    numbers = np.ndarray(len(joined) + 8, np.dtype("<u8"), padded, strides=(1,))
    first, second = np.minimum(size, 8), np.clip(size - 8, 0, 8)
    # A shift by 64 bits is undefined, so whole numbers are shifted twice.
    shift = ((8 - np.stack((first, second))) * 4).astype(np.uint64)
    low, high = numbers[np.stack((start, np.minimum(start + 8, len(joined))))] << shift << shift
    return low, high


def _parts(data: np.ndarray, begin: np.ndarray, end: np.ndarray, gaps: np.ndarray, marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where parts start and stop.  ``gaps``: the spaces put between texts.

    After a character of three bytes no cut is made if its first byte is one that some
    white space begins with; nor after the two-byte white spaces.
    """
    cut = np.zeros(len(data) + 1, bool)
    at = np.flatnonzero(data == 32)
    before, second, third = data[at - 1], data[at - 2], data[at - 3]
    odd = (third >= 0xE1) & (third <= 0xE3) | (second == 0xC2)
    cut[at] = (before > 32) & (before != 127) & ~((before >= 128) & odd)
    if marks:
        at = np.flatnonzero(_MARK[data[1:]] & (_LETTER[data[:-1]] | (data[:-1] >= 128))) + 1
        before, second = data[at - 1], data[at - 2]
        cut[at] = (before < 128) | (second == 0xC3) & (before != 0x97) & (before != 0xB7)
    cut[gaps] = False
    cut[begin] = True
    start = np.flatnonzero(cut)
    stop = np.append(start[1:], len(data))[: len(start)]
    last = np.searchsorted(start, end) - 1
    stop[last] = end
    return start, stop
