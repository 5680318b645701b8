"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column at once.

The hash of a word is a polynomial in its bytes, each replaced by a random 64-bit
value. Running sums over the column's bytes give the hash of any stretch as the
difference of two sums, so words, their beginnings and runs of words cost a few
array operations, not a loop.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C13)  # odd, and not 1 modulo 8, so that powers don't fall together soon
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spreads 64-bit values so that all their bits depend on all bits of the input."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a column of texts: ``first`` and ``last`` byte positions, and ``ends``, the words up to each text's end.

    A-Z count as a-z. NULL texts have no words.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.bytes = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts)
                      else np.zeros(0, np.uint8))
        self.bounds = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
        edge = np.ones(len(self.bytes) + 1, bool)
        inside = ~_SPACE[self.bytes]
        edge[1:-1] = ~inside[:-1]
        edge[self.bounds] = True
        self.first = np.flatnonzero(edge[:-1] & inside)
        edge[1:-1] = ~inside[1:]
        edge[self.bounds] = True
        self.last = np.flatnonzero(edge[1:] & inside) + 1
        self.ends = np.searchsorted(self.first, self.bounds[1:])
        self._sums = self._back = None

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """A hash per word, or of its first ``prefix`` bytes."""
        if self._sums is None:
            n = len(self.bytes)
            powers = np.full(n + 1, _BASE, np.uint64)
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_VALUES[self.bytes] * powers[:-1], out=self._sums[1:])
            back = np.full(n + 1, _BACK, np.uint64)
            back[0] = 1
            self._back = np.multiply.accumulate(back, out=back)[self.first]
        last = self.last if prefix is None else np.minimum(self.last, self.first + prefix)
        return mix((self._sums[last] - self._sums[self.first]) * self._back)

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))


def runs(hashes: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words inside each text, and the runs up to each text's end."""
    each = np.maximum(np.diff(ends, prepend=0) - n + 1, 0)
    upto = np.cumsum(each)
    at = np.repeat((ends - np.diff(ends, prepend=0)) - (upto - each), each) + np.arange(upto[-1] if len(upto) else 0)
    out = hashes[at]
    for i in range(1, n):
        out = mix(out) + hashes[at + i]
    return mix(out), upto


def distinct(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and how many there are up to each text's end."""
    parts, start = [], 0
    for end in ends.tolist():
        part = np.sort(values[start:end])
        parts.append(part[np.concatenate([[True], part[1:] != part[:-1]])] if end > start else part)
        start = end
    return (np.concatenate(parts) if parts else values[:0]), np.cumsum([len(p) for p in parts], dtype=np.int64)
