"""Elias-Fano coding of rising integers in numpy arrays, which may be mapped from files."""

from __future__ import annotations

import numpy as np

_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
#: Place of the k-th set bit of a byte: row k, column byte.
_PLACE = np.array([[([i for i in range(8) if b >> i & 1] + [0] * 8)[k] for b in range(256)] for k in range(8)], np.uint8)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Codes values (not falling, from 0 on) in about 2 + log2(largest / number) bits each.

    ``low`` packs the low bits of each value; ``high`` has, for the i-th value
    with high part h, bit h + i set; ``ranks`` counts the bits set before every
    eighth byte of it.
    """
    values = np.asarray(values, np.int64)
    n = len(values)
    width = max(0, int(values[-1] // max(n, 1)).bit_length() - 1) if n else 0
    bits = np.zeros((int(values[-1] >> width) + n if n else 0) + 1, np.uint8)
    bits[(values >> width) + np.arange(n)] = 1
    high = np.packbits(bits, bitorder="little")
    high = np.pad(high, (0, -len(high) % 8))
    ranks = np.concatenate([[0], np.cumsum(_ONES[high].reshape(-1, 8).sum(1))]).astype(np.int64)
    low = np.packbits((values[:, None] >> np.arange(width) & 1).astype(np.uint8).ravel(), bitorder="little")
    return {"high": high, "ranks": ranks, "low": np.pad(low, (0, 8)), "width": np.array([width])}


def access(code: dict[str, np.ndarray], index: np.ndarray) -> np.ndarray:
    """The values at these places."""
    width = int(code["width"][0])
    word = np.searchsorted(code["ranks"], index, side="right") - 1
    left, at = index - code["ranks"][word], word * 8
    for _ in range(7):
        ones = _ONES[code["high"][at]]
        further = left >= ones
        left, at = left - ones * further, at + further
    high = at * 8 + _PLACE[left, code["high"][at]] - index
    first = index * width
    low = np.zeros(len(index), np.int64)
    for i in range((width + 14) // 8):
        low |= code["low"][(first >> 3) + i].astype(np.int64) << (8 * i)
    return high << width | low >> (first & 7) & ((1 << width) - 1)
