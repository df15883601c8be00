"""Vectorised hashes of word windows, shared by the text operators.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, which is exactly how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
SHIFT = np.uint64(31)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash of two neighbouring spans, different from that of the swapped pair."""
    mixed = left * MIX_A
    mixed ^= mixed >> SHIFT
    mixed += right
    mixed *= MIX_B
    mixed ^= mixed >> SHIFT
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbours; log2(width) passes by doubling."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    power, size, out, done = hashes, 1, None, 0
    while True:
        if width & size:
            if out is None:
                out = power
            else:
                n = min(len(out), len(power) - done)
                out = joined(out[:n], power[done:done + n])
            done += size
        if done == width:
            return out[:len(hashes) - width + 1]
        power = joined(power[:-size], power[size:])
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbours; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def sliding_max(values: np.ndarray, width: int) -> np.ndarray:
    step = 1
    while step < width:
        values = np.maximum(values[:-step], values[step:])
        step *= 2
    return values
