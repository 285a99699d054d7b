"""Hashed byte n-grams of texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

#: Odd multipliers, one per place in an n-gram.
_PLACES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def gram_codes(data: bytes, n: int, bits: int) -> np.ndarray:
    """A number below ``2**bits`` for every run of ``n`` (up to 4) bytes."""
    values = np.frombuffer(data, np.uint8).astype(np.uint32)
    size = len(values) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint32)
    mixed = np.zeros(size, np.uint32)
    for place in range(n):
        mixed += values[place:place + size] * _PLACES[place]
        mixed ^= mixed >> np.uint32(15)
    mixed *= _PLACES[0]
    return mixed >> np.uint32(32 - bits)
