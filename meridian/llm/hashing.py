"""64-bit hashes of many spans of one byte array at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one, so that every bit depends on every other."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(2**bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class SpanHasher:
    """Hash spans of ``data``, bytes or character codes, by what they hold, wherever they stand."""

    def __init__(self, data: np.ndarray):
        bits = max(16, int(len(data) + 1).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = _BYTES[data] if data.dtype == np.uint8 else mix((data + np.uint64(1)) * _FACTOR)
        np.cumsum(values * _powers(int(_FACTOR), bits)[: len(data)], out=self._sums[1:])
        self._back = _powers(int(_INVERSE), bits)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Hashes of all spans of ``length``, in order, as a call for each of them would give."""
        last = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:last]) * self._back[:last] + np.uint64(length))
