"""Numbers for the strings of a slice of texts, and arrays of numbers packed into few bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard


def numbered(content: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """(number, strings): the number of each string that ends in ``content`` at ``ends``, and the distinct ones by number."""
    buffers = [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(content)]
    coded = pa.Array.from_buffers(pa.large_binary(), len(ends), buffers).dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), coded.dictionary


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers from 0 to 2**32 - 1, compressed with equal high bytes side by side."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(blob: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)
