"""Pack integer arrays into compressed bytes to avoid the overhead of one row per value."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping bytes of equal significance into byte planes."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([byte_width]), *blocks, compressor.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into an array of unsigned 64-bit integers."""
    byte_width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    value_bytes = np.zeros((len(planes) // byte_width, 8), np.uint8)
    value_bytes[:, :byte_width] = planes.reshape(byte_width, len(value_bytes)).T
    return value_bytes.view("<u8").ravel()
