"""Compact binary encoding for long arrays of non-negative integers.

Spark's shuffle codec compresses repeated byte sequences but does not exploit skewed value
frequencies, which are the only redundancy in these arrays.
"""

import numpy as np
import zstandard


def pack(values: np.ndarray) -> bytes:
    """Encode as 7-bit varints in byte planes (all first bytes, then all second), and compress."""
    planes = [len(values).to_bytes(8, "little")]
    while len(values):
        has_more = values >= 128
        planes.append(
            (values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        values = values[has_more] >> 7
    return zstandard.compress(b"".join(planes), level=1)


def unpack(packed: bytes) -> np.ndarray:
    data = zstandard.decompress(packed)
    return _decode_byte_planes(
        np.frombuffer(data, np.uint8)[8:], int.from_bytes(data[:8], "little")
    )


def _decode_byte_planes(planes: np.ndarray, count: int) -> np.ndarray:
    values = (planes[:count] & 127).astype(np.int32)
    has_more = planes[:count] >= 128
    if has_more.any():
        values[has_more] |= (
            _decode_byte_planes(planes[count:], np.count_nonzero(has_more)) << 7
        )
    return values
