"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): one to four bytes per integer, with lengths stored separately.

A control byte holds the lengths of four integers, two bits each, least significant bits first. Since the
lengths do not depend on the data bytes, a vectorised table lookup finds every integer's offset.
"""

from __future__ import annotations

import numpy as np

# Lookup tables by control byte: its four integers' lengths, their masks, and which of their 16 bytes are stored.
_LENGTHS = (1 + (np.arange(256)[:, None] >> np.arange(0, 8, 2)) % 4).astype(np.uint8)
_MASKS = (2 ** (8 * _LENGTHS.astype(np.uint64)) - 1).astype("<u4")
_STORED_BYTE_MASK = _MASKS.view(np.uint8) != 0


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit integers as control and data bytes, zero-padding to a multiple of four values."""
    padded = np.concatenate([values, np.zeros(-len(values) % 4, values.dtype)]).astype(
        "<u4", copy=False
    )
    codes = sum((padded >= 256**length).view(np.uint8) for length in (1, 2, 3))
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    return (
        control.tobytes(),
        padded.view(np.uint8)
        .compress(_STORED_BYTE_MASK.take(control, axis=0).ravel())
        .tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode the first `count` integers. Raises `ValueError` if the two streams are inconsistent."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(codes, axis=0).ravel()
    if count > len(lengths) or lengths.sum() != len(data):
        raise ValueError("the control bytes do not describe the data bytes")
    uint32_windows = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    return (uint32_windows[offsets] & _MASKS.take(codes, axis=0).ravel())[:count]
