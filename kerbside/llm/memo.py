"""A byte string cache with vectorized lookups and inserts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.batches import get_bytes_and_offsets
from kerbside.llm.words import hash_bytes


class DirectMappedCache:
    """Cache for up to `capacity` short, non-empty keys, using 64 bytes per entry (a third of a dict's).

    Each key hashes to one slot, and a later key may evict it. Keys are compared in full, so a
    lookup can miss but never returns a wrong value. The cache is cleared when it is full.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._clear()

    def get(self, keys: pa.Array) -> pa.Array:
        """Return the value for each key, or null on a cache miss."""
        entries = self._entries[self._slots(keys)]
        is_hit = pc.equal(self._keys.take(entries), keys)
        return self._values.take(pc.if_else(is_hit, entries, None))

    def put(self, keys: pa.Array, values: pa.Array) -> None:
        """Cache a batch of key-value pairs, unless the batch alone exceeds the cache's capacity."""
        if not self._has_room(keys, values):
            self._clear()
        if self._has_room(keys, values):
            self._entries[self._slots(keys)] = self._keys.append(keys)
            self._values.append(values)

    def _clear(self) -> None:
        self._entries = np.zeros(4 * self._capacity, np.int32)
        self._keys, self._values = _ByteStore(self._capacity, 14), _ByteStore(
            self._capacity, 26
        )

    def _has_room(self, keys: pa.Array, values: pa.Array) -> bool:
        return self._keys.has_room(keys) and self._values.has_room(values)

    def _slots(self, keys: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(keys)
        return hash_bytes(data, offsets[:-1], offsets[1:]) % len(self._entries)


class _ByteStore:
    """Indexed byte strings in fixed-size buffers. Index 0 is the empty string."""

    def __init__(self, capacity: int, mean_bytes: int) -> None:
        self._data = np.empty(capacity * mean_bytes, np.uint8)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._count = 1

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self._count]
        return (
            self._count + len(values) < len(self._offsets)
            and len(get_bytes_and_offsets(values)[0]) <= free_bytes
        )

    def append(self, values: pa.Array) -> np.ndarray:
        data, offsets = get_bytes_and_offsets(values)
        start_index = self._count
        start_offset = self._offsets[self._count]
        self._count += len(values)
        self._data[start_offset : start_offset + len(data)] = data
        self._offsets[start_index : self._count + 1] = start_offset + offsets
        return np.arange(start_index, self._count)

    def take(self, indices: np.ndarray | pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._count, buffers).take(indices)
