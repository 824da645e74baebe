"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbside.llm.batches import binaries, expand_counts, get_bytes_and_offsets

# Lookup tables marking the UTF-8 bytes that are part of a word. Both include all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte range, reading the full range in 8-byte blocks."""
    blocks = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix(blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    range_idx, block_idx = expand_counts((lengths - 1) // 8)
    offset = 8 * (block_idx + 1)
    tail = (
        blocks[starts[range_idx] + offset]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[range_idx] - offset, 8)]
    )
    np.add.at(hashes, range_idx, mix(tail ^ mix(offset)))
    return mix(hashes + lengths.astype(np.uint64))


class Words:
    """A batch of texts tokenised into ASCII-lowercased words, indexed consecutively across texts.

    Word `w` is `data[starts[w]:ends[w]]`. Text `t` starts at byte `text_starts[t]` and contains the
    words from `firsts[t]` up to, but excluding, `firsts[t + 1]`.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), "", " "
        )
        self.data, self.text_starts = get_bytes_and_offsets(padded)
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        return self._words_and_gaps.take(2 * word_indices)

    def rolling(self, width: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each n up to `width` with the rolling hash of the n-gram starting at each word.

        A hash is only valid where `remaining` is at least n.
        """
        hashes = np.zeros(len(self.starts), np.uint64)
        for length in range(1, width + 1):
            next_word_hashes = self.hashes[length - 1 :]
            hashes = hashes * _GOLDEN_RATIO
            hashes[: len(next_word_hashes)] += next_word_hashes
            yield length, hashes

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each `width`-word shingle. A shorter text is one shingle."""
        hashes = np.empty(len(self.starts), np.uint64)
        is_start = self.remaining >= width
        for length, ngram_hashes in self.rolling(width):
            selector = (
                is_start if length == width else self.firsts[:-1][self.counts == length]
            )
            hashes[selector] = ngram_hashes[selector]
        is_start[self.firsts[:-1][self.counts > 0]] = True
        return np.flatnonzero(is_start), hashes[is_start]

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        start_indices, hashes = self.shingles(width)
        hashes_by_text = np.split(
            mix(hashes), np.searchsorted(start_indices, self.firsts[1:-1])
        )
        return [_distinct(text_hashes) for text_hashes in hashes_by_text]

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        return binaries(self.data, np.append(self._edges, len(self.data)))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
