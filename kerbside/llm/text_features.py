"""Document-level features that distinguish prose from all-caps text, lists, symbol noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from kerbside.llm.batches import (
    get_bytes_and_offsets,
    to_list_array,
    offsets_of,
    apply_text_udf,
)
from kerbside.llm.words import ALPHANUMERIC, NOT_SPACE, Words

_SENTENCE_MARKS = ".,;:'\"()-"
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "sentence_marks": _SENTENCE_MARKS,
    "exclamations": "!?",
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS + "!?"
    ),
}
_CLASS_OF_BYTE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)

FEATURES = (
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "symbol_words",
    "stuttered_words",
    "repeated_words",
    "repeated_triples",
    "brevity",
)

# Smoothing terms added to each denominator to avoid extreme ratios for very short texts.
_PRIOR_BYTES, _PRIOR_WORDS = 60, 10


def extract_text_features(text: Column) -> Column:
    """Compute a text's `FEATURES` as an array of ratios from 0 to 1. No word list is required."""
    return apply_text_udf(_compute_features, "array<double>", text)


def _compute_features(texts: pa.Array) -> pa.Array:
    return to_list_array(
        np.hstack([_character_ratios(texts), _word_ratios(Words(texts, NOT_SPACE))])
    )


def _character_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    n_classes = len(_CHARACTER_CLASSES) + 1
    counts = np.array(
        [
            np.bincount(part, minlength=n_classes)
            for part in np.split(classes, offsets[1:-1])
        ]
    )
    return counts[:, 1:] / (np.diff(offsets) + _PRIOR_BYTES)[:, None]


def _word_ratios(words: Words) -> np.ndarray:
    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(offsets_of(mask)[words.firsts])

    def count_repeated_ngrams(width: int) -> np.ndarray:
        distinct_counts = [len(shingles) for shingles in words.shingle_sets(width)]
        return np.maximum(words.counts - width + 1 - distinct_counts, 0)

    lengths = words.ends - words.starts
    starts_with_alnum = np.frombuffer(ALPHANUMERIC, bool)[words.data[words.starts]]
    counts = [
        count_per_text(starts_with_alnum & (lengths <= 3)),
        count_per_text(lengths > 12),
        count_per_text(~starts_with_alnum),
        count_per_text(
            (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1)
        ),
        count_repeated_ngrams(1),
        count_repeated_ngrams(3),
        np.full(len(words.counts), _PRIOR_WORDS),
    ]
    return np.column_stack(counts) / (words.counts + _PRIOR_WORDS)[:, None]
