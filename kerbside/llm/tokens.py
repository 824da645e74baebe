"""Tokenise texts with a `tokenizers` file, encoding each distinct word only once per worker.

Token ids are represented in Spark as binary values of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from kerbside.llm.batches import (
    binaries,
    get_bytes_and_offsets,
    offsets_of,
    apply_text_udf,
)
from kerbside.llm.memo import DirectMappedCache

ID_TYPE = np.dtype("<u4")

# Number of words whose token ids are cached per worker (64 MB).
_MEMO_WORDS = 2**20

# Number of words concatenated into one text, which halves the library's encoding time.
_WORDS_PER_TEXT = 256

# Tokenizer steps that guarantee no token spans a boundary found by `_mark_word_starts`.
_CHARACTER_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]

_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))
_IS_PUNCTUATION = bytes(
    32 < byte < 127 and not bytes([byte]).isalnum() for byte in range(256)
)
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_VISIBLE_LEAD_BYTE = bytes(
    byte > 32 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer file, read once and broadcast to the executors. Its `version` includes a content hash."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        definition = Path(path).read_text(encoding="utf-8")
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        self.id_count = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._definition = spark.sparkContext.broadcast(definition)

    def column(
        self,
        text: Column,
        postprocess: Callable[[np.ndarray, np.ndarray], pa.Array] = binaries,
        result_type: str = "binary",
        end_id: int | None = None,
    ) -> Column:
        """Return each text's token ids, untruncated and with no special tokens added except `end_id`.

        Pass `postprocess` to customise the output: it receives a batch's token ids and per-text offsets.
        """
        definition = self._definition

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = _get_encoder(definition.value).encode(texts)
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            return postprocess(ids, offsets)

        return apply_text_udf(encode_batch, result_type, text)


class CachingEncoder:
    """An encoder that caches token ids per word, producing the library's output several times faster.

    Texts are split only at the tokenizer's own word boundaries. A text that contains a special
    token is encoded unsplit, as is every text if the tokenizer's word splitting is not recognised.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._specials = [token["content"] for token in config["added_tokens"]]
        self._by_word = (
            all(
                step in _CHARACTER_NORMALIZERS
                for step in _get_stage_steps(config["normalizer"], "normalizers")
            )
            and _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
            in _WORD_SPLITTERS
            and not any(token["normalized"] for token in config["added_tokens"])
            and all(special.startswith(("<", "[")) for special in self._specials)
        )
        self._memo = DirectMappedCache(_MEMO_WORDS)

        # Word boundaries are marked by a suffix on the last token or a leading space (Ġ) on the first.
        suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._marks_ends = bool(suffix)
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_marked[token_id] = (
                token.endswith(suffix) if suffix else token.startswith("Ġ")
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = (
            _mark_word_starts(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        for special in self._specials:
            for row in pc.indices_nonzero(
                pc.match_substring(texts, special)
            ).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binaries(data, boundaries).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        cached = self._memo.get(words)
        misses = words.filter(cached.is_null())
        strings = misses.cast(pa.string())
        is_plain = pc.match_substring_regex(strings, r"^ \pL+$")
        encoded = pa.nulls(len(misses), pa.binary())
        for mask, encode in (
            (is_plain, self._encode_together),
            (pc.invert(is_plain), self._encode_each),
        ):
            encoded = pc.replace_with_mask(
                encoded, mask, binaries(*encode(strings.filter(mask)))
            )
        self._memo.put(misses, encoded)
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), offsets_of(
            np.fromiter(map(len, id_lists), int)
        )

    def _encode_together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words (a space followed by letters) as concatenated text.

        Falls back to encoding them separately unless each yields exactly one word-boundary token.
        """
        if self._by_word:
            batch_offsets = [*range(0, len(words), _WORDS_PER_TEXT), len(words)]
            ids, _ = self._encode_each(
                pc.binary_join(pa.ListArray.from_arrays(batch_offsets, words), "")
            )
            boundaries = np.flatnonzero(self._is_marked[ids])
            if len(boundaries) == len(words):
                return ids, (
                    np.append(0, boundaries + 1)
                    if self._marks_ends
                    else np.append(boundaries, len(ids))
                )
        return self._encode_each(words)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    # Disable the library's threading by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _get_stage_steps(stage: dict | None, sequence_key: str) -> list[dict]:
    return [] if stage is None else stage.get(sequence_key, [stage])


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that precede a visible character and punctuation that follows a letter."""
    raw = data.tobytes()
    is_letter, is_punctuation, is_visible = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION, _IS_VISIBLE_LEAD_BYTE)
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_word_start[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return is_word_start
