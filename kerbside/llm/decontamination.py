"""Detect benchmark passages in training documents, and remove the passages or drop the documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
ASCII case, punctuation and whitespace. A window is an n-gram of `width` words from a benchmark item, or
the whole item if it is shorter. The windows are broadcast so documents can be scanned without a shuffle.
If the benchmark is too large, only a Bloom filter is broadcast; see `kerbside.llm.window_filter`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.llm.batches import expand_counts, offsets_of, runs, apply_text_udf
from kerbside.llm.spans import replace_spans
from kerbside.llm.tables import rewrite_texts, wrap_rows
from kerbside.llm.window_filter import WindowBloomFilter
from kerbside.llm.words import ALPHANUMERIC, Words
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files

_HITS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


@dataclass(frozen=True)
class BroadcastLimits:
    """Size limits for the data broadcast to each executor. Neither limit affects the results."""

    # Maximum benchmark text size for broadcasting the windows, which use about 10x as much memory.
    text_bytes: int = 16 * 2**20
    # Larger benchmarks use a Bloom filter the size of the text, capped at this limit.
    filter_bytes: int = 128 * 2**20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    limits: BroadcastLimits = BroadcastLimits(),
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, `n_hit`, `item_ids` (sorted strings) and `spans`.

    A word is a hit if it falls within a matched window. A span covers consecutive hit words, as
    code point offsets with an exclusive end. The documents are scanned once.

    Each input row produces one output row, even with a null or duplicate ID. A null text has no words,
    and an item without words has no windows. Items sharing an ID are listed once. Items with a null ID
    produce hits but are not listed.
    """
    return _scan_documents(documents, benchmark, width, limits, ids_only=True).select(
        "row.doc_id", "hits.*"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    limits: BroadcastLimits = BroadcastLimits(),
) -> DataFrame:
    """Return the documents that have no benchmark matches."""
    return (
        _scan_documents(documents, benchmark, width, limits)
        .where(col("hits.n_hit") == 0)
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    limits: BroadcastLimits = BroadcastLimits(),
) -> DataFrame:
    """Return all documents, with the spans reported by `find_contamination` removed from their text."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        spans_per_text = [
            [(span["start"], span["end"]) for span in row] for row in spans.to_pylist()
        ]
        pairs = zip(texts.to_pylist(), spans_per_text)
        return pa.array(
            [replace_spans(text, row, "") if row else None for text, row in pairs],
            pa.string(),
        )

    cleaned_text = apply_text_udf(
        remove_spans, "string", col("row.text"), col("hits.spans")
    )
    return rewrite_texts(
        _scan_documents(documents, benchmark, width, limits), cleaned_text
    )


class WindowSet:
    """A hash index of distinct benchmark windows that stores their words to verify each match."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, width: int) -> None:
        words = Words(texts, ALPHANUMERIC)
        self._item_ids = item_ids
        self._words = words.spelled(np.arange(len(words.starts)))
        starts, hashes = words.shingles(width)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        lengths = np.minimum(words.remaining[starts], width)

        is_new = np.ones(len(starts), bool)
        possible_dups = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1]))
            + 1
        )
        is_new[possible_dups] = ~self._spells(
            starts[possible_dups - 1],
            words,
            starts[possible_dups],
            lengths[possible_dups],
        )
        self._hashes = hashes[is_new]
        self._starts = starts[is_new]
        self._lengths = lengths[is_new]
        self._used_lengths = set(lengths.tolist())
        self._items = (np.searchsorted(words.firsts, starts, "right") - 1).astype(
            np.int32
        )
        self._item_offsets = np.append(np.flatnonzero(is_new), len(starts))

        # A hash prefix lookup table filters out most document windows before the binary search.
        self._shift = 64 - max(18, len(self._hashes).bit_length() + 3)
        self._prefixes = np.zeros(2 ** (64 - self._shift), bool)
        self._prefixes[self._hashes >> self._shift] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, length and window index of each verified match, sorted by position."""
        candidates = [np.empty((2, 0), np.int64)]
        for length, hashes in words.rolling(max(self._used_lengths, default=0)):
            if length in self._used_lengths:
                starts = np.flatnonzero(
                    self._prefixes.take((hashes >> self._shift).view(np.int64))
                )
                starts = starts[words.remaining[starts] >= length]
                low, high = (
                    self._hashes.searchsorted(hashes[starts], side)
                    for side in ("left", "right")
                )
                indices, offsets = expand_counts(high - low)
                pairs = np.array([starts[indices], low[indices] + offsets])
                candidates.append(pairs[:, self._lengths[pairs[1]] == length])
        starts, windows = np.hstack(candidates)
        verified = np.flatnonzero(
            self._spells(self._starts[windows], words, starts, self._lengths[windows])
        )
        verified = verified[np.argsort(starts[verified])]
        return starts[verified], self._lengths[windows[verified]], windows[verified]

    def item_ids(self, windows: np.ndarray) -> set[str]:
        """Return the non-null IDs of the items that contain any of the given windows."""
        windows = np.unique(windows)
        indices, offsets = expand_counts(
            self._item_offsets[windows + 1] - self._item_offsets[windows]
        )
        items = np.unique(self._items[self._item_offsets[windows][indices] + offsets])
        return {self._item_ids[item] for item in items} - {None}

    def _spells(
        self, ours: np.ndarray, words: Words, theirs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check bytewise whether the benchmark n-grams starting at `ours` equal those at `theirs` in `words`."""
        is_match = np.ones(len(ours), bool)
        for offset in range(lengths.max(initial=0)):
            clamped_offsets = np.minimum(offset, lengths - 1)
            equal = pc.equal(
                self._words.take(ours + clamped_offsets),
                words.spelled(theirs + clamped_offsets),
            )
            is_match &= equal.to_numpy(zero_copy_only=False)
        return is_match


def _scan_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int,
    limits: BroadcastLimits,
    ids_only: bool = False,
) -> DataFrame:
    """Return each document as a `row` struct with its `hits`. `n_words` is only guaranteed with `ids_only`."""
    items_df = benchmark.select(
        col("item_id").cast("string"), coalesce("text", lit("")).alias("text")
    )
    size_bytes = (
        items_df.agg(
            F.sum(octet_length(concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 0
    )
    rows = wrap_rows(documents)
    if size_bytes > limits.text_bytes:
        return _scan_and_join(
            rows,
            WindowBloomFilter(items_df, width, min(size_bytes, limits.filter_bytes)),
            ids_only,
        )
    items_table = items_df.toArrow()
    windows = WindowSet(
        items_table["item_id"].to_pylist(), items_table["text"].combine_chunks(), width
    )
    search = partial(_find_hits, documents.sparkSession.sparkContext.broadcast(windows))
    hits_type = from_arrow_type(_HITS_TYPE).simpleString()
    return rows.withColumn("hits", apply_text_udf(search, hits_type, col("row.text")))


def _scan_and_join(
    rows: DataFrame, windows: WindowBloomFilter, ids_only: bool
) -> DataFrame:
    """Scan with the Bloom filter and join verified hits back on the text digest to avoid storing the texts."""
    rows = rows.withColumn("digest", sha2("row.text", 256))
    scanned_df = rows.withColumn("scan", windows.scan(col("row.text")))
    scanned_df = materialize_as_files(
        scanned_df.select(struct("row.doc_id").alias("row"), "digest", "scan.*")
    )
    hits_lookup = SkewAwareLookup(
        materialize_as_files(windows.verify(scanned_df)), ["digest"]
    )
    rows = (
        scanned_df.drop("candidates")
        if ids_only
        else rows.withColumn("n_words", lit(None))
    )
    defaults = {"n_hit": lit(0), "item_ids": array(), "spans": array()}
    hits = struct(
        "n_words",
        *[coalesce(name, default).alias(name) for name, default in defaults.items()],
    )
    return hits_lookup.join(rows, "left").select("row", hits.alias("hits"))


def _find_hits(windows: Broadcast, texts: pa.Array) -> pa.Array:
    """Match each text against the broadcast `WindowSet` and return its hits."""
    words = Words(texts, ALPHANUMERIC)
    results = [(count, 0, [], []) for count in words.counts.tolist()]
    starts, lengths, matched_windows = windows.value.occurrences(words)
    text_indices = np.searchsorted(words.firsts, starts, "right") - 1
    for first, end in runs(text_indices):
        text_idx = text_indices[first]
        match_indices, offsets = expand_counts(lengths[first:end])
        hit_words = np.unique(
            starts[first:end][match_indices] + offsets - words.firsts[text_idx]
        )
        item_ids = sorted(windows.value.item_ids(matched_windows[first:end]))
        results[text_idx] = (
            words.counts[text_idx],
            len(hit_words),
            item_ids,
            _hits_to_spans(words, text_idx, hit_words),
        )
    return pa.array(results, _HITS_TYPE)


def _hits_to_spans(
    words: Words, text: int, hit_words: np.ndarray
) -> list[dict[str, int]]:
    """Merge consecutive hit words in one text into spans of code point offsets."""
    text_start = words.text_starts[text]
    word_indices = words.firsts[text] + hit_words
    code_points = offsets_of(
        words.data[text_start : words.text_starts[text + 1]] >> 6 != 0b10
    )
    starts, ends = (
        code_points[offsets[word_indices] - text_start].tolist()
        for offsets in (words.starts, words.ends)
    )
    hit_runs = runs(word_indices - np.arange(len(word_indices)))
    return [{"start": starts[first], "end": ends[end - 1]} for first, end in hit_runs]
