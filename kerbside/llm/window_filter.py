"""Search texts in a single scan for the windows (word n-grams) of a benchmark that is too large to broadcast.

A fixed-size Bloom filter of the window hashes is broadcast instead. The scan emits the text of each window
that passes the filter, and a join with the benchmark's windows verifies these few candidates. An undersized
filter produces more false positives to verify, but does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    sort_array,
    struct,
)

from kerbside.llm.batches import (
    expand_counts,
    map_batches,
    offsets_of,
    slices,
    apply_text_udf,
)
from kerbside.llm.words import ALPHANUMERIC, Words, mix
from kerbside.operators.skew import SkewAwareLookup
from kerbside.workspace import materialize_as_files

_WINDOW_SCHEMA = (
    "item_id string, length bigint, window binary, cell bigint, bits bigint"
)
_CANDIDATE_FIELDS = (
    "first_word: bigint, end_word: bigint, start: bigint, end: bigint, window: binary"
)

# Number of bits each hash sets within a single 64-bit cell of the Bloom filter.
_BITS_PER_HASH = 4


class WindowBloomFilter:
    """A materialised table of the windows of `items` (`item_id`, `text`), with a Bloom filter of `size` bytes."""

    def __init__(self, items: DataFrame, width: int, size: int) -> None:
        cells = np.zeros(size // 8 + 1, np.int64)
        windows = map_batches(
            items, partial(_windows, width, len(cells)), _WINDOW_SCHEMA
        )
        self._windows = materialize_as_files(windows.distinct())
        cell_masks = (
            self._windows.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
        )
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        self._cells = items.sparkSession.sparkContext.broadcast(cells)
        self._lengths = {
            length for (length,) in self._windows.select("length").distinct().collect()
        }

    def scan(self, text: Column) -> Column:
        """Return a struct of a text's `n_words` and `candidates`, its windows that pass the Bloom filter."""
        result_type = (
            f"struct<n_words: bigint, candidates: array<struct<{_CANDIDATE_FIELDS}>>>"
        )
        return apply_text_udf(
            partial(_find_candidates, self._cells, self._lengths), result_type, text
        )

    def verify(self, texts: DataFrame) -> DataFrame:
        """Verify `candidates` by exact match, and return `n_hit`, `spans` and `item_ids` per `digest` with hits."""
        deduplicated = texts.where(F.size("candidates") > 0).dropDuplicates(["digest"])
        window_lookup = SkewAwareLookup(
            materialize_as_files(self._windows.select("window").distinct()), ["window"]
        )
        hits = materialize_as_files(
            window_lookup.join(deduplicated.select("digest", inline("candidates")))
        )

        item_lookup = SkewAwareLookup(
            self._windows.select("window", "item_id"), ["window"]
        )
        items_by_digest = item_lookup.join(
            hits.select("digest", "window").distinct()
        ).groupBy("digest")
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        return _merge_hit_spans(hits).join(items_by_digest.agg(item_ids), "digest")


def _merge_hit_spans(hits: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent hits into `spans`, and count the words they cover."""
    window_spec = Window.partitionBy("digest").orderBy("first_word", "end_word")
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = hits.withColumn("opens", col("first_word") > prev_max_end)
    spans = (
        flagged.withColumn("span", count_if("opens").over(window_spec))
        .groupBy("digest", "span")
        .agg(
            (F.max("end_word") - F.min("first_word")).alias("words"),
            struct(F.min("start"), F.max("end"))
            .cast("struct<start: int, end: int>")
            .alias("bounds"),
        )
    )
    sorted_spans = sort_array(collect_list("bounds")).alias("spans")
    return spans.groupBy("digest").agg(F.sum("words").alias("n_hit"), sorted_spans)


def _windows(
    width: int, cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row, end_row in slices(pc.binary_length(batch["text"]).to_numpy()):
            words = Words(batch["text"][start_row:end_row], ALPHANUMERIC)
            starts, hashes = words.shingles(width)
            lengths = np.minimum(words.remaining[starts], width)
            item_ids = batch["item_id"].take(
                start_row + np.searchsorted(words.firsts, starts, "right") - 1
            )
            columns = [
                item_ids,
                lengths,
                _join_word_runs(words, starts, lengths),
                *_bloom_positions(hashes, cells),
            ]
            yield pa.record_batch(
                columns, ["item_id", "length", "window", "cell", "bits"]
            )


def _find_candidates(
    cells: Broadcast, used_lengths: set[int], texts: pa.Array
) -> pa.Array:
    words = Words(texts, ALPHANUMERIC)
    candidate_ranges = [np.empty((2, 0), np.int64)]
    for length, hashes in words.rolling(max(used_lengths, default=0)):
        if length in used_lengths:
            cell_indices, masks = _bloom_positions(hashes, len(cells.value))
            match_starts = np.flatnonzero(
                (cells.value[cell_indices] & masks == masks)
                & (words.remaining >= length)
            )
            candidate_ranges.append(np.array([match_starts, match_starts + length]))
    starts, ends = np.unique(np.hstack(candidate_ranges), axis=1)
    text_indices = np.searchsorted(words.firsts, starts, "right") - 1
    char_offsets = offsets_of(words.data >> 6 != 0b10)
    fields = {
        "first_word": starts - words.firsts[text_indices],
        "end_word": ends - words.firsts[text_indices],
        "start": char_offsets[words.starts[starts]]
        - char_offsets[words.text_starts[text_indices]],
        "end": char_offsets[words.ends[ends - 1]]
        - char_offsets[words.text_starts[text_indices]],
        "window": _join_word_runs(words, starts, ends - starts),
    }
    candidates = pa.record_batch(fields).to_struct_array()
    candidates_per_text = pa.ListArray.from_arrays(
        np.searchsorted(starts, words.firsts), candidates
    )
    return pa.record_batch(
        {"n_words": words.counts, "candidates": candidates_per_text}
    ).to_struct_array()


def _bloom_positions(hashes: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's Bloom filter cell index and its bitmask within that cell."""
    mixed = mix(hashes)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << (mixed >> 6 * n & 63) for n in range(_BITS_PER_HASH)]
    )
    return ((mixed >> 6 * _BITS_PER_HASH) % cells).view(np.int64), masks.view(np.int64)


def _join_word_runs(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each run of consecutive words with spaces."""
    run_indices, positions = expand_counts(lengths)
    word_lists = pa.ListArray.from_arrays(
        offsets_of(lengths), words.spelled(starts[run_indices] + positions)
    )
    return pc.binary_join(word_lists, b" ")
