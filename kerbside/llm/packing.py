"""Pack tokenised documents into sequences using sum-of-squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each
piece is placed to minimise the sum of N(g) squared. This keeps gap sizes diverse, so later pieces
are likely to find an exact fit.

A new sequence is opened only when a piece fits no existing one. Pieces are processed longest first,
so a gap opened only for diversity would have no remaining piece large enough to fill it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from kerbside.llm.batches import binaries, expand_counts, map_batches, offsets_of, runs
from kerbside.llm.tokens import ID_TYPE, SharedTokenizer


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    pool_bytes: int = 2**26,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents, split them into pieces, and assign each piece to a sequence.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `ids`,
    `sequence_id` and `offset`.

    `end_id` is appended to every document, so a null or empty text yields one token. Only documents
    longer than `capacity` are split, into full-length pieces and a remainder. All rows are packed,
    including those with a null or duplicate id.

    Pieces are hash-partitioned into one pool per `pool_bytes` of text, and each pool is packed by
    one task, longest piece first. The result is independent of input order and partitioning.
    If `with_ids` is false, the layout is the same, but `ids` is omitted and no tokens are shuffled.
    """

    def split_into_pieces(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        piece_counts = (np.diff(offsets) + capacity - 1) // capacity
        doc_index, piece_index = expand_counts(piece_counts)
        pieces = binaries(
            ids, np.append(offsets[doc_index] + piece_index * capacity, len(ids))
        )
        return pa.ListArray.from_arrays(offsets_of(piece_counts), pieces)

    tokenizer = SharedTokenizer(documents.sparkSession, tokenizer_path)
    pieces_col = tokenizer.column(
        col("text"), split_into_pieces, "array<binary>", end_id
    ).alias("pieces")
    # A non-outer explode would make Spark tokenise twice, once just to check that the array is non-empty.
    pieces = documents.select("doc_id", pieces_col).select(
        "doc_id", posexplode_outer("pieces")
    )
    pieces = pieces.toDF("doc_id", "piece", "ids").select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        crc32("ids").alias("ids_crc32"),
        *(["ids"] if with_ids else []),
    )
    row_count, text_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return place_pieces(
        pieces, capacity, pools=(row_count + (text_bytes or 0)) // pool_bytes + 1
    )


def place_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows whose `length` is between 1 and `capacity`.

    Each task streams its sorted pool and keeps only the open sequences in memory.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, packer = None, None
        for batch in batches:
            for start, end in runs(batch["_pool"].to_numpy()):
                if (pool := batch["_pool"][start].as_py()) != current_pool:
                    current_pool, packer = pool, SumOfSquaresPacker(capacity)
                chunk = batch[start:end].drop_columns("_pool")
                placements = np.array(
                    [packer.place(length) for length in chunk["length"].to_pylist()],
                    np.int64,
                )
                chunk = chunk.append_column(
                    "sequence_id", pa.array(current_pool * 2**32 + placements[:, 0])
                )
                yield chunk.append_column("offset", pa.array(placements[:, 1]))

    pieces = pieces.drop("sequence_id", "offset")
    hash_cols = pieces.drop("ids").columns
    pooled = pieces.withColumn(
        "_pool", pmod(F.hash(*hash_cols), lit(pools))
    ).repartitionById(pools, "_pool")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    sorted_pieces = pooled.sortWithinPartitions(
        "_pool", desc("length"), *pieces.columns
    )
    return map_batches(sorted_pieces, pack_partition, schema)


def build_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and the `doc_ids` and `offsets` of its pieces.

    Null and duplicate document ids are preserved. Empty input produces no rows.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placed_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class SumOfSquaresPacker:
    """Bin packer for one pool that indexes open sequences by remaining capacity."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[int]] = defaultdict(list)
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_id = self._started
            self._started += 1
        else:
            sequence_id = self._open[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap minimising the sum of squares (smallest on ties), or `capacity` if none fits."""
        source_counts = self._counts[length:]
        target_counts = self._counts[:-length]
        if not source_counts.any():
            return self._capacity
        # Decrementing a count n changes n squared by 1 - 2n; incrementing it, by 1 + 2n.
        # Full sequences are not counted.
        remove_cost = np.where(source_counts > 0, 1 - 2 * source_counts, 2**62)
        add_cost = 1 + 2 * target_counts
        add_cost[0] = 0
        return length + int(np.argmin(remove_cost + add_cost))
