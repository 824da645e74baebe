"""Incrementally maintain token totals by source, language and tokenizer version.

Only changed documents are re-tokenised. Each delta is a row of signed counts, and because all
totals are additive, summing the deltas gives the same result as a full recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, octet_length

from kerbside.llm.tokens import SharedTokenizer
from kerbside.operators.columns import union_by_name
from kerbside.sources.stored import BatchTable

KEYS = ("source", "lang", "tokenizer")
TOTALS = ("n_documents", "n_tokens", "n_bytes")

_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{total} bigint" for total in TOTALS)]
)

# Store a full snapshot instead of a delta at this batch interval, to bound how far back readers scan.
_SNAPSHOT_EVERY = 16


def count_tokens(documents: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return one row per document and tokenizer with `doc_id`, the `KEYS`, `n_tokens` and `n_bytes`.

    A null or empty text has zero tokens and bytes. Duplicate rows and rows with null ids are included.
    """

    def get_lengths(_: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(np.diff(offsets))

    def compute_counts(tokenizer: SharedTokenizer) -> DataFrame:
        return documents.select(
            "doc_id",
            "source",
            "lang",
            lit(tokenizer.version).alias("tokenizer"),
            tokenizer.column(col("text"), get_lengths, "bigint").alias("n_tokens"),
            coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        )

    return union_by_name(
        compute_counts(SharedTokenizer(documents.sparkSession, path))
        for path in tokenizer_paths
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents from their `count_tokens` rows."""
    return _to_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from the counts they were inserted with."""
    return _to_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace documents' counts. An update may also change the source or language."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenRollup:
    """Persisted totals, updated by a single writer in numbered batches with exactly-once semantics."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._batches = BatchTable(spark, folder, _SCHEMA)

    def commit(self, deltas: DataFrame, batch_id: int) -> bool:
        """Apply a batch of deltas atomically and return whether the batch was new.

        Batch ids are consecutive from 0, so this can be passed to `foreachBatch`. Recommitting an
        id is a no-op, an interrupted commit has no effect, and skipping an id raises `ValueError`.
        """
        expected_id = self._batches.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"batch {expected_id} must be committed before batch {batch_id}"
            )
        if batch_id < expected_id:
            return False
        deltas = deltas.select(*KEYS, *TOTALS)
        if batch_id % _SNAPSHOT_EVERY == 0:
            deltas = deltas.unionByName(self.totals())
        self._batches.write(_sum_deltas(deltas), batch_id)
        return True

    def totals(self, as_of: int | None = None) -> DataFrame:
        """Return the `TOTALS` grouped by `KEYS` as of batch `as_of` (the latest by default).

        A null source or language forms its own group. A group is dropped when all its totals are
        zero, and has negative totals if more was deleted than inserted.
        """
        latest_id = self._batches.next_batch() - 1
        target_id = max(0, latest_id if as_of is None else min(as_of, latest_id))
        return _sum_deltas(
            self._batches.read(target_id - target_id % _SNAPSHOT_EVERY, target_id + 1)
        )


def _to_deltas(counts: DataFrame, sign: int) -> DataFrame:
    metrics = [lit(1), col("n_tokens"), col("n_bytes")]
    signed_metrics = [
        coalesce(metric, lit(0)).cast("bigint") * sign for metric in metrics
    ]
    return counts.select(*KEYS, *signed_metrics).toDF(*KEYS, *TOTALS)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*KEYS).agg(*[F.sum(total).alias(total) for total in TOTALS])
    return sums.where(greatest(*[F.abs(total) for total in TOTALS]) > 0)
