"""Fault-tolerant Parquet tables written incrementally by successive runs or micro-batches.

Each write goes to a new folder, `batch=<n>/attempt=<m>`, and is committed once Spark writes its
`_SUCCESS` marker. Readers use the latest committed attempt of each batch. As a result, partial writes
are never visible, batch retries are idempotent, and files are never modified or deleted. Each table
supports only one writer at a time.

A stream adds about 100,000 batches a year, which are grouped into buckets by batch ID range. Compaction
copies each full bucket into a few large files, which are committed the same way and then read instead
of the individual batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from kerbside.functions.times import slot_number
from kerbside.model import DAY
from kerbside.operators.columns import align_to_schema, union_by_name
from kerbside.operators.skew import SkewAwareLookup
from kerbside.sources.folders import is_file, literal, numbers_in

# Batches are bucketed into nested folders, so finding the latest ones takes only a few small listings.
_SHELVES = (("from_10000", 10_000), ("from_100", 100), ("batch", 1))
_MERGED = "_merged"

# Maximum number of ranges in a day filter. Beyond this, the days in the smallest gaps are also read.
_MAX_DAY_RANGES = 50


def build_day_pruning_filter(days: DataFrame) -> Column:
    """Build a predicate that lets a scan skip files for days not in the single-column DataFrame `days`.

    The predicate is only for pruning: rows from other days may still match.
    """
    (name,) = days.columns
    day_numbers = np.sort(days.dropna().distinct().toArrow()[name].to_numpy())
    gaps = np.diff(day_numbers)
    gap_indices = np.argsort(-gaps)[: _MAX_DAY_RANGES - 1]
    ranges = [
        part
        for part in np.split(
            day_numbers, np.sort(gap_indices[gaps[gap_indices] > 1]) + 1
        )
        if len(part)
    ]
    return F.expr(
        " OR ".join(f"{name} >= {part[0]} AND {name} <= {part[-1]}" for part in ranges)
        or "false"
    )


class _BatchFolder(NamedTuple):
    """The committed folder of a single batch or of `span` compacted batches."""

    first: int
    span: int
    folder: str


class BatchTable:
    """An append-only table written in numbered batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def batches(
        self, since: int = 0, before: int | None = None
    ) -> Iterator[tuple[int, str]]:
        """Yield the ID and folder of each committed batch in `[since, before)`, newest first.

        Storage is listed lazily as the caller iterates.
        """
        return (
            (part.first, part.folder)
            for part in self._parts(since, before, with_merged=False)
        )

    def next_batch(self, before: int | None = None) -> int:
        """Return the batch ID following the last committed batch, considering only IDs below `before` if set."""
        return next((batch_id + 1 for batch_id, _ in self.batches(before=before)), 0)

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch, superseding any earlier attempt."""
        self._attempt(
            align_to_schema(rows.select(*self.columns), self.schema),
            batch_id,
            1,
            partition_by,
        )

    def read(self, since: int = 0, before: int | None = None) -> DataFrame:
        """Read the committed batches in `[since, before)`."""
        return self._read_range(since, before).drop("batch")

    def compact(self) -> int:
        """Compact each bucket that ends before the last committed batch, and return the number compacted.

        Compaction does not change query results and can run concurrently with the writer, provided the
        writer retries only its latest batch. The original batches are retained, but `read` no longer needs them.
        """
        last_id, num_compacted = self.next_batch() - 1, 0
        for _, span in _SHELVES[:-1]:
            uncompacted = [
                part
                for part in self._parts(0, last_id - last_id % span)
                if part.span < span
            ]
            for first_id in sorted(
                {part.first - part.first % span for part in uncompacted}
            ):
                rows = self._read_range(first_id, first_id + span).orderBy(
                    "batch", *self.columns
                )
                self._attempt(rows, first_id, span)
                num_compacted += 1
        return num_compacted

    def read_numbered(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, as returned by `batches`, including the `batch` column."""
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return align_to_schema(self.spark.range(0).limit(0).select(), schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(literal, folders)).select(*self.columns, "batch")

    def _read_range(self, since: int, before: int | None) -> DataFrame:
        parts = list(self._parts(since, before))
        rows = self.read_numbered([part.folder for part in parts if part.span == 1])
        if folders := [literal(part.folder) for part in parts if part.span > 1]:
            compacted = (
                self.spark.read.schema(rows.schema)
                .parquet(*folders)
                .where(col("batch") >= since)
            )
            rows = rows.unionByName(
                compacted if before is None else compacted.where(col("batch") < before)
            )
        return rows

    def _parts(
        self, since: int, before: int | None, with_merged: bool = True
    ) -> Iterator[_BatchFolder]:
        def walk(
            folder: str, levels: Sequence[tuple[str, int]]
        ) -> Iterator[_BatchFolder]:
            (name, span), *sublevels = levels
            for first_id in reversed(numbers_in(self.spark, folder, f"{name}=")):
                if since < first_id + span and (before is None or first_id < before):
                    if (with_merged or not sublevels) and (
                        committed_path := self._finished_attempt(first_id, span)
                    ):
                        yield _BatchFolder(first_id, span, committed_path)
                    elif sublevels:
                        yield from walk(f"{folder}/{name}={first_id}", sublevels)

        return walk(self.folder, _SHELVES)

    def _folder_of(self, first_id: int, span: int) -> str:
        segments = [
            f"{name}={first_id - first_id % width}"
            for name, width in _SHELVES
            if width >= span
        ]
        return "/".join([self.folder, *segments, *([_MERGED] if span > 1 else [])])

    def _attempt(
        self,
        rows: DataFrame,
        first_id: int,
        span: int,
        partition_by: Sequence[str] = (),
    ) -> None:
        folder = self._folder_of(first_id, span)
        attempt = max(numbers_in(self.spark, folder, "attempt="), default=-1) + 1
        writer = rows.write.partitionBy(*partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{folder}/attempt={attempt}")

    def _finished_attempt(self, first_id: int, span: int) -> str | None:
        folder = self._folder_of(first_id, span)
        attempts = [
            f"{folder}/attempt={number}"
            for number in numbers_in(self.spark, folder, "attempt=")
        ]
        return next(
            (
                path
                for path in reversed(attempts)
                if is_file(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts and deletes.

    Each batch stores only its changes, and readers take the latest row per key. The first batch in each
    interval of `snapshot_every` stores a full snapshot instead, which bounds how far back readers must
    scan. If `time` names one of the key columns, rows are stored with their day, so key lookups can
    skip files for other days. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        time: str | None = None,
        snapshot_every: int = 32,
    ) -> None:
        self.keys = list(keys)
        self._time = time
        self._snapshot_every = snapshot_every
        self._changes = BatchTable(
            spark, folder, f"{schema}, key_day bigint, is_deleted boolean"
        )

    def next_batch(self) -> int:
        """Return the batch ID following the last committed batch."""
        return self._changes.next_batch()

    def upsert(
        self, rows: DataFrame, batch_id: int, delete_if: Column | None = None
    ) -> None:
        """Insert or replace one row per key, or delete the key where `delete_if` is true."""
        metadata_cols = {
            "key_day": self._day(),
            "is_deleted": lit(False) if delete_if is None else delete_if,
        }
        changes = rows.withColumns(metadata_cols).select(*self._changes.columns)
        previous_id = self._changes.next_batch(before=batch_id) - 1
        if 0 <= previous_id < batch_id - batch_id % self._snapshot_every:
            history = self._changes.read_numbered(self._folders(before=batch_id))
            changes = self._newest(
                history.unionByName(changes.withColumn("batch", lit(batch_id)))
            )
            changes = changes.where(~col("is_deleted")).orderBy("key_day", *self.keys)
        self._changes.write(changes, batch_id)

    def merge(self, new_rows: DataFrame, batch_id: int, **aggregates: Column) -> None:
        """Aggregate each key's new rows together with its existing row, if any, and upsert the result."""
        existing_rows = self.read(batch_id, only=new_rows.select(*self.keys))
        grouped = union_by_name([new_rows, existing_rows]).groupBy(*self.keys)
        self.upsert(
            grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()]),
            batch_id,
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state prior to batch `before`.

        `only` is an optional DataFrame with a subset of the key columns; only matching rows are returned.
        """
        folders = self._folders(before)
        if only is not None and folders:
            rows = self._changes.read_numbered(folders)
            if self._time in only.columns:
                rows = rows.where(
                    build_day_pruning_filter(only.select(self._day().alias("key_day")))
                )
            rows = self._newest(
                SkewAwareLookup(only, only.columns).join(rows, "left_semi")
            )
        else:
            rows = self._changes.read_numbered(folders[:1])
            if folders[1:]:
                rows = self._patched(rows, self._changes.read_numbered(folders[1:]))
        return rows.where(~col("is_deleted")).drop("key_day", "is_deleted", "batch")

    def _day(self) -> Column:
        return slot_number(col(self._time), DAY) if self._time else lit(None)

    def _folders(self, before: int | None) -> list[str]:
        """Return the latest snapshot folder, followed by the folders of subsequent change batches."""
        last_id = self._changes.next_batch(before) - 1
        batches = (
            self._changes.batches(last_id - last_id % self._snapshot_every, last_id + 1)
            if last_id >= 0
            else []
        )
        return [path for _, path in sorted(batches)]

    def _patched(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply changes to a snapshot, shuffling at most the snapshot rows for the changed days."""
        changed_keys = SkewAwareLookup(changes.select(*self.keys), self.keys)
        parts = [self._newest(changes)]
        if self._time and not changed_keys.fits_broadcast:
            changed_days_filter = build_day_pruning_filter(changes.select("key_day"))
            parts.append(snapshot.where(~changed_days_filter))
            snapshot = snapshot.where(changed_days_filter)
        return union_by_name([*parts, changed_keys.join(snapshot, "left_anti")])

    def _newest(self, changes: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return (
            changes.withColumn("_age", recency_rank)
            .where(col("_age") == 1)
            .drop("_age")
        )
