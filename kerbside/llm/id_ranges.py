"""Range-partition documents by ascending `doc_id`, so that ordered processing needs no global sort."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

# Cap on the expected number of ranges, so the bounds fit in a query plan. Larger inputs get wider ranges.
MAX_RANGES = 100_000


def sort_key() -> Column:
    """Return `doc_id` as a sort key, mapping null to the minimum bigint."""
    return coalesce(col("doc_id").cast("bigint"), lit(-(2**63)))


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges, each identified by its inclusive lower bound."""

    firsts: list[int]

    @classmethod
    def of(cls, documents: DataFrame, mean_rows: int) -> IdRanges:
        """Build ranges starting at the minimum id and at a hash-based sample of one in `mean_rows` ids.

        This reads only the id column and works even if ids are sparse or skewed.
        """
        keys = documents.select(sort_key().alias("key"))
        row_count, min_key = keys.agg(count("*"), F.min("key")).first()
        rows_per_range = max(mean_rows, row_count // MAX_RANGES)
        is_boundary = (pmod(xxhash64("key"), lit(rows_per_range)) == 0) | (
            col("key") == min_key
        )
        return cls(
            sorted(key for (key,) in keys.where(is_boundary).distinct().collect())
        )

    def number(self) -> Column:
        """Return each document's zero-based range index, using binary search."""

        def advance(index: Column, step: Column) -> Column:
            return when(
                self.first_id(index + step) <= sort_key(), index + step
            ).otherwise(index)

        steps = [2**power for power in range(len(self.firsts).bit_length(), -1, -1)]
        return aggregate(lit(steps), lit(0), advance)

    def first_id(self, range_index: Column) -> Column:
        """Return the first `sort_key` of a range, or null if the index is past the last range."""
        return get(from_json(lit(str(self.firsts)), "array<bigint>"), range_index)
