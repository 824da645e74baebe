"""Joins and group splits that keep partitions balanced under data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType

from kerbside.session import (
    get_max_broadcast_bytes,
    get_max_group_rows,
    get_max_task_rows,
    get_max_tasks,
)
from kerbside.workspace import materialize

# Salting the top N keys is enough: no remaining key can hold more than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000

# Key counts are not known in advance for a stream, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16

_FIXED_WIDTH_TYPES = (NumericType, DateType, TimestampNTZType)


class SkewAwareLookup:
    """A lookup table of any size that supports skew-tolerant joins.

    The table's size is computed once. A small table is broadcast to avoid a shuffle. Otherwise
    both sides are shuffled: each skewed key is salted into a number of buckets proportional to
    its row count, and its lookup rows are replicated to every bucket.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.table = lookup_df
        self.keys = list(keys)

    @cached_property
    def size_in_bytes(self) -> int:
        """The table's in-memory size, estimated by scanning it; 0 if it is empty."""
        fields = self.table.schema.fields
        row_size = lit(8 * (len(fields) + 1))
        for field in fields:
            if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
                row_size += coalesce(
                    octet_length(col(field.name).cast("string")), lit(0)
                )
        return self.table.agg(F.sum(row_size)).first()[0] or 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_in_bytes <= get_max_broadcast_bytes(self.table.sparkSession)

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Join `df` (the left side) to the lookup table on its keys and an optional `where` condition.

        `how` is `inner`, `left`, `left_semi` or `left_anti`. Apart from the join keys, the two sides
        must not share column names.
        """
        if self.fits_broadcast:
            return _join(df, broadcast(self.table), self.keys, how, where)
        df, lookup_df = self._salted(df)
        return _join(df, lookup_df, [*self.keys, "_salt"], how, where).drop("_salt")

    def _salted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        # Derive the salt from a row hash so that partitioning is deterministic across task retries.
        hash_col = row_hash(df)
        lookup_df = self.table
        if df.isStreaming:
            num_salts = lit(_STREAM_SALT_BUCKETS)
        else:
            salts_per_key = ceil(
                col("count") / get_max_group_rows(df.sparkSession)
            ).alias("_salts")
            skewed_keys_df = (
                _find_skewed_keys(df, self.keys)
                .orderBy(desc("count"))
                .limit(_MAX_SALTED_KEYS)
            )
            skewed_keys_df = broadcast(
                materialize(skewed_keys_df.select(*self.keys, salts_per_key))
            )
            df = _join(df, skewed_keys_df, self.keys, "left")
            lookup_df = _join(lookup_df, skewed_keys_df, self.keys, "left")
            num_salts = coalesce("_salts", lit(1))
        return (
            df.withColumn("_salt", pmod(hash_col, num_salts)).drop("_salts"),
            lookup_df.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            ).drop("_salts"),
        )


@dataclass(frozen=True)
class SkewSplit:
    """Rows split into non-skewed (`ordinary`) and skewed (`crowded`, None if there are none) groups."""

    ordinary: DataFrame
    crowded: DataFrame | None = None
    crowded_rows: int = 0
    ordinary_rows: int = 0

    def transform(self, transform_fn: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        """Apply a row-wise transform to both parts. Parsing after the split reads each row once."""
        skewed_df = None if self.crowded is None else transform_fn(self.crowded)
        return replace(self, ordinary=transform_fn(self.ordinary), crowded=skewed_df)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], census: DataFrame | None = None
) -> SkewSplit:
    """Separate the groups that are too large for one task. Keys must not be null.

    If `df` is expensive to compute, pass `census` to estimate group sizes from: any cheaper
    DataFrame with at least as many rows per key. `df` is then evaluated only once.
    """
    key_counts_df = materialize(
        (df if census is None else census).groupBy(*keys).count()
    )
    is_skewed = col("count") > get_max_group_rows(df.sparkSession)
    total_count, skewed_count = key_counts_df.agg(
        F.sum("count"), F.sum(when(is_skewed, col("count")))
    ).first()
    if skewed_count is None:
        return SkewSplit(df, ordinary_rows=total_count or 0)
    if census is not None:
        df = materialize(df)
    skewed_lookup = SkewAwareLookup(key_counts_df.where(is_skewed).drop("count"), keys)
    parts = skewed_lookup.join(df, "left_anti"), skewed_lookup.join(df, "left_semi")
    return SkewSplit(*parts, skewed_count, total_count - skewed_count)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for `row_count` rows, or None if Spark's default is sufficient.

    Spark sizes partitions by compressed bytes, which greatly understates the in-memory size of sensor rows.
    """
    num_partitions = math.ceil(row_count / get_max_task_rows(spark))
    return (
        min(
            max(num_partitions, spark.sparkContext.defaultParallelism),
            get_max_tasks(spark),
        )
        if num_partitions > 1
        else None
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys` for a window or aggregation, scaling with the approximate `row_count`."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return df.repartition(num_partitions, *keys) if num_partitions and keys else df


def row_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of all columns, for reproducibly salting the rows of a key."""
    return xxhash64(*[_to_hashable(name, dtype) for name, dtype in df.dtypes])


def _to_hashable(name: str, dtype: str) -> Column:
    """Return the column, cast to string if it contains a map or variant, which Spark cannot hash."""
    return (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else col(name)
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*keys)
        .count()
        .where(col("count") > get_max_group_rows(df.sparkSession))
    )


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
