"""Window functions over ordered groups that may be far too large for one task.

A standard window sends all rows of a key to one task. `OrderedSeries` splits large groups into
consecutive blocks and evaluates the window within each block, prepending a boundary row that
summarises the preceding blocks. Boundary rows come from a map-side aggregation followed by a second,
small window. The table is therefore sorted only once, and the result matches a standard window.
Groups known to be small use standard windows, which all share one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from kerbside.operators.columns import union_by_name
from kerbside.operators.skew import SkewSplit, split_skewed_groups, repartition_by_size
from kerbside.session import get_max_group_rows
from kerbside.workspace import materialize

FILE_ORDER = ("source_file", "pos")

_CHUNK_COLUMN = "_piece"

# An aggregate function (`F.sum`, `F.min` or `F.max`) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class OrderedSeries:
    """Rows that form one ordered sequence per key.

    `size` is the approximate row count, if known, and determines the number of sort partitions.
    `uncut` holds the series for the remaining keys, which do not need splitting into blocks.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    block: Sequence[str] = ()
    size: int = 0
    uncut: OrderedSeries | None = None

    @classmethod
    def in_file_order(
        cls, df: DataFrame, keys: Sequence[str], row_count: int = 0
    ) -> OrderedSeries:
        """Create a series in source file order. Each block is a range of positions in one file."""
        chunk_id = floor(col("pos") / get_max_group_rows(df.sparkSession))
        return cls(
            df.withColumn(_CHUNK_COLUMN, chunk_id),
            keys,
            FILE_ORDER,
            ("source_file", _CHUNK_COLUMN),
            row_count,
        )

    @classmethod
    def ordered_by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        census: DataFrame | None = None,
    ) -> OrderedSeries:
        """Create a series ordered by the given columns. Keys must not be null.

        Counts the rows per key to detect skew, using `census` if given (see `split_skewed_groups`).
        """
        return cls.of_split(split_skewed_groups(df, keys, census), keys, order_by)

    @classmethod
    def of_split(
        cls, split: SkewSplit, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedSeries:
        """Create a series from rows whose skewed keys are already known.

        Only skewed keys are range-partitioned, into blocks of similar size regardless of their
        value distribution. Rows that tie on `order_by` stay in the same block.
        """
        non_skewed_series = cls(
            repartition_by_size(split.ordinary, keys, split.ordinary_rows),
            keys,
            order_by,
        )
        if split.crowded is None:
            return non_skewed_series
        num_partitions = math.ceil(
            split.crowded_rows / get_max_group_rows(split.crowded.sparkSession)
        )
        partitioned_df = split.crowded.repartitionByRange(
            num_partitions, *keys, *order_by
        )
        # Range bounds are sampled, so materialize to keep partition IDs stable across reads.
        chunked_df = materialize(
            partitioned_df.withColumn(_CHUNK_COLUMN, spark_partition_id())
        )
        return cls(
            chunked_df,
            keys,
            order_by,
            (_CHUNK_COLUMN,),
            split.crowded_rows,
            non_skewed_series,
        )

    def to_table(self) -> DataFrame:
        """Return the series as a DataFrame, including all columns added so far."""
        df = self.rows.drop(_CHUNK_COLUMN)
        return self.uncut.to_table().unionByName(df) if self.uncut else df

    def where(self, condition: Column) -> OrderedSeries:
        """Filter the rows. Subsequent window operations do not see the dropped rows."""
        return self._each(lambda series: series.rows.where(condition))

    def with_previous(self, **sources: str) -> OrderedSeries:
        """Add lag columns with the previous row's values, null in each key's first row."""
        return self._each(lambda series: series._neighbours(1, sources))

    def with_next(self, **sources: str) -> OrderedSeries:
        """Add lead columns with the next row's values, null in each key's last row."""
        return self._each(lambda series: series._neighbours(-1, sources))

    def with_running(self, **aggregates: RunningAggregate) -> OrderedSeries:
        """Add running sums, minima or maxima up to and including the current row and its ties."""
        return self._each(lambda series: series._running(aggregates))

    def with_mean_rank(self, name: str) -> OrderedSeries:
        """Add each row's 1-based rank, assigning tied rows the mean of their ranks."""
        return self.with_mean_ranks(**{name: lit(True)})

    def with_mean_ranks(self, **conditions: Column) -> OrderedSeries:
        """Add mean ranks among the rows matching each condition (null otherwise), using one sort."""
        indicators = {
            name: when(condition, 1) for name, condition in conditions.items()
        }

        def average_tied_ranks(series: OrderedSeries) -> DataFrame:
            ties_window = series._in_block.rangeBetween(
                Window.currentRow, Window.currentRow
            )
            ranks = {
                name: col(name) - (count(indicator).over(ties_window) - 1) / 2
                for name, indicator in indicators.items()
            }
            return series.rows.withColumns(
                {name: when(conditions[name], rank) for name, rank in ranks.items()}
            )

        return self.with_running(
            **{name: (F.sum, indicator) for name, indicator in indicators.items()}
        )._each(average_tied_ranks)

    def subdivided(
        self,
        transform_fn: Callable[[DataFrame], DataFrame],
        extra_keys: Sequence[str],
        order_by: Sequence[str],
    ) -> OrderedSeries:
        """Apply a row-wise transform and reorder the result, adding `extra_keys` to the partition keys.

        Groups without blocks keep their partitioning, so rows exploded by the transform are not shuffled.
        """
        keys = [*self.keys, *extra_keys]
        df = transform_fn(self.rows.drop(_CHUNK_COLUMN))
        if not self.block:
            return OrderedSeries(df, keys, order_by)
        skewed_df = materialize(df)
        non_skewed_df = (
            transform_fn(self.uncut.rows) if self.uncut else skewed_df.limit(0)
        )
        return OrderedSeries.of_split(
            SkewSplit(non_skewed_df, skewed_df, max(skewed_df.count(), 1)),
            keys,
            order_by,
        )

    @property
    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *self.block).orderBy(*self.order)

    def _each(
        self, transform_fn: Callable[[OrderedSeries], DataFrame]
    ) -> OrderedSeries:
        return replace(
            self,
            rows=transform_fn(self),
            uncut=self.uncut and self.uncut._each(transform_fn),
        )

    def _running(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg_fn(name).over(window)
                for name, (agg_fn, _) in aggregates.items()
            }

        df = self.rows.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        if not self.block:
            return df.withColumns(aggregate_over(self._in_block))

        # Prepend a boundary row to each block that holds the aggregate of all preceding blocks.
        block_totals_df = df.groupBy(*self.keys, *self.block).agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
        )
        cross_block_window = Window.partitionBy(*self.keys).orderBy(*self.block)
        boundary_df = block_totals_df.withColumns(
            aggregate_over(
                cross_block_window.rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        running_cols = aggregate_over(self._in_block.orderBy("_own", *self.order))
        return (
            self._with_guests(df, boundary_df)
            .withColumns(running_cols)
            .where("_own")
            .drop("_own")
        )

    def _neighbours(self, offset: int, sources: Mapping[str, str]) -> DataFrame:
        def lag_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag(source, offset).over(window)
                for name, source in sources.items()
            }

        if not self.block:
            return self.rows.withColumns(lag_over(self._in_block))

        # Copy each block's last row to the next block (lag), or its first row to the previous one (lead).
        sort_cols = [name for name in self.order if name not in self.block]
        sort_key = col(*sort_cols) if len(sort_cols) == 1 else struct(*sort_cols)
        edge_fn, boundary_order = (
            (max_by, asc("_own")) if offset > 0 else (min_by, desc("_own"))
        )
        block_edges_df = self.rows.groupBy(*self.keys, *self.block).agg(
            *[
                edge_fn(source, sort_key).alias(source)
                for source in dict.fromkeys(sources.values())
            ]
        )
        cross_block_window = Window.partitionBy(*self.keys).orderBy(*self.block)
        boundary_df = block_edges_df.withColumns(
            {
                source: lag(source, offset).over(cross_block_window)
                for source in sources.values()
            }
        )
        lag_cols = lag_over(self._in_block.orderBy(boundary_order, *self.order))
        return (
            self._with_guests(self.rows, boundary_df)
            .withColumns(lag_cols)
            .where("_own")
            .drop("_own")
        )

    def _with_guests(self, df: DataFrame, boundary_df: DataFrame) -> DataFrame:
        """Union the data rows (`_own` is true) with the boundary rows (`_own` is false)."""
        combined_df = union_by_name(
            [
                df.withColumn("_own", lit(True)),
                boundary_df.withColumn("_own", lit(False)),
            ]
        )
        return repartition_by_size(combined_df, [*self.keys, *self.block], self.size)


def last_in_file_order(value: Column | str) -> Column:
    """Return an aggregate that takes `value` from the group's last record in source file order."""
    return max_by(value, struct(*FILE_ORDER))
