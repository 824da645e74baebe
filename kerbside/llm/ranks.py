"""Assign row numbers within arbitrarily large groups without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from kerbside.operators.series import OrderedSeries
from kerbside.workspace import materialize


def with_rank(df: DataFrame, group_col: str, order_cols: Sequence[str]) -> DataFrame:
    """Add `rank`, the zero-based row number within each group. Nulls sort first; ties get distinct ranks.

    Rows are range-partitioned into roughly equal partitions, then numbered within each partition
    and offset by the group's row count in the preceding partitions.
    """
    # Range boundaries are sampled, so materialise both before and after repartitioning.
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    ranges = indexed.repartitionByRange(group_col, *order_cols, "_row").withColumn(
        "_range", spark_partition_id()
    )
    series = OrderedSeries(
        materialize(ranges), [group_col], [*order_cols, "_row"], ["_range"]
    )
    ranked = series.with_running(rank=(F.sum, lit(1))).to_table()
    return ranked.withColumn("rank", col("rank") - 1).drop("_row", "_range")
