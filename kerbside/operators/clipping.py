"""Sigma clipping: compute a mean after iteratively removing outliers until convergence."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    isnan,
    least,
    lit,
    pandas_udf,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from kerbside.operators.columns import union_by_name
from kerbside.operators.skew import (
    SkewSplit,
    SkewAwareLookup,
    split_skewed_groups,
    estimate_num_partitions,
)
from kerbside.workspace import materialize, materialize_as_files

# Added to the threshold so that floating-point error never clips a group of equal values.
_TOLERANCE = 1e-9

_STATS_SCHEMA = (
    "readings bigint, kept bigint, rounds int, raw_mean double, clipped_mean double"
)


def compute_sigma_clipped_means(
    df: DataFrame, keys: Sequence[str], value_col: str, sigma: float = 3.0
) -> DataFrame:
    """Compute `readings`, `kept`, `rounds`, `raw_mean` and `clipped_mean` for each group.

    Each iteration permanently removes values more than `sigma` sample standard deviations from the
    mean of the remaining values. `rounds` counts the iterations that removed at least one value.

    Each group is reduced to a histogram of distinct values, and one task runs all its iterations.
    Unskewed groups are aggregated after the shuffle, a bounded number of rows at a time. Skewed
    groups are pre-aggregated before it; sensor values are quantised, so those histograms are usually
    small too. Oversized histograms stay distributed and take one weighted aggregation per iteration.
    """
    values = materialize_as_files(df.select(*keys, col(value_col).alias("value")))
    row_split = split_skewed_groups(values.withColumn("count", lit(1)), keys)
    results = [_clip_unskewed_groups(row_split, keys, sigma)]
    if row_split.crowded is not None:
        histogram_split = split_skewed_groups(
            materialize(_build_histogram(row_split.crowded, keys)), keys
        )
        results.append(_clip_unskewed_groups(histogram_split, keys, sigma))
        if histogram_split.crowded is not None:
            results.append(
                _clip_distributed(materialize(histogram_split.crowded), keys, sigma)
            )
    return union_by_name(results)


def _build_histogram(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return value_counts.groupBy(*keys, "value").agg(F.sum("count").alias("count"))


def _clip_unskewed_groups(
    split: SkewSplit, keys: Sequence[str], sigma: float
) -> DataFrame:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def clip_group(values: np.ndarray, counts: np.ndarray) -> tuple:
        total_count = counts.sum()
        raw_mean = np.average(values, weights=counts)
        for iteration in count():
            inlier_count = counts.sum()
            mean = np.average(values, weights=counts)
            deviation = np.abs(values - mean)
            stddev = np.sqrt((counts * deviation**2).sum() / max(inlier_count - 1, 1))
            is_outlier = deviation > sigma * stddev + _TOLERANCE
            if not is_outlier.any():
                return total_count, inlier_count, iteration, raw_mean, mean
            values = values[~is_outlier]
            counts = counts[~is_outlier]

    def clip_batch(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(clip_group, values, counts))

    bins = sort_array(collect_list(struct("value", "count"))).alias("bins")
    stats = pandas_udf(clip_batch, _STATS_SCHEMA)("bins.value", "bins.count").alias(
        "figures"
    )
    partitions = estimate_num_partitions(
        split.ordinary.sparkSession, split.ordinary_rows
    )
    df = (
        split.ordinary.repartition(partitions, *keys)
        if partitions
        else split.ordinary.repartition(*keys)
    )
    histograms = _build_histogram(df, keys).groupBy(*keys).agg(bins)
    return histograms.select(*keys, stats).select(*keys, "figures.*")


def _clip_distributed(
    histogram: DataFrame, keys: Sequence[str], sigma: float
) -> DataFrame:
    # A group's remaining values always form one interval, so only its bounds need to be tracked.
    value = col("value")
    mean = col("clipped_mean")
    threshold = sigma * col("spread") + _TOLERANCE
    low, high = mean - threshold, mean + threshold
    has_outliers = ~isnan(low) & ((col("least") < low) | (col("greatest") > high))
    invariant_cols = [*keys, "readings", "raw_mean"]

    state = _compute_moments(histogram, keys)
    state = state.withColumns({"readings": col("kept"), "raw_mean": mean})
    results = []
    for iteration in count():
        state = materialize(state)
        converged_df = state.where(~has_outliers).select(
            *invariant_cols, "kept", "clipped_mean"
        )
        results.append(converged_df.withColumn("rounds", lit(iteration)))
        bounds = [
            greatest("least", low).alias("low"),
            least("greatest", high).alias("high"),
        ]
        intervals = SkewAwareLookup(
            state.where(has_outliers).select(*invariant_cols, *bounds), keys
        )
        if intervals.size_in_bytes == 0:
            return union_by_name(results)
        inliers = intervals.join(
            histogram, where=value.between(col("low"), col("high"))
        )
        state = _compute_moments(inliers, invariant_cols)


def _compute_moments(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's count, mean, sample standard deviation, minimum and maximum.

    These are returned as `kept`, `clipped_mean`, `spread`, `least` and `greatest`.

    Spark's variance is numerically stable but unweighted, so it is computed separately for each
    distinct weight (there are few) and then pooled.
    """
    weight = col("weight")
    partial_mean = col("centre")
    partials = histogram.groupBy(*keys, "count").agg(
        F.sum("count").alias("weight"),
        avg("value").alias("centre"),
        var_pop("value").alias("variance"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    w = Window.partitionBy(*keys)
    partials = partials.withColumn(
        "mean", F.sum(weight * partial_mean).over(w) / F.sum(weight).over(w)
    )
    sum_of_squares = F.sum(
        weight * (col("variance") + (partial_mean - col("mean")) ** 2)
    )
    return partials.groupBy(*keys).agg(
        F.sum(weight).alias("kept"),
        F.max("mean").alias("clipped_mean"),
        sqrt(sum_of_squares / greatest(F.sum(weight) - 1, lit(1))).alias("spread"),
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
    )
