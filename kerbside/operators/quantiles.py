"""Approximate and exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, when

from kerbside.operators.series import OrderedSeries
from kerbside.operators.skew import SkewSplit, SkewAwareLookup
from kerbside.workspace import materialize


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's `readings` count and its quantiles, accurate to within `rank_error`.

    Sketches are built map-side and then merged, so only the sketches are shuffled.
    """
    sketch = percentile_approx(
        value_col, list(probabilities.values()), round(1 / rank_error)
    )
    aggregated_df = df.groupBy(*keys).agg(
        count(value_col).alias("readings"), sketch.alias("_found")
    )
    quantiles = [
        col("_found")[index].alias(name) for index, name in enumerate(probabilities)
    ]
    return aggregated_df.select(*keys, "readings", *quantiles)


def compute_weighted_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    weight: Column,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `total_weight` and its exact weighted quantiles.

    A quantile is the smallest value whose cumulative weight reaches that fraction of the total.
    Equal values are pre-aggregated before the shuffle, and high-cardinality groups are summed in
    blocks, so no task holds an entire large group.
    """
    histogram_df = materialize(
        df.groupBy(*keys, value.alias("_value")).agg(F.sum(weight).alias("_weight"))
    )
    totals_df = histogram_df.groupBy(*keys).agg(F.sum("_weight").alias("total_weight"))
    by_value = OrderedSeries.ordered_by(histogram_df, keys, ["_value"])
    cumulative_df = by_value.with_running(_reached=(F.sum, col("_weight"))).to_table()
    quantiles = [
        F.min(
            when(col("_reached") >= col("total_weight") * probability, col("_value"))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        SkewAwareLookup(totals_df, keys)
        .join(cumulative_df)
        .groupBy(*keys, "total_weight")
        .agg(*quantiles)
    )


def with_median_and_mad(
    split: SkewSplit, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each group's `group_size`, `median` and `mad` (median absolute deviation).

    Medians use the lower middle value, without interpolation. Non-skewed groups need one shuffle
    for all three statistics; skewed groups use `compute_weighted_quantiles`.
    """
    median_inputs = {
        "median": col(value_col),
        "mad": F.abs(col(value_col) - col("median")),
    }

    group_window = Window.partitionBy(*keys)
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _value)").over(
        group_window
    )
    non_skewed_df = split.ordinary.withColumn(
        "group_size", count("*").over(group_window)
    )
    for name, expr in median_inputs.items():
        non_skewed_df = (
            non_skewed_df.withColumn("_value", expr)
            .withColumn(name, median)
            .drop("_value")
        )
    if split.crowded is None:
        return non_skewed_df

    skewed_df = materialize(split.crowded)
    for name, expr in median_inputs.items():
        medians_df = compute_weighted_quantiles(
            skewed_df, keys, expr, lit(1), {name: 0.5}
        )
        medians_df = materialize(
            medians_df.withColumnRenamed("total_weight", "group_size")
        )
        skewed_df = SkewAwareLookup(medians_df, keys).join(skewed_df.drop("group_size"))
    return non_skewed_df.unionByName(skewed_df)
