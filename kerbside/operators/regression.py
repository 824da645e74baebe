"""Least-squares regression and correlation matrices from single-pass, mergeable aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    posexplode,
    regr_sxy,
    try_divide,
    when,
    zeroifnull,
)

from kerbside.functions.statistics import has_multiple_values
from kerbside.operators.columns import with_columns_computed_once, drop_incomplete

# A predictor is collinear if the others leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10

_TARGET = "_target"


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    target: Column,
    predictors: Mapping[str, Column],
    ridge: float = 0.0,
) -> DataFrame:
    """Fit one linear model per group, ignoring rows with a null target or predictor.

    Returns `observations`, `intercept`, a coefficient column per predictor and `r_squared`.
    Groups without a unique solution are dropped; a `ridge` penalty makes every solution unique.

    Only covariances are shuffled, so groups can be of any size. The normal equations are then
    solved by Gauss-Jordan elimination in column expressions, which suits a handful of predictors.
    """
    names = [*predictors, _TARGET]
    num_columns = len(names)
    target_idx = len(predictors)
    values = [
        value.cast("double").alias(n)
        for n, value in zip(names, [*predictors.values(), target])
    ]
    pairs = list(combinations_with_replacement(range(num_columns), 2))
    stats_df = (
        drop_incomplete(df.select(*keys, *values), *names)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("observations"),
            *[avg(name).alias(f"mean{i}") for i, name in enumerate(names)],
            *[
                has_multiple_values(name).alias(f"varies{i}")
                for i, name in enumerate(names)
            ],
            *[regr_sxy(names[i], names[j]).alias(f"s{i}_{j}") for i, j in pairs],
        )
    )

    def get_scatter_entry(i: int, j: int) -> Column:
        penalty = ridge if i == j < target_idx else 0.0
        both_vary = col(f"varies{i}") & col(f"varies{j}")
        return (
            when(both_vary, col(f"s{min(i, j)}_{max(i, j)}")).otherwise(0.0) + penalty
        )

    matrix = {
        (i, j): get_scatter_entry(i, j)
        for i in range(num_columns)
        for j in range(num_columns)
    }
    for k in range(target_idx):
        pivot = when(
            matrix[k, k] > _COLLINEARITY_TOLERANCE * get_scatter_entry(k, k),
            matrix[k, k],
        )
        reduced = {
            (i, j): (
                matrix[k, j] / pivot
                if i == k
                else entry - matrix[i, k] * matrix[k, j] / pivot
            )
            for (i, j), entry in matrix.items()
            if j > k
        }
        stats_df = with_columns_computed_once(
            stats_df, **{f"m{k}_{i}_{j}": entry for (i, j), entry in reduced.items()}
        )
        matrix = {(i, j): col(f"m{k}_{i}_{j}") for i, j in reduced}

    slopes = [matrix[i, target_idx] for i in range(target_idx)]
    intercept = col(f"mean{target_idx}") - sum(
        slope * col(f"mean{i}") for i, slope in enumerate(slopes)
    )
    return stats_df.where(intercept.isNotNull()).select(
        *keys,
        "observations",
        intercept.alias("intercept"),
        *[slope.alias(name) for name, slope in zip(predictors, slopes)],
        (
            1
            - try_divide(
                matrix[target_idx, target_idx],
                get_scatter_entry(target_idx, target_idx),
            )
        ).alias("r_squared"),
    )


@dataclass(frozen=True)
class Moments:
    """A table's row count, column means and scatter matrix (sums of centred cross-products)."""

    count: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[Column]) -> Moments:
        """Compute the moments of a few non-null columns, aggregating one matrix row per column."""
        num_columns = len(columns)
        element = col("own")
        values = col("values")
        vectors_df = with_columns_computed_once(
            df, values=array(*[column.cast("double") for column in columns])
        )
        cross_products = array(
            *[regr_sxy(element, values[j]) for j in range(num_columns)]
        )
        per_column = vectors_df.select(
            values, posexplode(values).alias("i", "own")
        ).groupBy("i")
        column_stats = sorted(
            per_column.agg(
                F.count("*"), avg(element), has_multiple_values(element), cross_products
            ).collect()
        )
        if not column_stats:
            return cls(0, np.zeros(num_columns), np.zeros((num_columns, num_columns)))
        _, counts, means, has_variance, scatter = zip(*column_stats)
        return cls(
            counts[0],
            np.array(means),
            np.array(scatter) * np.outer(has_variance, has_variance),
        )

    def correlations(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN for constant columns."""
        norms = np.sqrt(np.diag(self.scatter))
        norms = np.where(norms > 0, norms, np.nan)
        return self.scatter / np.outer(norms, norms)


def fit_pooled(df: DataFrame, target: Column, predictors: Sequence[Column]) -> Column:
    """Fit one lightly regularised ridge model to all rows and return its prediction expression.

    Predictors should be centred, since nulls are imputed as 0. If there are no training rows,
    the prediction is 0.
    """
    imputed = [zeroifnull(value) for value in predictors]
    moments = Moments.of(df.where(target.isNotNull()), [*imputed, target])
    slopes = np.linalg.solve(
        moments.scatter[:-1, :-1] + np.eye(len(imputed)), moments.scatter[:-1, -1]
    )
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return float(intercept) + sum(
        float(slope) * value for slope, value in zip(slopes, imputed)
    )
