"""Parse ambiguous date columns that may be day-first or month-first.

The order is inferred once per file, because a per-row fallback would silently mix 8 September and
9 August in one table. Each window partition covers one file, which Spark loaded as a single
value, so partition size is bounded by file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    row_number,
    when,
)

from kerbside.functions.text import trim_white_space
from kerbside.functions.times import (
    DateOrder,
    floor_time,
    parse_dotted_time,
    parse_time,
)
from kerbside.operators.columns import with_columns_computed_once
from kerbside.operators.grid import TimeGrid

# Date order scoring: points per parsed row, a bonus per in-period row, and the score if nothing parses.
POINTS_PARSED = 1
POINTS_IN_PERIOD = 10
SCORE_NONE_PARSED = -10000

MAX_EXAMPLES = 5

_DAY_FIRST = DateOrder.DAY_FIRST.value
_MONTH_FIRST = DateOrder.MONTH_FIRST.value


def score_date_orders(
    df: DataFrame, keys: Sequence[str], grid: TimeGrid, files: DataFrame
) -> DataFrame:
    """Return each file's scores for both orders, its `best_order` and its parse failures (`unread_rows`)."""
    orders = (_DAY_FIRST, _MONTH_FIRST)
    scores = {f"{order}_score": F.sum(_row_score_expr(order, grid)) for order in orders}
    unparsed_counts = {f"{order}_unread": count_if(isnull(order)) for order in orders}
    aggs = [agg.alias(name) for name, agg in (scores | unparsed_counts).items()]
    scored_df = files.join(
        _parse_both_date_orders(df).groupBy(*keys).agg(*aggs), list(keys), "left"
    )
    is_day_first = col(f"{_DAY_FIRST}_score") >= col(f"{_MONTH_FIRST}_score")
    return (
        scored_df.fillna(SCORE_NONE_PARSED, list(scores))
        .fillna(0, list(unparsed_counts))
        .select(
            *keys,
            *scores,
            when(is_day_first, _DAY_FIRST).otherwise(_MONTH_FIRST).alias("best_order"),
            when(is_day_first, col(f"{_DAY_FIRST}_unread"))
            .otherwise(col(f"{_MONTH_FIRST}_unread"))
            .alias("unread_rows"),
        )
    )


def resolve_date_order(df: DataFrame, keys: Sequence[str], grid: TimeGrid) -> DataFrame:
    """Parse `datetime_text` using each file's highest-scoring order, preferring day-first on a tie.

    Adds `date_order` and `datetime`, which is floored to the grid's step, or null if unparseable.
    """
    day_first_score, month_first_score = (
        coalesce(_row_score_expr(order, grid), lit(0))
        for order in (_DAY_FIRST, _MONTH_FIRST)
    )
    score_diff = F.sum(day_first_score - month_first_score).over(
        Window.partitionBy(*keys)
    )
    timestamp = when(col("date_order") == _DAY_FIRST, col(_DAY_FIRST))
    return (
        _parse_both_date_orders(df)
        .withColumn(
            "date_order", when(score_diff >= 0, _DAY_FIRST).otherwise(_MONTH_FIRST)
        )
        .withColumn(
            "datetime", floor_time(timestamp.otherwise(col(_MONTH_FIRST)), grid.step)
        )
        .drop(_DAY_FIRST, _MONTH_FIRST)
    )


def normalize_time_key(df: DataFrame, order: DateOrder, grid: TimeGrid) -> DataFrame:
    """Add `datetime` like `resolve_date_order`, but using a known date order."""
    timestamp = floor_time(col(order.value), grid.step)
    return (
        _parse_both_date_orders(df)
        .withColumn("datetime", timestamp)
        .drop(_DAY_FIRST, _MONTH_FIRST)
    )


def get_invalid_date_examples(
    df: DataFrame, keys: Sequence[str], limit: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each file's first `limit` unparseable dates by `row_no`, with its total parse failure count."""
    file_window = Window.partitionBy(*keys)
    examples = df.where(isnull("datetime")).select(
        *keys,
        row_number().over(file_window.orderBy("row_no")).alias("example_no"),
        "row_no",
        trim_white_space(col("datetime_text")).alias("datetime_text"),
        count("*").over(file_window).alias("unread_rows"),
    )
    return examples.where(col("example_no") <= limit)


def _parse_both_date_orders(df: DataFrame) -> DataFrame:
    text = trim_white_space(col("datetime_text"))
    parsed_cols = {
        order.value: coalesce("_year_first", parse_dotted_time(text, order))
        for order in DateOrder
    }
    df = df.withColumn("_year_first", parse_time(text))
    return with_columns_computed_once(df, **parsed_cols).drop("_year_first")


def _row_score_expr(order: str, grid: TimeGrid) -> Column:
    """Return a row's contribution to a date order's score, or null if it does not parse in that order."""
    in_period = col(order).between(grid.start, grid.last).cast("int")
    return POINTS_PARSED + POINTS_IN_PERIOD * in_period
