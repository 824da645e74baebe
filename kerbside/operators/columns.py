"""Column and schema utilities for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct
from pyspark.sql.types import StructType

from kerbside.functions.text import quoted_col


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every downstream filter on it. It does not inline
    through a generator, so the columns are wrapped in one that yields a single row. Filters on the
    other columns are still pushed down to the scan.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", inline(array(struct(*fields))))


def is_complete(*required_cols: str) -> Column:
    """Return whether all given columns are non-null. Zero, NaN and empty strings count as values."""
    return reduce(lambda a, b: a & b, [col(name).isNotNull() for name in required_cols])


def drop_incomplete(df: DataFrame, *required_cols: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this keeps NaN."""
    return df.where(is_complete(*required_cols))


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast and order columns to match `schema`, adding missing ones as null and keeping extras last."""
    target_schema = StructType.fromDDL(schema)
    input_cols = df.columns
    schema_cols = [
        (quoted_col(field.name) if field.name in input_cols else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in target_schema
    ]
    return df.select(
        *schema_cols,
        *[quoted_col(name) for name in input_cols if name not in target_schema.names],
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def cross_join_values(
    df: DataFrame, output_col: str, values: Sequence[object]
) -> DataFrame:
    """Cross join with a small list of literal values, stored in `output_col`."""
    return df.withColumn(output_col, explode(lit(list(values))))
