"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of a DataFrame that has not been executed yet."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle in the physical plan."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    ]
