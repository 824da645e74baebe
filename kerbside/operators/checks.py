"""Data quality checks across multiple time series.

A single aggregation produces one summary row per series, and each check is an expression on that
row. Checks can be output as a report, collected into an array of failures, or enforced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    size,
    struct,
    when,
)

from kerbside.operators.columns import is_complete
from kerbside.operators.grid import TimeGrid
from kerbside.sources.tables import publish_table
from kerbside.workspace import resolve_output_dir

# Maximum number of example rows in an error message, which also gives the path to all violations.
_MAX_ERROR_ROWS = 20


class DataQualityError(ValueError):
    """Raised when an enforced check fails. Any violating rows are in `offenders` and stored at `path`."""

    def __init__(
        self, message: str, offenders: DataFrame | None = None, path: str | None = None
    ) -> None:
        super().__init__(message)
        self.offenders = offenders
        self.path = path


@dataclass(frozen=True, eq=False)
class Check:
    """A metric computed from a summary row, and its expected value."""

    name: str
    observed: Column
    expected: int

    @property
    def passed(self) -> Column:
        """Whether the metric equals the expected value. False, not null, if the metric is null."""
        return self.observed.cast("bigint").eqNullSafe(self.expected)

    def failure(self) -> Column:
        """Return the failure message, or null if the check passes."""
        observed = coalesce(self.observed.cast("bigint").cast("string"), lit("unknown"))
        message = concat(
            lit(f"{self.name} is "), observed, lit(f", expected {self.expected}")
        )
        return when(~self.passed, message)


def summarize_time_coverage(
    df: DataFrame,
    keys: Sequence[str],
    owners: DataFrame | None = None,
    also: Iterable[Column] = (),
    time: str = "datetime",
) -> DataFrame:
    """Compute `row_count`, `timed_rows`, `hours`, `first_hour` and `last_hour` for each series.

    `also` adds extra aggregates. If `owners` is given, the result has exactly one row for each of
    its rows, including series without data.
    """
    summary = df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count(time).alias("timed_rows"),
        count_distinct(time).alias("hours"),
        F.min(time).alias("first_hour"),
        F.max(time).alias("last_hour"),
        *also,
    )
    if owners is None:
        return summary
    return owners.join(summary, list(keys), "left").fillna(
        0, ["row_count", "timed_rows", "hours"]
    )


def summarize_hour_arrays(
    df: DataFrame, keys: Sequence[str], columns: Iterable[str] = ()
) -> DataFrame:
    """Compute the `summarize_time_coverage` metrics and null counts from each row's `hours` array."""
    times = array_compact("hours.datetime")
    arrays_to_count = {
        "row_count": "hours",
        "timed_rows": times,
        "hours": array_distinct(times),
    }
    null_arrays = {
        name: F.filter(col("hours")[name], lambda value: value.isNull())
        for name in columns
    }
    return df.select(
        *keys,
        *[
            size(array).cast("bigint").alias(name)
            for name, array in arrays_to_count.items()
        ],
        array_min(times).alias("first_hour"),
        array_max(times).alias("last_hour"),
        *[
            size(array).cast("bigint").alias(f"{name}_nulls")
            for name, array in null_arrays.items()
        ],
    )


def null_count_aggs(columns: Iterable[str]) -> list[Column]:
    """Return aggregates that count each column's null and NaN values as `<column>_nulls`."""
    return [
        count_if(isnull(name) | isnan(name)).alias(f"{name}_nulls") for name in columns
    ]


def build_time_coverage_checks(grid: TimeGrid, prefix: str = "") -> list[Check]:
    """Build checks on `summarize_time_coverage` output that together verify one row per grid slot.

    Pass `prefix` if the summary's column names are prefixed.
    """
    row_count, timed_rows, distinct_hours, first_hour, last_hour = (
        col(prefix + name)
        for name in ("row_count", "timed_rows", "hours", "first_hour", "last_hour")
    )
    return [
        Check("not_empty", row_count > 0, 1),
        Check("row_count", row_count, grid.slots),
        Check("unread_dates", row_count - timed_rows, 0),
        Check("surplus_rows", timed_rows - distinct_hours, 0),
        Check("first_hour", grid.offset_of(first_hour), 0),
        Check("last_hour", grid.offset_of(last_hour), grid.slots - 1),
    ]


def build_check_report(
    summary: DataFrame, keys: Sequence[str], checks: Iterable[Check]
) -> DataFrame:
    """Return one row per series and check, with `check_name`, `observed`, `expected` and `passed`."""
    results = [
        struct(
            lit(check.name).alias("check_name"),
            check.observed.cast("bigint").alias("observed"),
            lit(check.expected).cast("bigint").alias("expected"),
            check.passed.alias("passed"),
        )
        for check in checks
    ]
    return summary.select(*keys, inline(F.array(*results)))


def failed_checks_expr(checks: Iterable[Check]) -> Column:
    """Return an array of failure messages for a summary row, empty if every check passes."""
    return array_compact(F.array(*[check.failure() for check in checks]))


def require_no_violations(violations: DataFrame, message: str) -> None:
    """If there are any `violations`, write them all out and raise a `DataQualityError` with the path."""
    if violations.isEmpty():
        return
    output_dir = resolve_output_dir(violations.sparkSession)
    violations = publish_table(violations, output_dir, "offenders")
    path = f"{output_dir}/offenders"
    examples = violations.orderBy(*violations.columns).take(_MAX_ERROR_ROWS)
    lines = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in examples
    ]
    header = f"{message} ({violations.count()}):"
    raise DataQualityError(
        "\n  ".join([header, *lines, f"all are stored in {path}"]), violations, path
    )


def require_checks_passed(report: DataFrame, dataset_name: str) -> None:
    """Raise a `DataQualityError` if a report from `build_check_report` contains failed checks."""
    require_no_violations(
        report.where(~col("passed")).drop("passed"), f"failed checks of {dataset_name}"
    )


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise a `DataQualityError` if a required column is missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise DataQualityError(
            f"{dataset_name} lacks the columns {', '.join(missing_cols)}"
        )


def require_unique_key(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise a `DataQualityError` if a key is null or duplicated."""
    counts = df.groupBy(*keys).count()
    violations = counts.where((col("count") > 1) | ~is_complete(*keys))
    require_no_violations(violations, f"null or repeated keys in {dataset_name}")
