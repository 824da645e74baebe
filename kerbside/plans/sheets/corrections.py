"""Apply late-arriving values to manually annotated hourly CSV files, preserving all other content.

Files are patched as text rather than parsed into a table and serialized again: the text is split at
cell boundaries, the target cells are replaced, and the parts are concatenated. This preserves quotes,
line endings, a byte order mark, unknown columns and even invalid UTF-8 bytes exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    decode,
    encode,
    explode_outer,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from kerbside.functions import cells
from kerbside.functions.numbers import format_decimal_comma
from kerbside.functions.text import trim_white_space
from kerbside.functions.times import floor_time, parse_time
from kerbside.operators.aggregation import compute_site_file_means
from kerbside.operators.checks import require_unique_key
from kerbside.operators.cleaning import get_valid_readings_with_nan
from kerbside.operators.columns import with_columns_computed_once
from kerbside.operators.sites import SiteBoxes
from kerbside.operators.skew import SkewAwareLookup
from kerbside.session import run_concurrently, get_shuffle_partitions
from kerbside.sources.folders import list_paths, extract_id_from_path
from kerbside.sources.named_files import publish_files, with_content
from kerbside.sources.releases import releasing
from kerbside.workspace import materialize

_HOUR_KEY = ["site_id", "datetime"]

# This encoding maps every byte to one character, so any file can be decoded and re-encoded losslessly.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class CorrectionReports:
    """The reports written by a correction run.

    `rows` holds the `path` and `corrected_cells` of each updated row, even if its values are unchanged.
    `rewritten` holds the `path` of each file whose bytes changed. `unplaced` holds the new values that
    matched no cell, with a `reason` of no_row or no_column.
    """

    rows: DataFrame
    rewritten: DataFrame
    unplaced: DataFrame


def compute_hourly_values(records: DataFrame, site_index: SiteBoxes) -> DataFrame:
    """Aggregate environment records by site, hour and `measure`, with the mean of file means as `value`."""
    file_means = compute_site_file_means(
        get_valid_readings_with_nan(records), site_index
    ).where(isnotnull("file_mean"))
    return file_means.groupBy(*_HOUR_KEY, "measure").agg(
        avg("file_mean").alias("value")
    )


def correct_files(folder: str, values: DataFrame, report_dir: str) -> CorrectionReports:
    """Update the `.csv` files under a folder in place with the output of `compute_hourly_values`.

    A file's site comes from a path segment such as `site_id=7` or `site_7`. In every row matching its
    site and hour, a value replaces the cell in the first column named after its measure, and is quoted
    if the old cell was. Rows that are too short are padded with empty cells.

    Only files for sites with new values are read, and only changed files are written, each atomically.
    An interrupted run can therefore be safely retried.
    """
    values = values.withColumn("cell", format_decimal_comma(col("value")))
    values = materialize(values.where(isnotnull("cell")))
    require_unique_key(values, [*_HOUR_KEY, "measure"], "the new values")
    updates = materialize(
        values.groupBy(*_HOUR_KEY).agg(
            _collect_map("measure", "cell").alias("new_cells")
        )
    )
    matched_rows = materialize(
        SkewAwareLookup(updates, _HOUR_KEY).join(_read_site_rows(folder, updates))
    )

    repartitioned = matched_rows.repartition(
        get_shuffle_partitions(matched_rows.sparkSession), "path"
    )
    updates_by_file = repartitioned.dropDuplicates(["path", "datetime"]).groupBy("path")
    files = _opened(
        updates_by_file.agg(_collect_map("datetime", "new_cells").alias("new_hours"))
    )
    files = with_columns_computed_once(
        files, corrected=encode(_corrected_text_expr(), _BYTE_PRESERVING_ENCODING)
    )
    changed = files.where(col("corrected") != col("content"))
    rewritten = publish_files(changed.select("path", col("corrected").alias("content")))

    applied = matched_rows.withColumn(
        "placed", array_intersect(map_keys("new_cells"), "header")
    )
    corrected_rows = applied.select(
        "path", *_HOUR_KEY, size("placed").alias("corrected_cells")
    )
    applied_by_hour = applied.groupBy(*_HOUR_KEY).agg(
        flatten(collect_set("placed")).alias("placed")
    )
    is_column_missing = ~array_contains("placed", col("measure"))
    reason = (
        when(isnull("placed"), "no_row")
        .when(is_column_missing, "no_column")
        .alias("reason")
    )
    value_status = values.join(applied_by_hour, _HOUR_KEY, "left").select(
        *_HOUR_KEY, "measure", "value", reason
    )
    reports = {
        "corrected_rows": corrected_rows,
        "rewritten_files": rewritten,
        "unplaced_values": value_status.where(isnotnull("reason")),
    }
    with releasing(values.sparkSession) as release:
        staging_dir = release.draft(report_dir, list(reports))
        writes = [
            partial(report.write.parquet, f"{staging_dir}/{name}")
            for name, report in reports.items()
        ]
        run_concurrently(values.sparkSession, *writes)
    return CorrectionReports(*reports.values())


def _read_site_rows(folder: str, sites: DataFrame) -> DataFrame:
    """Read the `path`, `header`, site and hour of each row in the given sites' files."""
    files = list_paths(sites.sparkSession, folder, "*.[cC][sS][vV]")
    files = files.withColumn("site_id", extract_id_from_path(col("path"), "site"))
    files = _opened(
        SkewAwareLookup(sites.select("site_id").distinct(), ["site_id"]).join(
            files, "left_semi"
        )
    )
    return files.select(
        "path", "header", "site_id", explode_outer("hours").alias("datetime")
    )


def _opened(files: DataFrame) -> DataFrame:
    """Add each file's `content`, its `records`, the names in its `header` and the `hours` of the records."""
    files = with_content(files).withColumn(
        "text", decode("content", _BYTE_PRESERVING_ENCODING)
    )
    files = with_columns_computed_once(files, records=cells.records(col("text")))
    files = with_columns_computed_once(
        files, header=cells.cell_texts(get("records", 0))
    )
    datetime_index = array_position("header", "datetime").cast("int") - 1
    times = transform(
        "records",
        lambda record: trim_white_space(get(cells.cell_texts(record), datetime_index)),
    )
    return with_columns_computed_once(
        files, hours=transform(times, lambda text: floor_time(parse_time(text)))
    )


def _corrected_text_expr() -> Column:
    def correct_record(record: Column, new_cells: Column) -> Column:
        def replace_cell(old_cell: Column, index: Column) -> Column:
            name = get("header", index)
            new_cell = when(
                array_position("header", name) == index + 1,
                try_element_at(new_cells, name),
            )
            quote = when(cells.is_quoted(old_cell), '"').otherwise("")
            return coalesce(concat(quote, new_cell, quote), old_cell, lit(""))

        max_position = array_max(
            transform(map_keys(new_cells), lambda name: array_position("header", name))
        )
        indices = sequence(lit(0), greatest(max_position.cast("int") - 1, lit(0)))
        line = array_join(
            zip_with(cells.split_raw_cells(record), indices, replace_cell),
            cells.SEPARATOR,
        )
        return when(new_cells.isNull(), record).otherwise(
            concat(line, cells.extract_line_ending(record))
        )

    new_cells = transform("hours", lambda hour: try_element_at("new_hours", hour))
    return concat_ws(
        "",
        cells.extract_preamble(col("text")),
        zip_with("records", new_cells, correct_record),
    )


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))
