"""Read and parse hourly CSV files exported from spreadsheets, each with its own header.

Spark's CSV reader applies one header to all files and does not preserve row numbers, so sheets are
represented as a table with one row per file. The hourly_sheets table stores each file's text in
`body`, with LF or CRLF line endings and every semicolon treated as a delimiter. Files read from storage
may contain quoted cells and are loaded as `lines`, an array of records. Both formats ignore empty lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.functions.cells import SEPARATOR, cell_texts, records
from kerbside.functions.numbers import parse_decimal_comma, to_count
from kerbside.model import CARS, ENVIRONMENT, MEASURES, TRAFFIC, TRAFFIC_COLUMNS
from kerbside.operators.columns import with_columns_computed_once
from kerbside.sources.folders import extract_id_from_path, read_files

# The columns following `datetime` for each kind of sheet, in standard order.
VALUE_COLUMNS = {ENVIRONMENT: MEASURES, TRAFFIC: TRAFFIC_COLUMNS}


def read_csv_files(
    spark: SparkSession, path: str, with_empty: bool = False
) -> DataFrame:
    """Return the `file_path` and `lines` of each UTF-8 CSV file at or under a path or glob pattern.

    Each file is read once, and `parse_sheet_rows` parses it with its own header in the same task. This
    avoids shuffling lines or merging schemas across files, so every file can have a different header.
    """
    files = read_files(spark, path, with_empty=with_empty)
    return with_columns_computed_once(files, lines=records(col("body"))).select(
        "file_path", "lines"
    )


def read_sheet_files(
    spark: SparkSession, path: str, kind: str, week_start: date
) -> DataFrame:
    """Read each CSV file at or under a path or glob pattern as one sheet.

    Files in a folder named `study_<number>` belong to that study; all others default to study 0.
    """
    return read_csv_files(spark, path, with_empty=True).select(
        xxhash64("file_path").alias("sheet_id"),
        coalesce(extract_id_from_path(col("file_path"), "study"), lit(0)).alias(
            "study_id"
        ),
        lit(week_start).alias("week_start"),
        lit(kind).alias("kind"),
        "lines",
    )


def parse_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Replace each sheet's content with `header`, an array of its column names."""
    return _with_header(sheets).drop("lines")


def parse_sheet_rows(
    sheets: DataFrame,
    columns: Sequence[str] = (),
    sheet_columns: Column | None = None,
    with_header: bool = False,
) -> DataFrame:
    """Explode each sheet into its data rows, preserving the sheet's metadata columns.

    Adds a 1-based `row_no`, the raw `datetime_text`, the numeric values of `columns`, and `extra_cells`,
    the name and cell for every other header position. Duplicate column names resolve to the first
    occurrence, and columns missing from the header are null. Short rows are padded with empty cells.

    `sheet_columns` is an array of the `columns` that apply to each sheet; the rest are treated as extras.
    `with_header` adds a row 0 to every sheet, even an empty one. `header` is non-null only in that row.
    """
    metadata_cols = [name for name in sheets.columns if name not in ("body", "lines")]
    requested_names = lit(["datetime", *columns])
    known_names = (
        requested_names
        if sheet_columns is None
        else array_prepend(sheet_columns, "datetime")
    )

    def get_header_index(name: Column) -> Column:
        return when(
            array_contains(known_names, name),
            array_position("header", name).cast("int") - 1,
        )

    header_fields = transform(
        "header", lambda name, index: struct(name.alias("name"), index.alias("at"))
    )
    indexed_sheets = with_columns_computed_once(
        _with_header(sheets),
        _at=transform(requested_names, get_header_index),
        _extras=F.filter(
            header_fields, lambda field: ~array_contains(known_names, field["name"])
        ),
    )
    exploded_lines = posexplode_outer("lines").alias("row", "line")
    lines = indexed_sheets.select(
        *metadata_cols, "header", "_at", "_extras", exploded_lines
    ).fillna({"row": 0})
    if not with_header:
        lines = lines.where(col("row") > 0)
    rows = with_columns_computed_once(lines, _cells=_split_cells(sheets, col("line")))

    def get_cell(index: Column) -> Column:
        return when(index >= 0, coalesce(get("_cells", index), lit("")))

    def build_extra_cell(field: Column) -> Column:
        return struct(field["name"].alias("name"), get_cell(field["at"]).alias("cell"))

    raw_rows = rows.select(
        *metadata_cols,
        col("row").cast("bigint").alias("row_no"),
        *[
            get_cell(col("_at")[i]).alias(name)
            for i, name in enumerate(["datetime_text", *columns])
        ],
        transform("_extras", build_extra_cell).alias("extra_cells"),
        when(col("row") == 0, col("header")).alias("header"),
    )
    parsed_rows = raw_rows.withColumns(
        {name: parse_decimal_comma(col(name)) for name in columns}
    )
    parsed_rows = (
        parsed_rows.withColumn(CARS, to_count(col(CARS)))
        if CARS in columns
        else parsed_rows
    )
    return parsed_rows if with_header else parsed_rows.drop("header")


def _with_header(sheets: DataFrame) -> DataFrame:
    df = sheets
    if "body" in sheets.columns:
        df = with_columns_computed_once(
            sheets, lines=array_remove(split("body", r"\r?\n"), "")
        ).drop("body")
    return df.withColumn(
        "header", coalesce(_split_cells(sheets, get("lines", 0)), array())
    )


def _split_cells(sheets: DataFrame, line: Column) -> Column:
    return split(line, SEPARATOR) if "body" in sheets.columns else cell_texts(line)
