"""Read and write CSV for German-locale spreadsheets: a header, semicolons and decimal commas."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    lit,
    replace,
    transform,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kerbside.functions.cells import SEPARATOR
from kerbside.functions.numbers import (
    format_decimal_comma,
    parse_decimal_comma,
    parse_measure,
    finite_or_null,
)
from kerbside.functions.text import quoted_col
from kerbside.functions.times import parse_time
from kerbside.operators.metrics import Gauge
from kerbside.sources.folders import NO_CHECKSUM_OPTIONS, literal, qualify_path
from kerbside.sources.named_files import write_file, write_files
from kerbside.sources.releases import releasing

EXTENT_FILE = "_extent.json"

_VERBATIM_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class CsvDialect:
    """The field separator and decimal mark (comma or point) of a CSV file."""

    separator: str = SEPARATOR
    decimal: str = ","

    def __post_init__(self) -> None:
        if self.decimal not in (",", ".") or self.decimal == self.separator:
            raise ValueError(
                "the decimal mark must be a comma or a point, and differ from the separator"
            )

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's CSV reader and writer."""
        return {"sep": self.separator, "encoding": "UTF-8", "escape": '"'}

    def to_cell(self, value: Column, data_type: DataType) -> Column:
        """Format a value as a string that round-trips; null if the value is missing."""
        if isinstance(data_type, DoubleType):
            return (
                format_decimal_comma(value)
                if self.decimal == ","
                else finite_or_null(value).cast("string")
            )
        return value.cast("string")

    def from_cell(self, cell: Column, data_type: DataType) -> Column:
        """Parse a cell as `data_type`; null if it cannot be parsed."""
        if isinstance(data_type, DoubleType):
            return (
                parse_decimal_comma(cell)
                if self.decimal == ","
                else finite_or_null(parse_measure(cell))
            )
        return (
            parse_time(cell)
            if isinstance(data_type, TimestampNTZType)
            else cell.try_cast(data_type)
        )

    def quoted(self, text: Column) -> Column:
        """Quote and escape a string if it contains a separator, a quote or a line break."""
        quoted_text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(
            text.rlike(f'["\r\n]|{re.escape(self.separator)}'), quoted_text
        ).otherwise(text)


def write_locale_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    series_keys: Sequence[str],
    dialect: CsvDialect = CsvDialect(),
    single_file: bool = False,
) -> str:
    """Write an hourly table to the CSV directory `name`, overwriting existing output, and return its path.

    In file name order, the rows of each series, such as a site, are contiguous and sorted by
    `datetime`. A series is split across files only at year boundaries, which bounds the output of
    one task. `single_file` writes everything in one task, so use it only for spreadsheet-sized
    tables. Missing values become empty cells. An interrupted write leaves the existing output
    intact. The sidecar `EXTENT_FILE` records the rows, bounds and nulls that were written.
    """
    partitioned = (
        df.repartition(1)
        if single_file
        else df.repartitionByRange(*series_keys, year("datetime"))
    )
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    cleaned = partitioned.withColumns(
        {column: finite_or_null(quoted_col(column)) for column in double_columns}
    )
    gauge = Gauge(cleaned.sortWithinPartitions(*series_keys, "datetime"), "datetime")
    cells = [
        dialect.to_cell(quoted_col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    with releasing(df.sparkSession) as release:
        staging_dir = f"{release.draft(output_dir, [name])}/{name}"
        writer = gauge.rows.select(*cells).write.options(
            **dialect.options, **_VERBATIM_OPTIONS, **NO_CHECKSUM_OPTIONS
        )
        writer.csv(staging_dir, header=True)
        write_file(f"{staging_dir}/{EXTENT_FILE}", gauge.extent().to_json())
    return f"{output_dir}/{name}"


def format_run_csv(runs: DataFrame, dialect: CsvDialect = CsvDialect()) -> Column:
    """Format each row's `hours` array, whose fields are numbers and timestamps, as CSV file content.

    An optional last field `extra_cells`, an array of `name` and `cell` structs, adds text columns, so each
    file has its own header. Extra cells are quoted where necessary and otherwise written unchanged.
    """
    field_types = {
        field.name: field.dataType
        for field in runs.schema["hours"].dataType.elementType
    }
    extra_cells_type = field_types.pop("extra_cells", None)

    def format_line(cells: Sequence[Column], hour: Column, extra_field: str) -> Column:
        extra_cells = (
            [transform(hour["extra_cells"][extra_field], dialect.quoted)]
            if extra_cells_type
            else []
        )
        return concat(
            array_join(concat(array(*cells), *extra_cells), dialect.separator, ""),
            lit("\n"),
        )

    def format_row(hour: Column) -> Column:
        return format_line(
            [dialect.to_cell(hour[name], dtype) for name, dtype in field_types.items()],
            hour,
            "cell",
        )

    header = format_line(
        [dialect.quoted(lit(name)) for name in field_types], get("hours", 0), "name"
    )
    return concat_ws("", header, transform("hours", format_row))


def run_file_path(
    folder: str, partition_by: Sequence[str], file_name: Column | str
) -> Column:
    """Build the path that `write_run_files` writes a row's file to."""
    partition_dirs = [
        concat(lit(f"{key}="), col(key).cast("string")) for key in partition_by
    ]
    return concat_ws("/", lit(folder), *partition_dirs, lit(file_name))


def write_run_files(
    runs: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    file_name: Column | str = "hourly.csv",
    dialect: CsvDialect = CsvDialect(),
) -> None:
    """Write the `format_run_csv` output of each row with non-null `hours` to its partition directory."""
    path = run_file_path(
        qualify_path(runs.sparkSession, folder), partition_by, file_name
    )
    runs_with_hours = runs.where(isnotnull("hours"))
    write_files(
        runs_with_hours.select(
            path.alias("path"), format_run_csv(runs, dialect).alias("content")
        )
    )


def read_locale_csv(
    spark: SparkSession, path: str, schema: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read CSV files whose header must match the schema; unparseable cells become null.

    Columns may also come from partition directories such as `site_id=7`. Cells are read as strings first,
    because Spark's reader parses `1,5` as null or 15. For files with arbitrary columns in any order,
    see `kerbside.sources.sheets`.
    """
    target_schema = StructType.fromDDL(schema)
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in target_schema]
    )
    reader = spark.read.options(
        **dialect.options, header=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(literal(path), string_schema).select(
        *[
            dialect.from_cell(quoted_col(field.name), field.dataType).alias(field.name)
            for field in target_schema
        ]
    )
