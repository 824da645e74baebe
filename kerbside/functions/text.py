"""Column expressions for text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    pandas_udf,
    replace,
    translate,
    when,
)

WHITE_SPACE = " \t\r\n"


def trim_white_space(text: Column) -> Column:
    """Trim spaces, tabs and line breaks. By default, Spark's `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def fold_name(name: Column) -> Column:
    """Normalise a street name: apply NFC, lowercase it, replace ß with ss and remove whitespace.

    Spark has no built-in Unicode normalisation, so that step uses a pandas UDF. Apply this to
    distinct names rather than to every record.
    """
    normalise_nfc = pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    case_folded = replace(lower(normalise_nfc(name)), lit("ß"), lit("ss"))
    return translate(case_folded, WHITE_SPACE, "")
