"""Column expressions for parsing, formatting and rounding numbers.

Spark's cast is too permissive for sensor data: it accepts `1d`, `0x1p3` and `Infinity`. Each
parser therefore validates the format first and uses the cast only for conversion.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    btrim,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    substring,
    when,
)

from kerbside.functions.text import WHITE_SPACE

# Counts at or above this limit are device errors and approach the integer precision limit of a double.
COUNT_LIMIT = 1e15

_PADDING = f"[{WHITE_SPACE}]*+"
_INTEGER = r"[+-]?+\d++"
_DECIMAL = rf"[+-]?+(?=[.]?\d)\d*+[.]?+\d*+(?:[eE]{_INTEGER})?+"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{_PADDING}(?:{pattern}){_PADDING}\z")


def _is_safe_to_cast(text: Column) -> Column:
    """Return whether the cast alone can validate the text. This fast path skips the regex for most rows.

    True if the text starts with a digit, minus sign or decimal point, ends with a digit, and is not hex.
    """
    has_valid_start = text.between("-", ":")
    has_valid_end = substring(text, -1, 1).between("0", "9")
    return has_valid_start & has_valid_end & ~text.contains("x") & ~text.contains("X")


def _to_double(text: Column) -> Column:
    number = text.try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_measure(text: Column) -> Column:
    """Parse a finite decimal or a case-insensitive `NaN` as a double. Return null for any other text.

    NaN is distinguished from invalid input because it propagates to any mean that includes it,
    whereas invalid values are skipped.
    """
    return _to_double(
        when(
            _is_safe_to_cast(text) | _matches_pattern(text, f"{_DECIMAL}|(?i:nan)"),
            text,
        )
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a finite number in decimal-comma format. Return null for anything else, including `1.5`."""
    is_valid = (_is_safe_to_cast(text) & ~text.contains(".")) | _matches_pattern(
        text, _DECIMAL.replace("[.]", ",")
    )
    return _to_double(when(is_valid, replace(text, lit(","), lit("."))))


def format_decimal_comma(number: Column) -> Column:
    """Format a double with a decimal comma so that it round-trips. Return null if it is null or non-finite."""
    return replace(finite_or_null(number).cast("string"), lit("."), lit(","))


def parse_counter(literal: Column) -> Column:
    """Parse a count from a JSON literal: an unquoted number truncated toward zero, or a quoted integer."""
    is_valid = _is_safe_to_cast(literal) | _matches_pattern(
        literal, f'{_DECIMAL}|"{_PADDING}{_INTEGER}{_PADDING}"'
    )
    text = btrim(literal, lit(f'"{WHITE_SPACE}'))
    number = text.try_cast("double")
    # Casting to double rounds 12.99999999999999999 up, so truncate long literals using a decimal type
    # that overflows at COUNT_LIMIT.
    is_long_literal = (octet_length(literal) > 15) & F.abs(number).between(
        1, COUNT_LIMIT
    )
    decimal = regexp_replace(text, r"(\.\d)\d+\z", "$1").try_cast("decimal(38, 23)")
    count = when(is_long_literal, decimal.try_cast("bigint"))
    return when(
        is_valid, count.when(F.abs(number) < COUNT_LIMIT, number.try_cast("bigint"))
    )


def is_bare_integer(literal: Column) -> Column:
    """Return whether a JSON literal is an integer without quotes, a decimal point or an exponent."""
    return _matches_pattern(literal, _INTEGER)


def to_count(number: Column) -> Column:
    """Cast a double to a bigint count. Return null if it has a fractional part or is implausibly large."""
    return when(
        (number % 1 == 0) & (F.abs(number) < COUNT_LIMIT), number.try_cast("bigint")
    )


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, or null for null, NaN and infinite values."""
    return when(F.abs(number) < math.inf, number)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a non-null number to the range [low, high]."""
    return greatest(least(number, lit(high)), lit(low))


def round_half_even(mean: Column, scale: int) -> Column:
    """Round a computed mean to `scale` decimal places, with ties to even.

    The least significant bits of a mean depend on summation order. They are rounded off first
    so that tie-breaking does not depend on how the data was partitioned.
    """
    return bround(F.round(mean, scale + 6), scale)
