"""Numeric parsing for source strings. Malformed values become null and are never rounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_bigint(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, allowing a trailing ``.0`` as in ``12.0``."""
    return F.when(text.rlike(r"\A\d{1,18}(?:\.0)?\z"), _integer_part(text))


def parse_long(text: Column) -> Column:
    """Parse any signed 64-bit integer, allowing a trailing ``.0`` as in ``-12.0``."""
    return F.when(text.rlike(r"\A-?\d++(?:\.0)?\z"), _integer_part(text))


def parse_int(text: Column) -> Column:
    """Parse 1 to 9 digits as an int, allowing a trailing ``.0`` as in ``34.0``."""
    return parse_plain_int(strip_zero_fraction(text))


def parse_plain_int(text: Column) -> Column:
    """Parse 1 to 9 digits as an int, allowing no other characters."""
    return F.when(text.rlike(r"\A\d{1,9}\z"), text.try_cast("int"))


def parse_double(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return F.when(text.rlike(r"\A-?\d+(?:\.\d+)?\z"), text.try_cast("double"))


def strip_zero_fraction(text: Column) -> Column:
    """Remove the trailing ``.0`` that exporters append to integers in columns containing nulls."""
    return F.regexp_replace(text, r"\.0\z", "")


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that treats values equal to nine decimal places as ties.

    This keeps floating-point error from affecting rankings and is cheaper than decimal rounding.
    """
    return F.floor(value * 1e9 + 0.5)


def is_number(value: Column) -> Column:
    """Check whether a floating-point value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a floating-point value is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def _integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1).try_cast("bigint")
