"""Strict RFC 4180 parsing of CSV records stored in a string column.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Each source
file has its own header and malformed records must be reported, so regexes are used instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so fields of any length match in constant stack space.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\r\n]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_UNQUOTED_RECORD = r'\A[^"\r\n]*+\z'


def split_record(text: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),"), 1)
    return F.when(text.rlike(_UNQUOTED_RECORD), F.split(text, ",")).when(
        text.rlike(_RECORD), fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field returned by :func:`split_record`."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_value(fields: Column, index: Column | int) -> Column:
    """Return the unquoted value at a zero-based index, or null if the index is out of bounds."""
    return unquote(F.get(fields, index))


def split_header(text: Column) -> Column:
    """Return a header's column names, or null if the header is null, empty or malformed."""
    return F.when(text != "", F.transform(split_record(text), unquote))
