"""Strict parsing of an entire CSV file stored in a string column.

Spark's CSV reader works on paths and silently repairs malformed quoting. A load file must instead be
accepted or rejected as a whole, so the format is defined here with regular expressions.
All quantifiers are possessive, which keeps matching time linear and stack depth constant for any input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    transform,
    when,
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_BLANK_LINES = r"(?:\r?\n)*+"
_HEADER = rf"\A[^\n]*+{_BLANK_LINES}"


def _record_pattern(num_fields: int) -> str:
    return (
        rf"(?!\z)({_FIELD}(?:,{_FIELD}){{{num_fields - 1}}})(?=\r?\n|\z){_BLANK_LINES}"
    )


def has_no_records(text: Column) -> Column:
    """Check whether the file contains only a header and optional empty lines."""
    return text.rlike(rf"{_HEADER}\z")


def is_well_formed(text: Column, num_fields: int) -> Column:
    """Check whether every quoted field ends at its closing quote and every record has `num_fields` fields."""
    return text.rlike(rf"{_HEADER}(?:{_record_pattern(num_fields)})*+\z")


def _parse_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_fields(record: Column) -> Column:
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return transform(fields, _parse_field)


def parse_records(text: Column, num_fields: int) -> Column:
    """Parse the records of a well-formed file into arrays of untrimmed fields. Empty fields become null."""
    records = regexp_extract_all(
        text, lit(rf"(?:{_HEADER}|(?!\A)\G){_record_pattern(num_fields)}")
    )
    return transform(records, _parse_fields)
