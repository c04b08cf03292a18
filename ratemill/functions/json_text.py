"""Strict parsing of JSON stored in a string column.

`from_json` stops at the end of the first value and accepts single quotes and NaN, so on its own it
cannot distinguish a valid response from one with trailing content.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

from ratemill.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'


def decode(text: Column, schema: str) -> Column:
    """Parse text using `from_json` with its non-standard JSON extensions disabled."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def _wrap_with_checksum(text: Column) -> Column:
    """Build `[text,[checksum]]`. The checksum is the second element only if the text is exactly one JSON value."""
    return concat(lit("["), text, lit(",["), _checksum(text), lit("]]"))


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Never returns null."""
    parsed_checksum = get(decode(_wrap_with_checksum(text), "array<string>"), 1)
    return parsed_checksum.eqNullSafe(concat(lit("["), _checksum(text), lit("]")))


def parse_array_elements(text: Column) -> Column:
    """Return the elements of a valid JSON array as strings, or null for any other input."""
    parsed = decode(_wrap_with_checksum(text), "array<array<string>>")
    expected_checksum = array(_checksum(text))
    return let(
        parsed, lambda pair: when(get(pair, 1) == expected_checksum, get(pair, 0))
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in valid JSON so that parsing does not lose precision."""
    return regexp_replace(text, _STRING_OR_NUMBER, '"$1$2"')
