"""Strict parsers for string columns in the raw layer.

Each function takes a column name and returns a SQL expression, so one definition serves both
DataFrames and stored views. Unparseable values become null and never fail a job. A plain cast would be
too lenient: it accepts `NaN` as a number, and `2026` or `2026-04-01 junk` as a date.
"""

from collections.abc import Sequence

_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

NUMBER_PATTERN = rf"\A *{_DECIMAL}(?:{_EXPONENT})? *\z"


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_rate(column: str, precision: int = 8, scale: int = 3) -> str:
    """Parse a string directly to a decimal, rounding ties away from zero. Returns null on overflow."""
    decimal_sql, zero_sql = (
        f"try_cast({operand} AS DECIMAL({precision},{scale}))"
        for operand in (column, "0")
    )
    # Rescaling 1e-999999999 as a decimal would take minutes, so skip the cast for values that underflow to zero.
    underflow_sql = f"abs(try_cast({column} AS DOUBLE)) < 1e-{scale + 1}"
    return (
        f"CASE WHEN {_full_match_sql(column, f' *{_DECIMAL} *')} THEN {decimal_sql} "
        f"WHEN {_full_match_sql(column, f' *{_DECIMAL}{_EXPONENT} *')} THEN IF({underflow_sql}, {zero_sql}, {decimal_sql}) END"
    )


def parse_date(column: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return f"CASE WHEN {_full_match_sql(column, _DATE)} THEN try_cast({column} AS DATE) END"


def is_year(column: str) -> str:
    """Check whether the value consists of one to nine digits, which excludes periods such as 2020Q1."""
    return _full_match_sql(column, " *[0-9]{1,9} *")


def year(column: str) -> str:
    """Parse the value as an integer if it satisfies `is_year`."""
    return f"CASE WHEN {is_year(column)} THEN try_cast({column} AS INT) END"


def parse_timestamp(column: str) -> str:
    """Parse a valid ISO timestamp with a `T` or space separator as TIMESTAMP_NTZ."""
    return f"CASE WHEN {_full_match_sql(column, f'{_DATE}[T ]{_TIME}')} THEN try_cast({column} AS TIMESTAMP_NTZ) END"


def shorten_name(column: str, prefixes: Sequence[str]) -> str:
    """Return the first matching prefix, or the original value if none matches."""
    cases = "".join(
        f"WHEN startswith({column}, {prefix}) THEN {prefix} "
        for prefix in map(_quote_literal, prefixes)
    )
    return f"CASE {cases}ELSE {column} END" if cases else column
