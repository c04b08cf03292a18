"""Validate and parse staged CSV load files. Each input row holds the full text of one file."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    length,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from ratemill import schemas
from ratemill.functions import csv_text
from ratemill.functions.numbers import parse_finite_number
from ratemill.operators.frames import union_all, with_column_computed_once

FILE_COLUMNS = ("file_id", "file_name", "target_table", "staged_at")


def _has_duplicate_rate_key(records: Column) -> Column:
    def build_key(record: Column) -> Column:
        currency = record["country_currency_code"]
        return concat(
            length(currency).cast("string"), lit(":"), currency, record["date"]
        )

    keys = array_compact(transform(records, build_key))
    return size(array_distinct(keys)) < size(keys)


def _has_invalid_value(records: Column) -> Column:
    return exists(
        records,
        lambda record: record["value"].isNotNull()
        & parse_finite_number(record["value"]).isNull(),
    )


@dataclass(frozen=True)
class _ContentRule:
    """A table-specific validation rule that rejects a well-formed file based on its content."""

    verdict: str
    applies: Callable[[Column], Column]


_CONTENT_RULES = {
    "exchange_rate_raw": _ContentRule("duplicate_key", _has_duplicate_rate_key),
    "indicator_raw": _ContentRule("bad_value", _has_invalid_value),
}


def parse_files(files: DataFrame, target_table: str) -> DataFrame:
    """Parse the files staged for one table, adding a `verdict` and, for valid files, their `records`."""
    rule = _CONTENT_RULES[target_table]
    columns = StructType.fromDDL(schemas.INPUTS[target_table]).names
    text = col("csv_text")
    records = col("records")
    record_structs = transform(
        csv_text.parse_records(text, len(columns)),
        lambda fields: struct(
            *(fields[index].alias(column) for index, column in enumerate(columns))
        ),
    )
    verdict = (
        when(text.isNull(), "unreadable")
        .when(csv_text.has_no_records(text), "empty")
        .when(records.isNull(), "malformed")
        .when(rule.applies(records), rule.verdict)
        .otherwise("ok")
    )
    files = files.filter(col("target_table") == target_table)
    parsed = with_column_computed_once(
        files,
        "records",
        when(csv_text.is_well_formed(text, len(columns)), record_structs),
    )
    validated = with_column_computed_once(parsed, "verdict", verdict)
    return validated.withColumn("records", when(col("verdict") == "ok", records)).drop(
        "csv_text"
    )


def find_unknown_table_files(files: DataFrame) -> DataFrame:
    """Return the files that target neither raw table, with `verdict` set to `unknown_target`."""
    return files.filter(~col("target_table").isin(*_CONTENT_RULES)).selectExpr(
        *FILE_COLUMNS, "'unknown_target' AS verdict"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return every staged file with its `verdict` and the number of `records` it would load."""
    record_count = coalesce(array_size("records"), lit(0)).cast("long").alias("records")
    validated = [
        parse_files(files, table).select(*FILE_COLUMNS, "verdict", record_count)
        for table in _CONTENT_RULES
    ]
    return union_all(
        [*validated, find_unknown_table_files(files).selectExpr("*", "0L AS records")]
    )
