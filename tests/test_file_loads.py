"""Tests of staged file loads against a character-by-character reference parser. The malformed files are synthetic."""

import math
import re

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from ratemill.functions import csv_text
from ratemill.jobs import file_loads
from ratemill.warehouse.tables import MERGED_RATE_FILES, RAW_INDICATORS, RAW_RATES
from tests.support import (
    assert_rows,
    evaluate_expression,
    make_raw_rate,
    collect_rows,
    run_sql,
    make_staged_file,
    stopped_while_overwriting,
    table,
)

COLUMN_COUNTS = {"exchange_rate_raw": 6, "indicator_raw": 7}


def read_field(text, pos):
    """Parse the CSV field at `pos` and return its value and the position after it. `text` must end in CRLF."""
    value = ""
    if text[pos] != '"':
        while not text.startswith((",", "\n", "\r\n"), pos):
            value, pos = value + text[pos], pos + 1
        return value, pos
    pos += 1
    while text[pos] != '"' or text[pos + 1] == '"':
        value = value + text[pos]
        pos = pos + (2 if text[pos] == '"' else 1)
    return value, pos + 1


def read_records(text, num_columns):
    """Parse CSV text into records, skipping the header. Return None if it is malformed."""
    text = text.partition("\n")[2] + "\r\n"
    pos = 0
    records = []
    while pos < len(text):
        if text.startswith(("\n", "\r\n"), pos):
            pos = text.index("\n", pos) + 1
            continue
        record = []
        while not record or text[pos] == ",":
            try:
                value, pos = read_field(text, pos + bool(record))
            except IndexError:
                return None
            record.append(value or None)
        if len(record) != num_columns or not text.startswith(("\n", "\r\n"), pos):
            return None
        records.append(record)
    return records


def is_number(text):
    try:
        return bool(re.fullmatch("[-+.eE0-9 ]+", text)) and math.isfinite(float(text))
    except ValueError:
        return False


def validate_file(target_table, text):
    if target_table not in COLUMN_COUNTS:
        return "unknown_target", []
    records = read_records(text, COLUMN_COUNTS[target_table])
    if not records:
        return "malformed" if records is None else "empty", []
    if target_table == "indicator_raw" and not all(
        record[5] is None or is_number(record[5]) for record in records
    ):
        return "bad_value", []
    keys = [(record[1], record[4]) for record in records if record[1] and record[4]]
    if target_table == "exchange_rate_raw" and len(set(keys)) < len(keys):
        return "duplicate_key", []
    return "ok", records


FILE_CONTENTS = st.lists(
    st.sampled_from(["a", " ", ",", ",", '"', '""', '"q"', "\n", "\r\n", "\r"]),
    max_size=9,
).map("".join)


@given(
    st.lists(
        FILE_CONTENTS.map("header\n".__add__) | FILE_CONTENTS,
        min_size=200,
        max_size=200,
    )
)
@example(
    [
        '"open header\na,b',
        "h\n\n\r\na,\n\n,b\n\n",
        'h\n"a\n\n","""",',
        "h\na,b\r",
        'h\na,"b"\r',
        "a,b",
        "",
    ]
)
def test_csv_parsing_matches_reference_parser(spark, texts):
    records_col = when(
        csv_text.is_well_formed(col("text"), 2), csv_text.parse_records(col("text"), 2)
    )
    assert evaluate_expression(spark, records_col, texts) == [
        read_records(text, 2) for text in texts
    ]


def test_large_files_and_long_fields_are_not_truncated(spark):
    texts = ["h\n" + 'a,"b""c"\r\n' * 100_000, 'h\nx,"' + 'y"",\n' * 100_000 + '"']
    records_col = when(
        csv_text.is_well_formed(col("text"), 2), csv_text.parse_records(col("text"), 2)
    )
    assert evaluate_expression(spark, records_col, texts) == [
        [["a", 'b"c']] * 100_000,
        [["x", 'y",\n' * 100_000]],
    ]


def test_file_validation_matches_reference(spark, folder):
    expected = []
    for file_id, _, target_table, _, text in collect_rows(
        run_sql(folder, "FROM staged_files")
    ):
        verdict, records = validate_file(target_table, text)
        expected.append((file_id, target_table, verdict, len(records)))
    assert_rows(file_loads.staged_file_validation(spark, folder), expected)


def test_single_pass_rate_load_matches_sequential_upserts(spark, folder):
    expected = [
        list(row) for row in collect_rows(run_sql(folder, "FROM exchange_rate_raw"))
    ]
    files = run_sql(
        folder,
        "FROM staged_files WHERE target_table = 'exchange_rate_raw' ORDER BY staged_at, file_id",
    )
    for text in files["csv_text"].to_pylist():
        for record in validate_file("exchange_rate_raw", text)[1]:
            matches = [
                row
                for row in expected
                if row[1] == record[1]
                and row[4] == record[4]
                and record[1]
                and record[4]
            ]
            for row in matches:
                row[1:] = record[1:]
            if not matches:
                expected.append(record)
    assert_rows(file_loads.fx_file_load(spark, folder), expected)


def test_each_distinct_indicator_file_is_appended(spark, folder):
    expected = collect_rows(run_sql(folder, "FROM indicator_raw"))
    files_query = "SELECT DISTINCT file_name, csv_text FROM staged_files WHERE target_table = 'indicator_raw'"
    for _, text in collect_rows(run_sql(folder, files_query)):
        for *leading_fields, value, retrieved_at in validate_file(
            "indicator_raw", text
        )[1]:
            expected.append((*leading_fields, value and float(value), retrieved_at))
    assert_rows(file_loads.indicator_file_load(spark, folder), expected)


def test_restart_loads_each_indicator_file_exactly_once(spark, warehouse, monkeypatch):
    first, second = (
        make_staged_file(year, "indicator_raw", f"EGY,Egypt,X,x,{year},1.5,now")
        for year in (2020, 2021)
    )
    files_df = table(
        spark,
        "staged_files",
        [first, second, make_staged_file(3, "indicator_raw", "too,few")],
    )
    file_loads.load_indicator_files(warehouse, table(spark, "staged_files", [first]))
    original_append = warehouse.append

    def fail_on_raw_append(target, *args):
        if target == RAW_INDICATORS:
            raise OSError("storage went away")
        return original_append(target, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", fail_on_raw_append)
        file_loads.load_indicator_files(warehouse, files_df)
    for _ in range(2):
        file_loads.load_indicator_files(warehouse, files_df)
    assert_rows(warehouse.read(RAW_INDICATORS).select("year"), [("2020",), ("2021",)])
    assert_rows(
        warehouse.read(file_loads.REJECTED_FILES).select("file_id", "verdict"),
        [(3, "malformed")],
    )


def test_rate_load_is_idempotent_for_null_keys_and_rejected_files(spark, warehouse):
    csv_by_id = {1: "Egypt,,1.5,1,2026-01-01,file", 2: "too,few"}
    files_df = table(
        spark,
        "staged_files",
        [
            make_staged_file(file_id, "exchange_rate_raw", text)
            for file_id, text in csv_by_id.items()
        ],
    )
    for _ in range(2):
        file_loads.load_rate_files(warehouse, files_df)
    assert_rows(
        warehouse.read(file_loads.REJECTED_FILES).select("file_id", "verdict"),
        [(2, "malformed")],
    )
    assert_rows(
        warehouse.read(RAW_RATES), [("Egypt", None, "1.5", "1", "2026-01-01", "file")]
    )


def test_late_arriving_file_sets_country_name_but_not_rate(spark, warehouse):
    warehouse.replace(
        RAW_RATES,
        table(
            spark,
            "exchange_rate_raw",
            [make_raw_rate("SAR", "2026-01-01", 1, "Stored")],
        ),
    )
    for month, rate in [(5, 55), (1, 11), (3, 33)]:
        records = "\n".join(
            f"Month {month},{currency},{rate},1,2026-01-01,file"
            for currency in ("EGP", "SAR")
        )
        staged_file = make_staged_file(
            month, "exchange_rate_raw", records, f"2026-0{month}-01T00:00"
        )
        file_loads.load_rate_files(
            warehouse, table(spark, "staged_files", [staged_file])
        )
    merged_df = warehouse.read(RAW_RATES).select("country_name", "usd_exchange_rate")
    assert_rows(merged_df, [("Month 1", "55"), ("Stored", "55")])


def test_crash_between_merge_and_recording_merged_files_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    files_df = table(
        spark,
        "staged_files",
        [make_staged_file(1, "exchange_rate_raw", "Egypt,,1.5,1,2026-01-01,file")],
    )
    with stopped_while_overwriting(monkeypatch, MERGED_RATE_FILES.name):
        file_loads.load_rate_files(warehouse, files_df)
    file_loads.load_rate_files(warehouse, files_df)
    assert_rows(
        warehouse.read(RAW_RATES), [("Egypt", None, "1.5", "1", "2026-01-01", "file")]
    )
