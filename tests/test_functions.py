"""Test scalar expressions against plain Python reference implementations. Malformed inputs are synthetic."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import array_size, col, expr, struct

from ratemill.functions import json_text, numbers, parsing, periods
from ratemill.operators.frames import create_local_frame
from tests.support import assert_rows, evaluate_expression


def batches_of(element_strategy):
    return st.lists(element_strategy, min_size=150, max_size=150)


def texts_from_fragments(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=8).map("".join)


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)


def expected_rate(text):
    try:
        rate = (
            round_half_up(Decimal(text), 3)
            if re.fullmatch("[-+.eE0-9 ]+", text)
            else None
        )
    except InvalidOperation:
        return None
    return rate if rate is not None and abs(rate) < 100_000 else None


@given(
    batches_of(
        texts_from_fragments(
            "0", "5", "49", "9995", "99999", ".", "-", "+", "e", " ", ","
        )
    )
)
@example(
    [
        "3.6725",
        "-3.6725",
        "1e-05",
        "99999.9995",
        "NaN",
        "5d",
        "1e-999999999",
        "0e99",
        "1e99999999999",
    ]
)
@example(["3.6724" + "9" * 60, "0" * 60 + "1.5", "5e-4", "4.9e-4", "1\n", "\t1", "١"])
def test_parse_rate_rounds_from_exact_decimal_value(spark, texts):
    assert evaluate_expression(spark, expr(parsing.parse_rate("text")), texts) == list(
        map(expected_rate, texts)
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-01",
        "2024",
        "2024-02-01 x",
        "2024-02-01\n",
        " 2024-02-01",
        None,
    ]
    assert evaluate_expression(spark, expr(parsing.parse_date("text")), texts) == [
        date(2024, 2, 29),
        *[None] * 7,
    ]


def test_year_parsing_accepts_only_digits(spark):
    texts = [
        " 2020 ",
        "020",
        "999999999",
        "1234567890",
        "2020.0",
        "2020Q1",
        "+2020",
        "",
        None,
    ]
    assert evaluate_expression(spark, expr(parsing.year("text")), texts) == [
        2020,
        20,
        999999999,
        *[None] * 6,
    ]


def test_parse_timestamp_accepts_only_valid_times_without_time_zone(spark):
    times = [
        "T02:30:00",
        " 02:30:00.5",
        "T24:00:00",
        "T02:30:60",
        "T02:30:00.1234567",
        "T02:30:00Z",
        "T02:30:00.",
        "",
    ]
    actual = evaluate_expression(
        spark,
        expr(parsing.parse_timestamp("text")),
        [f"2021-03-14{time}" for time in times],
    )
    assert actual == [
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 14, 2, 30, 0, 500_000),
        *[None] * 6,
    ]


def test_names_are_shortened_by_exact_prefix(spark):
    short_name = expr(parsing.shorten_name("text", ["Egypt", "Côte d'Or"]))
    names = ["Egypt, Rep.", "Côte d'Or East", "egypt, Rep.", " Egypt", None]
    assert evaluate_expression(spark, short_name, names) == [
        "Egypt",
        "Côte d'Or",
        "egypt, Rep.",
        " Egypt",
        None,
    ]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = col("text").cast("timestamp_ntz")
    parts = struct(
        periods.format_iso_timestamp(timestamp),
        periods.hour_start(timestamp),
        periods.epoch_seconds(timestamp),
    )
    [actual] = evaluate_expression(spark, parts, ["2021-03-14 02:30:00.25"])
    assert list(actual.values()) == [
        "2021-03-14T02:30:00.250000",
        datetime(2021, 3, 14, 2),
        Decimal("1615689000.25"),
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    cases = [
        ("100.249", 2),
        ("-100.249", 2),
        ("20011.000", 20_001),
        ("0", 3),
        (f"{99_999 * 10**14}.5", 10**14),
    ]
    df = create_local_frame(
        spark,
        [(Decimal(total), count) for total, count in cases],
        "total decimal(28,3), count long",
    )
    means_df = df.select("count", numbers.rounded_mean(col("total"), col("count")))
    assert_rows(
        means_df,
        [(count, round_half_up(Decimal(total) / count, 3)) for total, count in cases],
    )


@given(batches_of(st.tuples(st.integers(1, 99_999_999), st.integers(1, 99_999_999))))
@example([(2_000_001, 2_000_000), (1_999_999, 2_000_000), (99_999_999, 1), (5, 5)])
def test_rounded_percent_change_matches_decimal_arithmetic(spark, pairs):
    pairs = [(Decimal(new).scaleb(-3), Decimal(old).scaleb(-3)) for new, old in pairs]
    df = create_local_frame(spark, pairs, "new decimal(10,3), old decimal(10,3)")
    changes_df = df.select("*", numbers.rounded_percent_change(col("new"), col("old")))
    assert_rows(
        changes_df,
        [
            (new, old, round_half_up(100 * (new - old) / old, 4) + 0)
            for new, old in pairs
        ],
    )


def test_correlation_is_null_for_constant_column(spark):
    df = create_local_frame(
        spark,
        [(0.1, float(step), -2.0 * step) for step in range(7)],
        "peg double, x double, y double",
    )
    actual_df = df.agg(
        numbers.correlation(col("peg"), col("x")),
        numbers.correlation(col("x"), col("y")),
    )
    assert_rows(actual_df, [(None, -1.0)])


def strictly_loaded(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return None


@given(
    batches_of(
        texts_from_fragments(
            "[", "]", "{", "}", ",", " ", '"a"', '"a":', "1", "null", "[1]", '{"a":[]}'
        )
    )
)
@example(
    [
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "[NaN]",
        "['a']",
        "[01]",
        '["\n"]',
        "",
        " [ ] ",
        "5",
        "null",
        "[1]\x00",
    ]
)
def test_valid_json_requires_exactly_one_complete_value(spark, texts):
    values = list(map(strictly_loaded, texts))
    assert evaluate_expression(spark, json_text.is_valid_json(col("text")), texts) == [
        value is not None for value in values
    ]
    sizes = [
        len(value[0]) if value and isinstance(value[0], list) else None
        for value in values
    ]
    assert (
        evaluate_expression(
            spark, array_size(json_text.parse_array_elements(col("text"))), texts
        )
        == sizes
    )


def test_quote_numbers_preserves_strings(spark):
    text = r'{"a 1": [1.50, -2E+3, true, null], "say \"7\" \\": "8"}'
    [quoted] = evaluate_expression(spark, json_text.quote_numbers(col("text")), [text])
    assert json.loads(quoted) == json.loads(text, parse_float=str, parse_int=str)
