from decimal import Decimal

import pytest

from ratemill.operators.frames import create_local_frame
from ratemill.quality.checks import (
    AcceptedValues,
    Between,
    MatchesDateFormat,
    Unique,
    all_passed,
    check_report,
    violations,
)
from ratemill.quality.suites import (
    RATE_CHECKS,
    date_format_report,
    fx_quality_violations,
)
from tests.support import (
    COUNTRY_ROWS,
    assert_matches_reference,
    assert_rows,
    collect_rows,
    table,
)

STAGED_SCHEMA = (
    "country_code string, country_name string, country_currency_code string, exchange_rate decimal(8,3), "
    "date string, year int, month int, day int"
)
VALID_ROWS = [
    ("EGY", "Egypt", "EGP", Decimal("50.124"), "2026-04-01", 2026, 4, 1),
    ("KWT", "Kuwait", "KWD", Decimal("0"), "2026-13-45", 1900, 12, 31),
]
# Rows that deliberately violate the data quality checks.
INVALID_ROWS = [
    (None, None, "XXX", Decimal("2"), "2026-05-01", 2026, 5, 1),
    ("USA", "Egypt, Rep.", "EGP", Decimal("-0.001"), "2026/04/01", 2101, 13, 0),
    (None,) * 8,
    ("QAT", "Qatar", "QAR", Decimal("3.64"), "2026-04-01\n", 2100, 1, 1),
]


@pytest.fixture
def countries(spark):
    return table(spark, "countries", COUNTRY_ROWS)


def test_bounds_are_inclusive_and_date_check_validates_format_only(spark, countries):
    assert all_passed(
        check_report(
            create_local_frame(spark, VALID_ROWS, STAGED_SCHEMA),
            RATE_CHECKS,
            countries=countries,
        )
    )


def test_every_check_fails_on_invalid_data_and_reports_violations(spark, countries):
    df = create_local_frame(spark, VALID_ROWS + INVALID_ROWS, STAGED_SCHEMA)
    report_df, violations_df = (
        run_checks(df, RATE_CHECKS, countries=countries)
        for run_checks in (check_report, violations)
    )
    assert_rows(report_df.select("status"), [("fail",)] * 16)
    assert_rows(
        report_df.drop("status"),
        collect_rows(violations_df.groupBy("column_name", "check_name").count()),
    )
    violations_per_row = [
        ("2026-05-01", 3),
        ("2026/04/01", 7),
        (None, 8),
        ("2026-04-01\n", 1),
    ]
    assert_rows(violations_df.groupBy("date").count(), violations_per_row)


def test_violations_match_reference_when_code_lists_exceed_broadcast_threshold(
    spark, folders, monkeypatch
):
    monkeypatch.setattr("ratemill.quality.checks.BROADCAST_LIST_BYTES", 0)
    assert_matches_reference(
        fx_quality_violations(spark, folders["awkward"]),
        folders["awkward"],
        "fx_quality_violations",
    )


def test_checks_apply_to_any_model(spark):
    df = create_local_frame(
        spark,
        [("a", 1), ("a", 1), ("A", 9), (None, 1), (None, 1), ("b", None)],
        "tag string, size int",
    )
    checks = [
        AcceptedValues("tag", ("a", "b")),
        Between("size", high=9),
        Unique("key", ("tag", "size")),
    ]
    expected = [
        ("tag", "accepted_values", 1, "fail"),
        ("size", "between", 0, "pass"),
        ("key", "unique", 1, "fail"),
    ]
    assert_rows(check_report(df, checks), expected)


def test_invalid_check_definitions_raise_before_reading_data():
    for define_check in (
        lambda: MatchesDateFormat("date", "%d.%m.%Y"),
        lambda: date_format_report(None, "date", ("%Y",)),
    ):
        with pytest.raises(ValueError, match="Date format"):
            define_check()
    with pytest.raises(ValueError, match="bound"):
        Between("year")
