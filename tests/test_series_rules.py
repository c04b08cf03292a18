"""Boundary and tie-breaking tests for the exchange rate time series transformations."""

from datetime import date
from decimal import Decimal

import pytest

from ratemill.analytics import macro_reports, rate_reports, rate_risk
from ratemill.operators.frames import create_local_frame
from ratemill.plans.rate_series import monthly_series, with_returns
from ratemill.quality.completeness import find_missing_months
from tests.support import (
    COUNTRY_ROWS,
    GDP,
    assert_rows,
    make_raw_indicator,
    make_raw_rate,
    table,
)


def month(index: int, first_year: int = 2020) -> date:
    return date(first_year + index // 12, index % 12 + 1, 1)


@pytest.fixture
def countries(spark):
    return table(spark, "countries", COUNTRY_ROWS[:2])


@pytest.fixture
def series(spark, countries):
    """Return a factory that builds an EGP series from consecutive monthly rates. None marks a missing month."""

    def build_series(*rates, first_year=2020):
        rows = [
            make_raw_rate("EGP", str(month(index, first_year)), rate)
            for index, rate in enumerate(rates)
        ]
        return monthly_series(table(spark, "exchange_rate_raw", rows), countries)

    return build_series


def test_monthly_series_deduplicates_by_latest_date_then_highest_rate(spark, countries):
    quotes = [("01", 99999.999), ("30", 2), ("30", 3), ("30", 3), ("31", 0.0004)]
    raw_df = table(
        spark,
        "exchange_rate_raw",
        [make_raw_rate("EGP", f"2020-01-{day}", rate) for day, rate in quotes],
    )
    assert_rows(
        monthly_series(raw_df, countries).select("rate", "candidates"),
        [(Decimal("3.000"), 4)],
    )


def test_monthly_change_is_null_when_previous_month_is_missing(series):
    changes_df = with_returns(series(10, 10, None, 20, 25)).select(
        "month_start", "monthly_change_pct"
    )
    assert_rows(
        changes_df,
        [(month(0), None), (month(1), 0.0), (month(3), None), (month(4), 25.0)],
    )


def test_peg_tolerance_is_half_a_percent_inclusive(series):
    rates = [*[200] * 11, 201, *[202.006] * 12, None, *[202.006] * 12]
    periods_df = rate_risk.find_peg_periods(series(*rates)).select(
        "start_month", "months", "ended_by"
    )
    assert_rows(
        periods_df,
        [
            (month(0), 12, "move"),
            (month(12), 12, "gap"),
            (month(25), 12, "end_of_data"),
        ],
    )


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ([3, 3, 9, 4, 3, 0.1, 0.3], (2 / 3, month(0), month(2), month(4))),
        ([5, 5, 4], (0.0, month(0), month(0), None)),
        (
            [99999.998, 99999.999, 99999.997, 99999.998],
            (1 / 99_999_998, month(2), month(3), None),
        ),
    ],
)
def test_max_drawdown_compares_exactly_and_breaks_ties_by_earliest_month(
    series, rates, expected
):
    assert_rows(
        rate_risk.compute_max_drawdown(series(*rates)).drop("country_code"), [expected]
    )


def test_spike_requires_over_threefold_deviation_from_median_of_at_least_four_rates(
    series,
):
    rates = [3, 3, 9, 3, 3, 1, 3, 3, 9.001, 3, 3, 0.999, 3, None, None, None, 3, 30, 3]
    spikes_df = (
        rate_risk.with_spike_flag(series(*rates))
        .filter("is_spike")
        .select("month_start")
    )
    assert_rows(spikes_df, [(month(8),), (month(11),)])


def test_ewma_volatility_is_numerically_stable_at_max_series_length(series):
    last_df = rate_risk.compute_ewma_volatility(
        series(*[1, 2] * 1206, first_year=1900)
    ).filter("return_number = 2411")
    assert_rows(last_df.select("volatility"), [(12**0.5 * 0.6931471805599453,)])


def test_missing_months_are_forward_filled_and_reported(series, countries):
    sparse_df = series(1, None, None, 4)
    filled_df = rate_reports.forward_fill_rates(sparse_df).select(
        "source_month", "months_carried"
    )
    assert_rows(filled_df, [(month(0), 0), (month(0), 1), (month(0), 2), (month(3), 0)])
    expected_gaps = [
        ("EGY", "EGP", month(1), month(2), 2, False),
        ("SAU", "SAR", month(0), month(3), 4, True),
    ]
    assert_rows(find_missing_months(sparse_df, countries), expected_gaps)


def test_top_movers_breaks_ties_by_country_code_and_excludes_zero_change(spark):
    rows = [
        (code, 2020, Decimal(change_pct))
        for code, change_pct in zip("BAaCD", (5, 5, 5, -1, 0))
    ]
    df = create_local_frame(
        spark, rows, "country_code string, year int, depreciation_pct decimal(16,4)"
    )
    movers_df = rate_reports.get_top_movers(df, count=2).select(
        "direction", "position", "country_code"
    )
    assert_rows(
        movers_df,
        [("weakened", 1, "A"), ("weakened", 2, "B"), ("strengthened", 1, "C")],
    )


def test_as_of_join_uses_only_indicators_loaded_at_or_before_month_start(spark, series):
    loads = [
        (2018, 1.0, "2020-02-01T00:00:00"),
        (2019, 2.0, "2020-02-01T00:00:00.000001"),
        (2018, 9.0, "2020-03-15T00:00:00"),
        (2019, 1.5, "2020-04-15T00:00:00"),
        (2020, 7.0, "unknown"),
    ]
    raw_df = table(
        spark,
        "indicator_raw",
        [make_raw_indicator("EGY", GDP, *load) for load in loads],
    )
    gdp_df = macro_reports.join_indicators_as_of(series(1, 1, 1, 1, 1), raw_df).select(
        "month_start", "gdp_year", "gdp"
    )
    expected = [(None, None), (2018, 1.0), (2019, 2.0), (2019, 2.0), (2019, 1.5)]
    assert_rows(
        gdp_df, [(month(index), *value) for index, value in enumerate(expected)]
    )
