"""Test flattening of provider API responses. All responses, including malformed ones, are synthetic."""

from decimal import Decimal

from ratemill.plans.marts import yearly_averages
from ratemill.sources.indicator_replies import (
    indicator_rows,
    find_missing_pages,
    parse_indicator_replies,
)
from ratemill.sources.rate_replies import (
    latest_rates,
    parse_rate_replies,
    rate_rows,
    with_country_name,
)
from tests.support import (
    COUNTRY_ROWS,
    GDP,
    assert_rows,
    make_indicator_response,
    make_observation,
    make_rate_response,
    table,
)


def rates(spark, *responses):
    return parse_rate_replies(table(spark, "fx_responses", responses))


def indicators(spark, *responses):
    return parse_indicator_replies(table(spark, "indicator_responses", responses))


def test_rate_responses_aggregate_to_yearly_averages(spark):
    april_response = make_rate_response(
        1, "2026-04-17", {"EGP": 50.1235, "SAR": 3.75, "AED": 3.6725, "KWD": 0.3065}
    )
    may_response = make_rate_response(
        2, "2026-05-01", {"EGP": 50.1254, "SAR": None, "XXX": 2}
    )
    countries_df = table(spark, "countries", COUNTRY_ROWS)
    raw_df = with_country_name(
        rate_rows(rates(spark, april_response, may_response)), countries_df
    )
    expected_means = {
        "EGY": "50.125",
        "SAU": "3.750",
        "ARE": "3.673",
        "KWT": "0.307",
        None: "2.000",
    }
    assert_rows(
        yearly_averages(raw_df, countries_df),
        [(code, Decimal(mean), 2026) for code, mean in expected_means.items()],
    )


def test_rates_preserve_precision_and_keep_last_value_for_duplicate_key(spark):
    body = '{"timestamp": 1730437200.0, "rates": {"A": 1, "B": 3.67249999999999999999, "A": 4.70e+1, "C": "N/A"}}'
    rates_df = rate_rows(rates(spark, make_rate_response(1, "2026-04-17", body))).drop(
        "fetched_at", "response_id", "source"
    )
    entries = [("A", "4.70e+1"), ("B", "3.67249999999999999999"), ("C", "N/A")]
    assert_rows(rates_df, [(*entry, "1730437200.0", "2026-04-01") for entry in entries])


def test_large_response_with_duplicate_key_is_fully_parsed(spark):
    entries = ", ".join(f'"C{index}": {index}' for index in range(100_000))
    rates_df = rate_rows(
        rates(
            spark,
            make_rate_response(
                1, "2026-04-01", f'{{"timestamp": 1, "rates": {{"C7": 0, {entries}}}}}'
            ),
        )
    )
    actual_df = rates_df.select("country_currency_code", "usd_exchange_rate")
    assert_rows(actual_df, [(f"C{index}", str(index)) for index in range(100_000)])


def test_latest_rates_keeps_last_fetched_value_even_if_null(spark):
    parsed_df = rates(
        spark,
        make_rate_response(
            9, "2026-04-01", {"EGP": 1, "SAR": 1}, fetched="2026-04-01T00:00"
        ),
        make_rate_response(2, "2026-04-30", {"EGP": None}, fetched="2026-05-01T00:00"),
        make_rate_response(1, "2026-04-30", {"EGP": 3}, fetched="2026-05-01T00:00"),
        make_rate_response(
            3, "2026-04-30", {"EGP": 4}, fetched="2026-06-01T00:00", status=500
        ),
    )
    assert_rows(
        latest_rates(parsed_df).select("response_id", "usd_exchange_rate"),
        [(2, None), (9, "1")],
    )


def test_rate_response_classification(spark):
    cases = [
        ("transport_error", None, None),
        ("http_error", 500, {"EGP": 1}),
        ("not_json", 200, '{"timestamp": 1, "rates": {"EGP": 1}'),
        ("invalid", 200, '{"timestamp": 1}'),
        ("invalid", 200, '{"rates": {"EGP": 1}}'),
        ("no_data", 200, '{"rates": {}}'),
        ("ok", 304, {"EGP": 1}),
    ]
    responses = [
        make_rate_response(index, "2026-01-01", body, status=status)
        for index, (_, status, body) in enumerate(cases)
    ]
    assert_rows(
        rates(spark, *responses).select("response_id", "verdict"),
        enumerate(case[0] for case in cases),
    )


def test_only_observations_with_missing_values_are_dropped(spark):
    observation_without_value = {"date": "2019"}
    observations = [
        observation_without_value,
        make_observation(2020, None),
        make_observation(2021, 0),
        make_observation(2022, "-3.5", country=""),
    ]
    actual_df = indicator_rows(
        indicators(
            spark,
            make_indicator_response(
                1, [*observations, make_observation(2023, 476747720364.742)]
            ),
        )
    )
    expected = [
        ("EGY", "2021", 0.0),
        (None, "2022", -3.5),
        ("EGY", "2023", 476747720364.742),
    ]
    assert (
        sorted(
            map(tuple, actual_df.select("country_code", "year", "value").collect()),
            key=lambda row: row[1],
        )
        == expected
    )


def test_one_invalid_observation_rejects_entire_response(spark):
    valid_observation = make_observation(2020, 1.5)
    invalid_overrides = [
        {"value": "n.a."},
        {"value": ""},
        {"value": "1e999"},
        {"value": [1]},
        {"country": None},
        {"date": None},
    ]
    parsed_df = indicators(
        spark,
        *(
            make_indicator_response(
                1, [valid_observation, valid_observation | override]
            )
            for override in invalid_overrides
        ),
    )
    assert_rows(
        parsed_df.select("verdict", "row_count", "failed"),
        [("invalid", 0, True)] * len(invalid_overrides),
    )
    assert indicator_rows(parsed_df).isEmpty()


def test_retried_pages_are_counted_once(spark):
    observations = [make_observation(2020, 1)]
    responses = [
        make_indicator_response(index, observations, request=7, page=page, pages=4)
        for index, page in enumerate([1, 3, 3, 9])
    ]
    responses.append(make_indicator_response(5, "<html>", request=7, page=2))
    assert_rows(
        find_missing_pages(table(spark, "indicator_responses", responses)),
        [(7, "EGY", GDP, 4, [2, 4])],
    )
