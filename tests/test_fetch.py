"""Tests of the fetch jobs with stubbed providers. No network is used; the API key and all responses are fake."""

import json
from datetime import date
from io import BytesIO
from urllib.error import HTTPError

import pytest

from ratemill.jobs import fetch
from ratemill.jobs.rate_refresh import upsert_rates
from ratemill.sources import requests, transports
from ratemill.sources.transports import HttpTransport, replay_transport
from ratemill.warehouse.tables import (
    LANDED_INDICATOR_RESPONSES,
    LANDED_RATE_RESPONSES,
    RAW_RATES,
)
from tests.support import (
    COUNTRY_ROWS,
    assert_rows,
    list_data_files,
    make_indicator_response,
    get_physical_plan,
    make_rate_response,
    make_raw_rate,
    table,
)

FAKE_API_KEY = "made-up/key"


@pytest.fixture
def countries(spark):
    return table(spark, "countries", COUNTRY_ROWS)


@pytest.fixture
def pauses(monkeypatch):
    sleep_calls = []
    monkeypatch.setattr(transports, "sleep", sleep_calls.append)
    monkeypatch.setattr(fetch, "sleep", sleep_calls.append)
    return sleep_calls


def test_every_currency_is_requested_once_per_month(countries, monkeypatch):
    monkeypatch.setattr(requests, "SYMBOLS_PER_REQUEST", 2)
    requests_df = requests.build_rate_requests(
        countries, date(2025, 12, 31), date(2026, 1, 2)
    )
    expected = [
        (month, row[2])
        for month in (date(2025, 12, 1), date(2026, 1, 1))
        for row in COUNTRY_ROWS
    ]
    assert_rows(requests_df.selectExpr("run_date", "explode(symbols)"), expected)
    assert (
        requests_df.select("request_id").distinct().count() == requests_df.count() > 2
    )


def test_all_indicators_are_requested_when_list_exceeds_chunk_size(
    spark, countries, monkeypatch
):
    monkeypatch.setattr(requests, "INDICATORS_PER_CHUNK", 3)
    indicators_df = table(
        spark, "indicators", [(code, "label") for code in "ABCDEFGHIJ"]
    )
    requests_df = requests.build_indicator_requests(
        countries, indicators_df, "run"
    ).select("country_code", "indicator_code")
    assert_rows(
        requests_df, [(row[0], code) for row in COUNTRY_ROWS for code in "ABCDEFGHIJ"]
    )


def test_api_key_is_sent_to_provider_and_redacted_from_responses(monkeypatch, pauses):
    monkeypatch.setenv("RATE_KEY", FAKE_API_KEY)
    calls = []

    def echo_api_key(url, timeout):
        calls.append((url, timeout))
        return 401, f"{FAKE_API_KEY} is not valid for {url}"

    def raise_timeout(url, timeout):
        raise TimeoutError(url)

    http_transports = [
        HttpTransport(2, 4, key_variable="RATE_KEY", get=get)
        for get in (echo_api_key, raise_timeout)
    ]
    responses = [
        transport.send("https://x.example/?a") for transport in http_transports
    ]
    assert calls == [("https://x.example/?a&app_id=made-up%2Fkey", 10)]
    assert "made-up" not in str(responses)
    assert (responses[0]["http_status"], responses[1]["error_text"]) == (
        401,
        "TimeoutError",
    )
    assert pauses == [2, 2]


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, BytesIO(b"later"))

    monkeypatch.setattr(transports, "urlopen", raise_http_error)
    assert transports.http_get("https://x.example", 1) == (429, "later")


def test_failing_request_stops_after_four_attempts(warehouse, countries):
    def fake_get(url, timeout):
        if "2026-01-01" in url:
            raise ConnectionResetError
        return 200, json.dumps(
            {"timestamp": 1, "rates": dict.fromkeys(url.split("=")[1].split(","), 2.5)}
        )

    requests_df = requests.build_rate_requests(
        countries, date(2025, 12, 1), date(2026, 1, 1)
    )
    report_df = fetch.fetch_rates(
        warehouse, requests_df, HttpTransport(1000, 2, get=fake_get), retry_pause=0
    )
    assert_rows(
        report_df.select("attempts", "http_status", "outcome"),
        [(1, 200, "ok"), (4, None, "failed")],
    )
    landed_df = warehouse.read(LANDED_RATE_RESPONSES).select("attempt", "error_text")
    assert_rows(
        landed_df,
        [(1, None), *((attempt, "ConnectionResetError") for attempt in (1, 2, 3, 4))],
    )


def test_retries_sleep_once_per_round_and_stop_at_first_valid_response(
    spark, warehouse, pauses
):
    bodies = ['{"timestamp": 1}', "<html>", {"EGP": 1}, {"EGP": 2}]
    responses = [
        make_rate_response(attempt, "2026-01-01", body, request=7, attempt=attempt)
        for attempt, body in enumerate(bodies, 1)
    ]
    responses_df = table(spark, "fx_responses", responses)
    requests_df = responses_df.filter("attempt = 1").select(
        "request_id", "run_date", "symbols"
    )
    report_df = fetch.fetch_rates(
        warehouse,
        requests_df,
        replay_transport(responses_df, ["request_id", "attempt"]),
        retry_pause=60,
    )
    assert_rows(report_df.select("attempts", "response_id", "outcome"), [(3, 3, "ok")])
    assert pauses == [60, 60]


def test_pagination_fetches_all_pages_and_reports_failures(spark, warehouse, countries):
    def fake_get(url, timeout):
        if "BROKEN" in url or url.endswith("&page=3"):
            raise TimeoutError
        return 200, json.dumps(
            [{"pages": 3}, [{"value": 1}] if "LONG" in url else None]
        )

    indicators_df = table(
        spark, "indicators", [(code, "label") for code in ("LONG", "EMPTY", "BROKEN")]
    )
    egypt_df = countries.filter("country_code = 'EGY'")
    report_df = fetch.fetch_indicators(
        warehouse, egypt_df, indicators_df, HttpTransport(1000, 2, get=fake_get)
    )
    long_series = [
        ("LONG", 1, "has_data"),
        ("LONG", 2, "has_data"),
        ("LONG", 3, "failed"),
    ]
    other_series = [("EMPTY", 1, "no_data"), ("BROKEN", 1, "failed")]
    assert_rows(
        report_df.select("indicator_code", "page", "outcome"),
        long_series + other_series,
    )
    assert warehouse.read(LANDED_INDICATOR_RESPONSES).count() == 5


def test_pagination_follows_growing_page_count_and_reports_excessive_count(
    spark, warehouse, countries
):
    page_metadata = [
        ("GROWS", 1, 2),
        ("GROWS", 2, 3),
        ("GROWS", 3, 3),
        ("ABSURD", 1, 2**31 - 1),
    ]
    responses = [
        make_indicator_response(
            response_id, [{"value": 1}], page=page, pages=pages, series=("EGY", code)
        )
        for response_id, (code, page, pages) in enumerate(page_metadata, 1)
    ]
    indicators_df = table(
        spark, "indicators", [("GROWS", "label"), ("ABSURD", "label")]
    )
    transport = replay_transport(
        table(spark, "indicator_responses", responses), fetch.PAGE_KEY
    )
    egypt_df = countries.filter("country_code = 'EGY'")
    report_df = fetch.fetch_indicators(
        warehouse, egypt_df, indicators_df, transport, pages_per_wave=2
    )
    abandoned_series = [
        ("ABSURD", *page)
        for page in enumerate(["has_data", "no_reply", "no_reply", "abandoned"], 1)
    ]
    growing_series = [("GROWS", page, "has_data") for page in (1, 2, 3)]
    assert_rows(
        report_df.select("indicator_code", "page", "outcome"),
        abandoned_series + growing_series,
    )


def test_fetch_reports_do_not_reparse_response_bodies(spark, folders):
    for build_report in (fetch.fx_source_fetch, fetch.indicator_paged_fetch):
        assert "from_json" not in get_physical_plan(
            build_report(spark, folders["awkward"])
        )


def test_requests_from_single_partition_input_use_default_parallelism(spark, countries):
    requests_df = requests.build_indicator_requests(
        countries.coalesce(1), table(spark, "indicators", [("A", "label")]), "run"
    )
    assert requests_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_upsert_of_refetched_rates_rewrites_only_changed_partitions(spark, warehouse):
    def make_rates(*month_rates):
        return [
            make_raw_rate("EGP", f"2026-0{month}-01", rate)
            for month, rate in month_rates
        ]

    warehouse.replace(
        RAW_RATES,
        table(spark, "exchange_rate_raw", make_rates((1, 1), (2, 2), (2, 9), (3, 3))),
    )
    files_before = list_data_files(warehouse.path(RAW_RATES))
    affected_partitions = upsert_rates(
        warehouse,
        table(
            spark, "exchange_rate_raw", make_rates((1, 1), (2, 2), (3, None), (4, 4))
        ),
    )
    assert affected_partitions == {"2026/01", "2026/02", "2026/03", "2026/04"}
    assert {
        path.parent.name
        for path in files_before & list_data_files(warehouse.path(RAW_RATES))
    } == {"part_month=01"}
    assert_rows(
        warehouse.read(RAW_RATES), make_rates((1, 1), (2, 2), (2, 2), (3, None), (4, 4))
    )
