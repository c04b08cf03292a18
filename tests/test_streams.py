"""Tests that streaming output is correct regardless of batching, input order, duplicates or interruptions."""

import random
from datetime import date

import pytest

from ratemill.jobs.build import create_temp_warehouse
from ratemill.jobs.intake import FEEDS
from ratemill.sources.inputs import Inputs
from ratemill.streaming import indicators, monitoring, rates
from ratemill.streaming.runner import await_streams
from ratemill.warehouse.tables import (
    FAILED_INDICATOR_RESPONSES,
    FAILED_RATE_RESPONSES,
    RAW_RATES,
)
from tests.support import (
    assert_rows,
    make_indicator_response,
    append_input_file,
    make_rate_response,
)

# Reference query name -> (streaming source tables, function that starts the stream, sink table).
STREAMS = {
    "fx_stream_upsert": (["fx_responses"], rates.start_rate_upserts, RAW_RATES),
    "fx_stream_yearly_avg": (
        ["exchange_rate_raw"],
        rates.start_yearly_averages,
        rates.LIVE_AVERAGES,
    ),
    "fx_stream_move_alerts": (
        ["fx_responses"],
        rates.start_move_alerts,
        rates.MOVE_ALERTS,
    ),
    "indicator_stream_append": (
        ["indicator_responses"],
        indicators.start_indicator_appends,
        indicators.OBSERVATIONS,
    ),
    "indicator_stream_latest": (
        ["indicator_raw"],
        indicators.start_newest_readings,
        indicators.LATEST_READINGS,
    ),
    "fx_stream_recovery": (
        ["fx_responses"],
        monitoring.start_recovery_watch,
        monitoring.RECOVERIES,
    ),
    "source_stream_health": (
        [feed.input_table for feed in FEEDS],
        lambda warehouse, fx, indicator: monitoring.start_health_watch(
            warehouse, {"fx": fx, "indicator": indicator}
        ),
        monitoring.HOURLY_HEALTH,
    ),
}


def crash_before_commit(_):
    raise OSError("stopped after a write, before its batch was committed")


def test_rate_correction_retracts_alerts_for_same_and_next_month(
    spark, warehouse, tmp_path
):
    original = [
        make_rate_response(month, f"2026-0{month}-01", {"EGP": rate})
        for month, rate in enumerate([50, 500, 50], 1)
    ]
    correction = make_rate_response(
        9, "2026-02-01", {"EGP": 54.999}, fetched="2026-06-01T00:00"
    )
    for responses, expected_months in [
        (original, [2, 3]),
        ([correction, *original], []),
    ]:
        append_input_file(tmp_path, "fx_responses", responses)
        await_streams(
            rates.start_move_alerts(
                warehouse, Inputs(spark, str(tmp_path)).stream("fx_responses")
            )
        )
        alerts_df = warehouse.read(rates.MOVE_ALERTS).select("month_start")
        assert_rows(alerts_df, [(date(2026, month, 1),) for month in expected_months])


def test_duplicate_failed_responses_are_quarantined_once(spark, warehouse, tmp_path):
    for _ in range(2):
        append_input_file(
            tmp_path,
            "fx_responses",
            [make_rate_response(1, "2026-01-01", "<html>")] * 2,
        )
        append_input_file(
            tmp_path,
            "indicator_responses",
            [make_indicator_response(1, [{"value": 1}])] * 2,
        )
    inputs = Inputs(spark, str(tmp_path))
    await_streams(
        rates.start_rate_quarantine(
            warehouse, inputs.stream("fx_responses", bytes_per_trigger=1)
        ),
        indicators.start_indicator_appends(
            warehouse, inputs.stream("indicator_responses", bytes_per_trigger=1)
        ),
    )
    assert_rows(
        warehouse.read(FAILED_RATE_RESPONSES).select("verdict"), [("not_json",)]
    )
    assert_rows(
        warehouse.read(FAILED_INDICATOR_RESPONSES).select("verdict"), [("invalid",)]
    )
