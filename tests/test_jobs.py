"""Test warehouse state across batch job reruns and failures. All API responses are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from ratemill.jobs import (
    build,
    indicator_refresh,
    rate_backfill,
    rate_refresh,
    reporting,
    workflow,
)
from ratemill.scratch import get_checkpoint_dir
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Warehouse, tables
from tests.support import (
    COUNTRY_ROWS,
    GDP,
    assert_rows,
    list_data_files,
    make_indicator_response,
    make_observation,
    make_rate_response,
    make_raw_indicator,
    make_raw_rate,
    table,
    write_inputs,
)

RAW_RATES = [
    make_raw_rate("EGP", "2024-01-01", 30),
    *[make_raw_rate("EGP", "2025-12-01", 40)] * 2,
    make_raw_rate("SAR", "x", "N/A"),
]
RATE_RESPONSES = [
    make_rate_response(1, "2025-12-31", {"EGP": 48, "SAR": 3.75}),
    make_rate_response(2, "2026-01-01", {"EGP": 50}),
    make_rate_response(3, "2026-01-15", "<html>"),
]
INDICATOR_RESPONSES = [
    make_indicator_response(
        1, [make_observation(2024, 5), make_observation("2024Q1", 6)]
    ),
    make_indicator_response(2, "[]"),
]
EXPECTED_REFRESHED_AVERAGES = [
    ("EGY", Decimal("30.000"), 2024),
    ("EGY", Decimal("48.000"), 2025),
    ("EGY", Decimal("50.000"), 2026),
    ("SAU", Decimal("3.750"), 2025),
    ("SAU", None, None),
]


@pytest.fixture
def inputs(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        countries=COUNTRY_ROWS,
        exchange_rate_raw=RAW_RATES,
        indicator_raw=[make_raw_indicator("EGY", GDP, 2024, 4.0)],
        fx_responses=RATE_RESPONSES * 2,
        indicator_responses=INDICATOR_RESPONSES * 2,
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def seeded(inputs):
    return build.create_temp_warehouse(inputs, *build.RAW_TABLES)


def stop(*_):
    raise OSError("stopped")


def test_raw_rows_are_dropped_only_on_reset(spark, warehouse, inputs):
    rate_refresh.upsert_rates(
        warehouse,
        table(spark, "exchange_rate_raw", [make_raw_rate("QAR", "2020-01-01", 3)]),
    )
    build.build_warehouse(warehouse, inputs, select="dim_countries")
    assert_rows(warehouse.read(tables.DIM_COUNTRIES), [("QAT", "Egypt", "QAR")])
    build.build_warehouse(warehouse, inputs, select="dim_countries", reset=True)
    assert_rows(warehouse.read(tables.RAW_RATES), RAW_RATES)


def test_builds_only_selected_model_and_descendants(spark, seeded):
    build.build_models(seeded, "stg_indicator")
    built_tables = {
        catalog_table.name
        for catalog_table in spark.catalog.listTables(f"{seeded.prefix}marts")
    }
    assert built_tables == {"fct_indicator", "dim_indicators"}
    with pytest.raises(ValueError, match="no model"):
        build.build_models(seeded, "typo")


def test_staging_view_reflects_raw_table_changes(spark, seeded):
    build.publish_view(seeded, build.RATE_LINEAGE)
    assert (
        spark.catalog.getTable(f"{seeded.prefix}staging.stg_exchange_rate").tableType
        == "VIEW"
    )
    assert seeded.published("staging", "stg_exchange_rate").count() == 4
    rate_refresh.upsert_rates(
        seeded,
        table(spark, "exchange_rate_raw", [make_raw_rate("QAR", "2025-12-01", 3)]),
    )
    assert seeded.published("staging", "stg_exchange_rate").count() == 5


def test_unparseable_rate_fields_are_reported(seeded):
    build.report_unparseable_rates(seeded)
    assert_rows(
        seeded.read(build.UNPARSEABLE_RATES),
        [("date", "x", 1), ("usd_exchange_rate", "N/A", 1)],
    )


def test_unparseable_years_and_revised_values_are_published(spark, seeded):
    new_rows = [
        make_raw_indicator("EGY", GDP, year, 5.0, "2026-01-01T00:00:00")
        for year in (2024, "FY20", "FY20", None)
    ]
    seeded.append(tables.RAW_INDICATORS, table(spark, "indicator_raw", new_rows))
    build.report_unparseable_indicators(seeded)
    reporting.publish_history(seeded)
    assert_rows(seeded.read(build.UNPARSEABLE_INDICATORS), [("year", "FY20", 2)])
    history_df = seeded.published("snapshots", "indicator_history").select(
        "version", "indicator_value", "is_current"
    )
    assert_rows(history_df, [(1, 4.0, False), (2, 5.0, True)])


def test_rate_refresh_is_idempotent_and_cleans_up_checkpoints(spark, seeded, inputs):
    checkpoint_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    indicator_files = list_data_files(seeded.path(tables.RAW_INDICATORS))
    for _ in range(2):
        rate_refresh.refresh_rates(seeded, inputs.rate_responses)
        assert_rows(seeded.read(tables.FCT_USD_AVG), EXPECTED_REFRESHED_AVERAGES)
        assert_rows(
            seeded.read(tables.FAILED_RATE_RESPONSES).select("verdict", "body"),
            [("not_json", "<html>")],
        )
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoint_paths
    assert list_data_files(seeded.path(tables.RAW_INDICATORS)) == indicator_files


def test_rate_refresh_loads_only_run_date_month(warehouse, inputs):
    rate_refresh.refresh_rates(
        warehouse, inputs.rate_responses, run_date=date(2025, 12, 9)
    )
    assert_rows(warehouse.read(tables.RAW_RATES).select("date"), [("2025-12-01",)] * 2)


def test_incremental_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    seeded, inputs
):
    build.build_models(seeded, "fct_usd_avg")
    files_before = list_data_files(seeded.path(tables.FCT_USD_AVG))
    rate_refresh.refresh_rates_incrementally(seeded, inputs.rate_responses)
    assert_rows(seeded.read(tables.FCT_USD_AVG), EXPECTED_REFRESHED_AVERAGES)
    assert [
        path.parent.name
        for path in files_before - list_data_files(seeded.path(tables.FCT_USD_AVG))
    ] == ["part_year=2025"]
    expected_countries = [
        ("EGY", "Egypt", "EGP"),
        ("SAU", "Egypt", "SAR"),
        ("SAU", "Saudi Arabia", "SAR"),
    ]
    assert_rows(seeded.read(tables.DIM_COUNTRIES), expected_countries)


@pytest.mark.parametrize(
    "stopped", ["before the raw write", "after the raw write", "before the marts"]
)
def test_backfill_resumes_from_persisted_state(
    spark, seeded, inputs, monkeypatch, stopped
):
    step_name, failing_stub = {
        "before the raw write": ("upsert_rates", stop),
        "after the raw write": (
            "upsert_rates",
            lambda *args: stop(rate_refresh.upsert_rates(*args)),
        ),
        "before the marts": ("build_models", stop),
    }[stopped]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rate_backfill, step_name, failing_stub)
        rate_backfill.backfill_rates(seeded, inputs.rate_responses)

    reopened = Warehouse(spark, seeded.root, seeded.prefix)
    reopened.link(tables.COUNTRIES, inputs.path("countries"))
    expected_ledger = [
        (date(2025, 12, 1), 1, 0, 1, 2, 3),
        (date(2026, 1, 1), 2, 1, 1, 0, 1),
    ]
    assert_rows(
        rate_backfill.backfill_rates(reopened, inputs.rate_responses), expected_ledger
    )
    assert_rows(reopened.read(tables.FCT_USD_AVG), EXPECTED_REFRESHED_AVERAGES)

    files_before_rerun = list_data_files(reopened.root)
    assert_rows(
        rate_backfill.backfill_rates(reopened, inputs.rate_responses), expected_ledger
    )
    assert list_data_files(reopened.root) == files_before_rerun


def test_backfill_reloads_all_months_after_reset(warehouse, inputs):
    rate_backfill.load_pending_months(warehouse, inputs.rate_responses)
    build.reset_raw(warehouse)
    rate_backfill.load_pending_months(warehouse, inputs.rate_responses)
    assert warehouse.read(tables.RAW_RATES).count() == 3


def test_each_indicator_refresh_appends_and_rebuilds(seeded, inputs):
    empty_df = inputs.indicator_responses.filter("false")
    responses_df = inputs.indicator_responses
    for batch_df, fact_count, dim_count in [
        (empty_df, 1, 1),
        (responses_df, 3, 2),
        (responses_df, 5, 2),
    ]:
        indicator_refresh.refresh_indicators(seeded, batch_df)
        assert (
            seeded.read(tables.FCT_INDICATOR).count(),
            seeded.read(tables.DIM_INDICATORS).count(),
        ) == (fact_count, dim_count)
    assert_rows(
        seeded.read(tables.FAILED_INDICATOR_RESPONSES).select("response_id", "verdict"),
        [(2, "no_data")],
    )


def test_indicator_merge_ignores_replayed_and_stale_responses(spark, seeded, inputs):
    stale_df = table(
        spark,
        "indicator_responses",
        [
            make_indicator_response(
                9, [make_observation(2024, 99)], fetched="2025-06-01T00:00"
            )
        ],
    )
    for batch_df, expected_changes in [
        (inputs.indicator_responses, 1),
        (inputs.indicator_responses, 0),
        (stale_df, 0),
    ]:
        assert (
            indicator_refresh.merge_indicators(seeded, batch_df).count()
            == expected_changes
        )
    assert_rows(
        seeded.read(indicator_refresh.CURRENT_VALUES).select(
            "indicator_value", "response_id"
        ),
        [(5.0, 1)],
    )
    assert_rows(
        seeded.read(indicator_refresh.MISSING_KEY_OBSERVATIONS).select("year"),
        [("2024Q1",)],
    )


def test_every_rate_is_either_averaged_or_quarantined(seeded):
    reporting.publish_checked_averages(seeded)
    assert_rows(
        seeded.read(reporting.CHECKED_AVERAGES).select("year", "passed_rows"),
        [(2024, 1), (2025, 2)],
    )
    quarantined_df = seeded.read(reporting.QUARANTINED_RATES).select(
        "date", "failed_checks.column_name"
    )
    assert_rows(
        quarantined_df, [("x", ["exchange_rate", "date", "year", "month", "day"])]
    )


def test_feed_failure_does_not_affect_other_feed(warehouse, inputs):
    Path(inputs.path("indicator_responses"), "damaged.parquet").write_text(
        "made-up bytes that are no Parquet"
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        workflow.refresh_all_feeds(warehouse, inputs)
    assert len(exc_info.value.exceptions) == 1
    assert_rows(
        warehouse.published("marts", "fct_usd_avg"), EXPECTED_REFRESHED_AVERAGES
    )
    assert warehouse.read(tables.RAW_INDICATORS).count() == 1
