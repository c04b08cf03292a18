"""End-to-end tests of the CLI commands on a small synthetic dataset."""

import json
import uuid
from decimal import Decimal

import pytest

from ratemill import cli
from ratemill.sources.transports import HttpTransport
from tests.support import (
    COUNTRY_ROWS,
    GDP,
    assert_rows,
    make_indicator_response,
    make_observation,
    make_rate_response,
    make_raw_rate,
    make_staged_file,
    write_inputs,
)


@pytest.fixture
def data(spark, tmp_path):
    folder = write_inputs(
        tmp_path / "input",
        countries=COUNTRY_ROWS,
        indicators=[(GDP, "GDP")],
        exchange_rate_raw=[make_raw_rate("EGP", "2026-01-01", 48)],
        fx_responses=[make_rate_response(1, "2026-02-01", {"EGP": 51})],
        indicator_responses=[make_indicator_response(1, [make_observation(2026, 5)])],
        staged_files=[
            make_staged_file(1, "exchange_rate_raw", "Nowhere,XXX,1,1,2026-01-01,file")
        ],
    )
    return ["--input", folder]


@pytest.fixture
def prefix():
    return f"test_{uuid.uuid4().hex}_"


@pytest.fixture
def store(tmp_path, prefix):
    return ["--warehouse", str(tmp_path / "warehouse"), "--prefix", prefix]


def test_layers_use_separate_databases_and_failed_checks_set_exit_code(
    spark, tmp_path, data
):
    store = ["--warehouse", str(tmp_path / "warehouse")]
    assert cli.main(["refresh-all", *data, *store]) == 0
    assert_rows(spark.table("marts.fct_usd_avg"), [("EGY", Decimal("49.500"), 2026)])
    assert cli.main(["check", *store]) == 0
    cli.main(["load-files", *data, *store])
    assert (
        spark.table("staging.stg_exchange_rate").count()
        == spark.table("raw.exchange_rate_raw").count()
        == 3
    )
    assert (
        spark.table("marts.dim_countries").count()
        == spark.table("marts.fct_usd_avg").count()
        == 2
    )
    assert cli.main(["check", *store]) == 1


def stub_providers(monkeypatch, rate):
    """Stub both providers to return a single rate and one observation per indicator series."""
    indicator_body = json.dumps([{"pages": 1}, [make_observation(2026, 5)]])

    def fake_get(url, timeout):
        return 200, (
            indicator_body
            if "/countries/" in url
            else json.dumps({"timestamp": 1, "rates": {"EGP": rate}})
        )

    monkeypatch.setattr(
        cli, "_transport", lambda _: HttpTransport(1000, 1, get=fake_get)
    )


def test_each_fetch_is_loaded_once_and_propagates_downstream(
    spark, tmp_path, store, prefix, monkeypatch
):
    data = ["--input", str(tmp_path / "new")]
    api_url = "https://provider.example"
    cli.main(["init", *data])
    for rate, fact_count in [(50, 15), (60, 30)]:
        stub_providers(monkeypatch, rate)
        cycle_args = [
            "--rate-api",
            api_url,
            "--indicator-api",
            api_url,
            "--run-date",
            "2026-03-09",
        ]
        assert cli.main(["run-cycle", *data, *store, *cycle_args]) == 0
        assert spark.table(f"{prefix}marts.fct_indicator").count() == fact_count
        cli.main(["scorecard", *store])
        egypt_df = spark.table(f"{prefix}marts.country_scorecard").filter(
            "country_code = 'EGY'"
        )
        assert_rows(
            egypt_df.select("rate", "year_avg", "rate_count", "gdp"),
            [(rate, rate, 1, 5.0)],
        )
    cli.main(["compact", *store])
    cli.main(["fetch-indicators", *data, *store, "--api", api_url])
    for command in (["refresh-all"], ["refresh-indicators", "--landed"]):
        cli.main([*command, *data, *store])
        assert spark.table(f"{prefix}marts.fct_indicator").count() == 45
    cli.main(["query", "fx_monthly_series", *store, "--save", str(tmp_path / "series")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "series")).select("country_code", "rate"),
        [("EGY", 60)],
    )


def test_first_run_builds_panel_from_provider_data(
    spark, tmp_path, store, prefix, monkeypatch
):
    stub_providers(monkeypatch, 50)
    data = ["--input", str(tmp_path / "new")]
    api_args = ["--api", "https://provider.example"]
    cli.main(["init", *data])
    assert (
        cli.main(["fetch-rates", *data, *store, *api_args, "--run-date", "2026-03-09"])
        == 0
    )
    cli.main(["fetch-indicators", *data, *store, *api_args])
    for command in ("refresh-rates", "refresh-indicators"):
        cli.main([command, *data, *store, "--landed", "--fetched-since", "2020-01-01"])
    cli.main(["publish-reports", *store])
    assert_rows(
        spark.table(f"{prefix}marts.country_year_panel").select("year", "gdp_local"),
        [(2026, 250.0)],
    )
    cli.main(["stream", "provider-health", *data, *store, "--landed"])
    health_df = (
        spark.table(f"{prefix}live.provider_health").groupBy("feed").sum("responses")
    )
    assert_rows(health_df, [("fx", 1), ("indicator", 15)])


@pytest.mark.parametrize(
    ("arguments", "written"),
    [
        (["build", "--select", "dim_countries", "--reset"], "marts.dim_countries"),
        (["backfill-rates"], "audit.rate_refresh_ledger"),
        (["merge-indicators"], "marts.indicator_current"),
        (["stream", "provider-health", "yearly-averages"], "live.fct_usd_avg"),
    ],
)
def test_command_writes_output_table(spark, data, store, prefix, arguments, written):
    assert cli.main([*arguments, *data, *store]) == 0
    assert spark.table(prefix + written).count() == 1


def test_exports_can_be_reloaded(spark, tmp_path, data, store, prefix, capsys):
    cli.main(["build", *data, *store, "--select", "dim_countries"])
    cli.main(["export-rates", *store, "--output", str(tmp_path)])
    cli.main(["export-indicators", *data, "--output", str(tmp_path)])
    rates_path, indicators_path, *_ = capsys.readouterr().out.splitlines()
    cli.main(
        [
            "load-files",
            *data,
            *store,
            "--indicator-csv",
            indicators_path,
            "--rate-csv",
            rates_path,
        ]
    )
    assert [
        spark.table(f"{prefix}raw.{name}").count()
        for name in ("indicator_raw", "exchange_rate_raw")
    ] == [1, 1]


def test_first_incremental_refresh_includes_existing_raw_rows(
    spark, data, store, prefix
):
    cli.main(
        ["refresh-rates", *data, *store, "--incremental", "--run-date", "2026-02-28"]
    )
    assert_rows(
        spark.table(f"{prefix}marts.fct_usd_avg"), [("EGY", Decimal("49.500"), 2026)]
    )


def test_check_exits_with_error_for_missing_warehouse(spark, store):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["check", *store])


def test_saved_model_gives_same_predictions_in_later_run(spark, folders, store, capsys):
    cli.main(
        ["build", "--input", folders["awkward"], *store, "--select", "dim_indicators"]
    )
    cli.main(["publish-reports", *store])
    outputs = []
    for extra_args in (["--train"], []):
        cli.main(
            [
                "predict",
                "devaluation_warning",
                *store,
                "--from-year",
                "2024",
                *extra_args,
            ]
        )
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1] and "EGY" in outputs[0]


def test_init_preserves_existing_tables_and_query_saves_result(spark, tmp_path, data):
    cli.main(["init", *data])
    cli.main(["query", "dim_countries", *data, "--save", str(tmp_path / "result")])
    assert_rows(spark.read.parquet(str(tmp_path / "result")), [("EGY", "Egypt", "EGP")])
