"""Run the jobs from a shell or any scheduler. The exit status is 1 if a check or a rate request failed."""

import argparse
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from ratemill import folders
from ratemill.jobs import (
    build,
    compaction,
    cycle,
    exports,
    fetch,
    file_loads,
    reporting,
    scorecard,
    training,
    workflow,
)
from ratemill.jobs.indicator_refresh import merge_indicators, refresh_indicators
from ratemill.jobs.intake import FEEDS
from ratemill.jobs.rate_backfill import backfill_rates
from ratemill.jobs.rate_refresh import refresh_rates, refresh_rates_incrementally
from ratemill.operators.frames import union_all
from ratemill.quality.profiles import store_load_sketches
from ratemill.queries import QUERIES
from ratemill.session import build_session
from ratemill.sources.inputs import Inputs
from ratemill.sources.load_folders import read_load_files
from ratemill.sources.requests import build_rate_requests
from ratemill.sources.transports import HttpTransport
from ratemill.streaming import indicators, monitoring, rates
from ratemill.streaming.runner import await_streams
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import (
    FAILED_INDICATOR_RESPONSES,
    LANDED_INDICATOR_RESPONSES,
    LANDED_RATE_RESPONSES,
    RAW_INDICATORS,
    RAW_RATES,
)

MAX_DISPLAY_ROWS = 50

# Stream name -> (start function, source table). `provider-health` reads the responses of every feed.
STREAMS = {
    "rate-upserts": (rates.start_rate_upserts, "fx_responses"),
    "rate-quarantine": (rates.start_rate_quarantine, "fx_responses"),
    "yearly-averages": (rates.start_stored_averages, "exchange_rate_raw"),
    "move-alerts": (rates.start_move_alerts, "fx_responses"),
    "indicator-appends": (indicators.start_indicator_appends, "indicator_responses"),
    "newest-readings": (indicators.start_newest_readings, "indicator_raw"),
    "call-recoveries": (monitoring.start_recovery_watch, "fx_responses"),
    "provider-health": (monitoring.start_health_watch, None),
}


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _read_responses(
    warehouse: Warehouse, inputs: Inputs, options: Namespace, landing_table: Table
) -> DataFrame:
    responses = (
        warehouse.read(landing_table)
        if options.landed
        else inputs.read(landing_table.name)
    )
    return (
        responses.filter(col("fetched_at") >= options.fetched_since)
        if options.fetched_since
        else responses
    )


def _transport(options: Namespace) -> HttpTransport:
    return HttpTransport(
        options.requests_per_second,
        options.connections,
        key_variable=options.key_variable,
    )


def _init(_: Warehouse, inputs: Inputs, __: Namespace) -> None:
    """Initialise an input folder with the five home countries and the three main indicators."""
    inputs.create_missing()


def _build(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Set up the warehouse, seed empty raw tables and build the models."""
    build.build_warehouse(warehouse, inputs, options.select, options.reset)


def _refresh_all(warehouse: Warehouse, inputs: Inputs, _: Namespace) -> None:
    """Set up the warehouse, refresh both feeds, run the checks and show a report."""
    _show(workflow.refresh_all_feeds(warehouse, inputs))


def _run_cycle(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> int:
    """Fetch both feeds, load newly landed responses and rebuild all models."""
    build.prepare_warehouse(warehouse, inputs, *build.RAW_TABLES)
    # The API key belongs to the rate provider and must not be sent to the indicator provider.
    transports = _transport(options), replace(_transport(options), key_variable=None)
    providers = cycle.Providers(
        *transports, options.rate_api, options.indicator_api, options.retry_pause
    )
    cycle.run_cycle(
        warehouse,
        providers,
        build_rate_requests(inputs.countries, options.run_date, options.until),
    )
    _show(warehouse.read(cycle.MISSING_PAGES))
    _show(warehouse.read(cycle.FAILED_RATE_REQUESTS))
    return 0 if warehouse.read(cycle.FAILED_RATE_REQUESTS).isEmpty() else 1


def _fetch_rates(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> int:
    """Fetch rates for one or more months and write the responses to the landing table."""
    requests = build_rate_requests(inputs.countries, options.run_date, options.until)
    report = fetch.fetch_rates(
        warehouse, requests, _transport(options), options.retry_pause, options.api
    )
    failed_requests = report.filter(col("outcome") == "failed")
    _show(failed_requests)
    return 0 if failed_requests.isEmpty() else 1


def _fetch_indicators(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Fetch all pages of each configured series and write the responses to the landing table."""
    lookup_tables = inputs.countries, inputs.indicators
    _show(
        fetch.fetch_indicators(
            warehouse, *lookup_tables, _transport(options), api=options.api
        )
        .groupBy("outcome")
        .count()
    )


def _refresh_rates(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Merge rate responses into the raw table and rebuild the rate models."""
    build.prepare_warehouse(warehouse, inputs, RAW_RATES)
    responses = _read_responses(warehouse, inputs, options, LANDED_RATE_RESPONSES)
    if options.incremental:
        _show(refresh_rates_incrementally(warehouse, responses, options.run_date))
    else:
        refresh_rates(warehouse, responses, options.run_date)


def _backfill_rates(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Start or resume a rate backfill, skipping completed months."""
    build.prepare_warehouse(warehouse, inputs, RAW_RATES)
    responses = (
        warehouse.read(LANDED_RATE_RESPONSES)
        if options.landed
        else inputs.rate_responses
    )
    _show(backfill_rates(warehouse, responses).orderBy(desc("month_start")))


def _refresh_indicators(
    warehouse: Warehouse, inputs: Inputs, options: Namespace
) -> None:
    """Append indicator responses to the raw table and rebuild the indicator models. Landed responses load only once."""
    build.prepare_warehouse(warehouse, inputs, RAW_INDICATORS)
    if options.landed:
        cycle.load_landed_indicators(warehouse, options.fetched_since)
        build.build_models(warehouse, build.INDICATOR_LINEAGE.view)
    else:
        refresh_indicators(
            warehouse,
            _read_responses(warehouse, inputs, options, LANDED_INDICATOR_RESPONSES),
            options.load_id,
        )


def _merge_indicators(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Merge indicator responses into the table of current values."""
    build.prepare_warehouse(warehouse, inputs, RAW_INDICATORS)
    changes = merge_indicators(
        warehouse,
        _read_responses(warehouse, inputs, options, LANDED_INDICATOR_RESPONSES),
    )
    _show(changes.groupBy("action").count())


def _load_files(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Bulk-load the staged files or the given CSV folders, rebuild the models and show all rejected files."""
    build.prepare_warehouse(warehouse, inputs, *build.RAW_TABLES)
    csv_folders = {
        RAW_RATES.name: options.rate_csv,
        RAW_INDICATORS.name: options.indicator_csv,
        None: options.listed_csv,
    }
    files = [
        read_load_files(inputs.spark, folder, target)
        for target, folder in csv_folders.items()
        if folder
    ]
    file_loads.load_files(warehouse, union_all(files or [inputs.staged_files]))
    _show(warehouse.read(file_loads.REJECTED_FILES))


def _compact(warehouse: Warehouse, _: Inputs, options: Namespace) -> None:
    """Compact the small files of one or all appended tables into a few large files."""
    compaction.compact_tables(warehouse, options.table)


def _publish_scorecard(warehouse: Warehouse, *_) -> None:
    """Refresh the live tables from the raw tables and publish each country's latest metrics."""
    _show(scorecard.publish_scorecard(warehouse))


def _export_indicators(
    warehouse: Warehouse, inputs: Inputs, options: Namespace
) -> None:
    """Write the fetched indicator observations as CSV, and show the failed requests."""
    responses = _read_responses(warehouse, inputs, options, LANDED_INDICATOR_RESPONSES)
    print(
        exports.export_indicators(warehouse, responses, options.output)
        or "There are no observations to export."
    )
    _show(warehouse.read(FAILED_INDICATOR_RESPONSES).drop("body"))


def _export_rates(warehouse: Warehouse, _: Inputs, options: Namespace) -> None:
    """Write the raw rate table as gzip CSV load files."""
    print(exports.export_rates(warehouse.read(RAW_RATES), options.output))


def _publish_reports(warehouse: Warehouse, *_) -> None:
    """Rebuild the country-year panel, the indicator history, the validated averages and the load sketches."""
    reporting.publish_panel(warehouse)
    reporting.publish_history(warehouse)
    reporting.publish_checked_averages(warehouse)
    store_load_sketches(warehouse, warehouse.read(RAW_INDICATORS))


def _predict(warehouse: Warehouse, _: Inputs, options: Namespace) -> None:
    """Score the published panel with a saved model, optionally training it on earlier years first."""
    examples = training.MODEL_MODULES[options.model].examples(
        warehouse.read(reporting.PANEL)
    )
    if options.train:
        training.train_model(warehouse, options.model, examples, options.from_year)
    _save_or_show(
        training.score(warehouse, options.model, examples, options.from_year), options
    )


def _check(warehouse: Warehouse, *_) -> int:
    """Run data quality checks on staged rates and report raw values that staging cannot parse."""
    build.report_unparseable_rates(warehouse)
    build.report_unparseable_indicators(warehouse)
    passed = workflow.check_rates(warehouse)
    _show(warehouse.read(workflow.RATE_CHECK_REPORT))
    return 0 if passed else 1


def _stream(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Run streaming queries until all available data is processed, or on a trigger interval until stopped."""
    source_tables = (
        *build.RAW_TABLES,
        *(
            (LANDED_RATE_RESPONSES, LANDED_INDICATOR_RESPONSES)
            if options.landed
            else ()
        ),
    )
    tables_by_name = {table.name: table for table in source_tables}

    def read_stream(name: str) -> DataFrame:
        return (
            warehouse.stream(tables_by_name[name])
            if name in tables_by_name
            else inputs.stream(name)
        )

    build.prepare_warehouse(warehouse, inputs, *build.RAW_TABLES)
    queries = []
    for start_query, table_name in map(STREAMS.get, options.streams):
        source = (
            read_stream(table_name)
            if table_name
            else {feed.name: read_stream(feed.input_table) for feed in FEEDS}
        )
        queries.append(start_query(warehouse, source, options.every))
    await_streams(*queries)


def _query(warehouse: Warehouse, inputs: Inputs, options: Namespace) -> None:
    """Run a query on the warehouse if given, otherwise on the input tables, and preview or save the result."""
    _save_or_show(
        QUERIES[options.name](
            inputs.spark, warehouse.root if options.warehouse else inputs.folder
        ),
        options,
    )


_ARGUMENTS = {
    "--input": dict(help="folder of the input tables"),
    "--warehouse": dict(help="folder of the warehouse"),
    "--prefix": dict(default="", help="prefix of the warehouse's catalog databases"),
    "--select": dict(
        choices=build.MODELS, help="build only this model and its descendants"
    ),
    "--reset": dict(action="store_true", help="drop the stored raw rows first"),
    "--api": dict(help="base URL of the provider"),
    "--rate-api": dict(help="base URL of the rate provider"),
    "--indicator-api": dict(help="base URL of the indicator provider"),
    "--key-variable": dict(
        help="the executors' environment variable that holds the access key"
    ),
    "--requests-per-second": dict(
        type=float, default=HttpTransport.requests_per_second
    ),
    "--connections": dict(type=int, default=HttpTransport.connections),
    "--retry-pause": dict(
        type=float, default=fetch.RETRY_PAUSE_SECONDS, help="in seconds"
    ),
    "--run-date": dict(type=date.fromisoformat, help="any day of the month to work on"),
    "--until": dict(type=date.fromisoformat, help="go on through this day's month"),
    "--landed": dict(
        action="store_true",
        help="read the replies that a fetch landed in the warehouse",
    ),
    "--fetched-since": dict(
        type=date.fromisoformat, help="leave out replies from before this day"
    ),
    "--incremental": dict(
        action="store_true", help="update the marts from the touched rows only"
    ),
    "--load-id": dict(
        help="name of this load; a rerun under the same name replaces it"
    ),
    "--rate-csv": dict(help="folder of rate load files"),
    "--indicator-csv": dict(help="folder of indicator load files"),
    "--listed-csv": dict(help="folder of load files of both kinds, with a manifest"),
    "--table": dict(
        choices=list(compaction.APPENDED_TABLES), help="compact only this table"
    ),
    "--output": dict(help="folder in which the export gets a subfolder"),
    "--from-year": dict(type=int, help="first year to score"),
    "--train": dict(
        action="store_true", help="first train the model on the years before"
    ),
    "--every": dict(help="interval between batches, such as '1 minute'"),
    "--save": dict(help="new folder for the whole result as Parquet"),
    "model": dict(choices=list(training.MODEL_MODULES)),
    "streams": dict(nargs="+", choices=list(STREAMS)),
    "name": dict(choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"),
}

_HTTP_OPTIONS = "--key-variable --requests-per-second --connections"
_RESPONSE_OPTIONS = "--landed --fetched-since"

# Command name -> (handler, required arguments, optional arguments).
_COMMANDS = {
    "init": (_init, "--input", ""),
    "refresh-all": (_refresh_all, "--input --warehouse", ""),
    "run-cycle": (
        _run_cycle,
        "--input --warehouse --rate-api --indicator-api --run-date",
        f"--until --retry-pause {_HTTP_OPTIONS}",
    ),
    "build": (_build, "--input --warehouse", "--select --reset"),
    "fetch-rates": (
        _fetch_rates,
        "--input --warehouse --api --run-date",
        f"--until --retry-pause {_HTTP_OPTIONS}",
    ),
    "fetch-indicators": (_fetch_indicators, "--input --warehouse --api", _HTTP_OPTIONS),
    "refresh-rates": (
        _refresh_rates,
        "--input --warehouse",
        f"--run-date --incremental {_RESPONSE_OPTIONS}",
    ),
    "backfill-rates": (_backfill_rates, "--input --warehouse", "--landed"),
    "refresh-indicators": (
        _refresh_indicators,
        "--input --warehouse",
        f"--load-id {_RESPONSE_OPTIONS}",
    ),
    "merge-indicators": (_merge_indicators, "--input --warehouse", _RESPONSE_OPTIONS),
    "load-files": (
        _load_files,
        "--input --warehouse",
        "--rate-csv --indicator-csv --listed-csv",
    ),
    "compact": (_compact, "--warehouse", "--table"),
    "scorecard": (_publish_scorecard, "--warehouse", ""),
    "export-indicators": (
        _export_indicators,
        "--input --output",
        f"--warehouse {_RESPONSE_OPTIONS}",
    ),
    "export-rates": (_export_rates, "--warehouse --output", ""),
    "publish-reports": (_publish_reports, "--warehouse", ""),
    "predict": (_predict, "model --warehouse --from-year", "--train --save"),
    "check": (_check, "--warehouse", ""),
    "stream": (_stream, "streams --input --warehouse", "--every --landed"),
    "query": (_query, "name", "--input --warehouse --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, required_args, optional_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, input=None, warehouse=None)
        for argument in f"{required_args} {optional_args} --prefix".split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = (
                argument in required_args.split()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if not (options.input or options.warehouse):
        parser.error("give --input or --warehouse")
    spark = SparkSession.getActiveSession() or build_session()
    if not options.input and not folders.exists(spark, options.warehouse):
        parser.error(f"there is no warehouse at {options.warehouse}")
    warehouse = (
        Warehouse(spark, options.warehouse, options.prefix)
        if options.warehouse
        else Warehouse.temporary(spark)
    )
    return options.run(warehouse, Inputs(spark, options.input), options) or 0
