"""Send requests to the providers through a transport, and write every response to a landing table before use."""

import uuid
from functools import reduce
from time import sleep

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from ratemill.operators.frames import union_all
from ratemill.operators.merge import latest_per_key
from ratemill.scratch import Scratch, materialize
from ratemill.sources.indicator_replies import expected_page_counts, parse_envelopes
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import FETCH_ORDER, parse_rate_replies
from ratemill.sources.replies import deduplicate_replies
from ratemill.sources.requests import (
    INDICATOR_API,
    RATE_API,
    build_indicator_requests,
    with_indicator_url,
    with_rate_url,
)
from ratemill.sources.transports import Transport, replay_transport
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import LANDED_INDICATOR_RESPONSES, LANDED_RATE_RESPONSES

RETRIES = 3
RETRY_PAUSE_SECONDS = 300.0
PAGE_KEY = ("country_code", "indicator_code", "page")
# Maximum pages per series in one request batch, so an invalid page count cannot flood the provider.
PAGES_PER_WAVE = 10_000

# Response columns needed by later batches and the report. They are materialized so a fetch parses each body once.
_ATTEMPT_COLUMNS = ("request_id", "attempt", "response_id", "http_status", "failed")
_RESPONSE_COLUMNS = (
    "request_id",
    *PAGE_KEY,
    "response_id",
    "http_status",
    "is_json",
    "has_data",
    "pages",
)


def _land_responses(
    warehouse: Warehouse, landing: Table, responses: DataFrame
) -> DataFrame:
    """Append responses to the landing table as one load and read them back."""
    return warehouse.read(landing, [warehouse.append(landing, responses)])


def fetch_rates(
    warehouse: Warehouse,
    requests: DataFrame,
    transport: Transport,
    retry_pause: float = RETRY_PAUSE_SECONDS,
    api: str = RATE_API,
) -> DataFrame:
    """Send (request_id, run_date, symbols) requests and report the last attempt and `outcome` of each.

    Failed requests are retried as a batch, so the driver sleeps once per retry and no Spark task is
    blocked waiting. A request that exhausts its retries does not affect the others.
    """
    pending = requests
    scratch = Scratch(warehouse.spark)
    attempts = []
    for attempt in range(1, RETRIES + 2):
        if attempt > 1:
            pending = (
                attempts[-1]
                .filter("failed")
                .select("request_id", "run_date", "symbols")
            )
            if pending.isEmpty():
                break
            sleep(retry_pause)
        batch = with_rate_url(pending, api).withColumn("attempt", lit(attempt))
        parsed = parse_rate_replies(
            _land_responses(warehouse, LANDED_RATE_RESPONSES, transport(batch))
        )
        attempts.append(
            scratch.keep(parsed.select(*_ATTEMPT_COLUMNS, "run_date", "symbols"))
        )

    latest_attempts = latest_per_key(
        union_all(attempts).select(*_ATTEMPT_COLUMNS), ["request_id"], ["attempt"]
    )
    return (
        with_rate_url(requests, api)
        .join(latest_attempts, "request_id", "left")
        .select(
            "request_id",
            "url",
            coalesce("attempt", lit(0)).alias("attempts"),
            "response_id",
            "http_status",
            when(~col("failed"), "ok").otherwise("failed").alias("outcome"),
        )
    )


def _get_next_page_ranges(
    requested: DataFrame, responses: DataFrame, pages_per_wave: int
) -> DataFrame:
    """Return the next page range for each series whose reported `pages` exceeds the `last` page requested.

    `abandoned` flags series whose previous range returned no data.
    """
    page_counts = expected_page_counts(responses).selectExpr(
        "request_id", "pages AS announced", "false AS abandoned"
    )
    series = (
        requested.drop("abandoned")
        .join(page_counts, "request_id", "left")
        .fillna({"abandoned": True})
    )
    pending = (
        series.withColumn("pages", greatest("pages", "announced"))
        .filter("pages > last")
        .drop("announced")
    )
    last_page = col("last") + least(col("pages") - col("last"), lit(pages_per_wave))
    return pending.withColumns({"first": col("last") + 1, "last": last_page})


def fetch_indicators(
    warehouse: Warehouse,
    countries: DataFrame,
    indicators: DataFrame,
    transport: Transport,
    all_pages: bool = True,
    api: str = INDICATOR_API,
    pages_per_wave: int = PAGES_PER_WAVE,
) -> DataFrame:
    """Fetch every indicator for every country and report the `outcome` of each requested page.

    With `all_pages`, each series is paginated in batches up to the highest page count its responses report.
    If a whole batch returns no data for a series that has pages remaining, its next page is reported
    as `abandoned`. Failed requests do not stop the job; they appear as rows in the report.
    """
    first_pages = build_indicator_requests(countries, indicators, uuid.uuid4().hex)
    series = first_pages.withColumns(
        dict.fromkeys(("first", "last", "pages"), col("page"))
    ).drop("page")
    scratch = Scratch(warehouse.spark)
    request_batches = []
    response_batches = []
    abandoned_reports = []
    while True:
        pages = series.withColumn("page", explode(sequence("first", "last"))).select(
            *first_pages.columns
        )
        # Each batch advances at least one page. The explicit filter lets a join-based transport skip earlier pages.
        request_batches.append(pages.filter(col("page") > len(request_batches)))
        responses = _land_responses(
            warehouse,
            LANDED_INDICATOR_RESPONSES,
            transport(with_indicator_url(request_batches[-1], api)),
        )
        response_batches.append(
            scratch.keep(parse_envelopes(responses).select(*_RESPONSE_COLUMNS))
        )
        if not all_pages:
            break
        series = scratch.keep(
            _get_next_page_ranges(series, response_batches[-1], pages_per_wave)
        )
        abandoned_pages = (
            series.filter("abandoned")
            .withColumn("page", col("first"))
            .select(*PAGE_KEY)
        )
        abandoned_reports.append(
            with_indicator_url(abandoned_pages, api).withColumn(
                "outcome", lit("abandoned")
            )
        )
        series = series.filter("NOT abandoned")
        if series.isEmpty():
            break

    outcome = (
        when(col("has_data"), "has_data")
        .when(col("is_json"), "no_data")
        .otherwise("failed")
    )
    outcomes = union_all(response_batches).select(
        *PAGE_KEY, "response_id", "http_status", outcome.alias("outcome")
    )
    requested = (
        union_all(request_batches)
        .join(outcomes, list(PAGE_KEY), "left")
        .fillna({"outcome": "no_reply"})
    )
    report = with_indicator_url(requested, api).select(
        *PAGE_KEY, "url", "response_id", "http_status", "outcome"
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        abandoned_reports,
        report,
    )


def get_recorded_attempts(responses: DataFrame) -> DataFrame:
    """Deduplicate responses, renumber each request's attempts in order from 1, and drop any past the retry limit."""
    attempt_window = Window.partitionBy("request_id").orderBy("attempt", "response_id")
    numbered = deduplicate_replies(responses).withColumn(
        "attempt", row_number().over(attempt_window)
    )
    return numbered.filter(col("attempt") <= RETRIES + 1)


def replay_rate_requests(inputs: Inputs) -> tuple[DataFrame, Transport]:
    """Return the recorded rate requests and a transport that replays their responses."""
    recorded = materialize(get_recorded_attempts(inputs.rate_responses))
    requests = recorded.filter(col("attempt") == 1).select(
        "request_id", "run_date", "symbols"
    )
    return requests, replay_transport(recorded, ("request_id", "attempt"), "run_date")


def replay_indicator_pages(inputs: Inputs) -> Transport:
    """Return a transport that replays the latest recorded response for each page."""
    return replay_transport(
        latest_per_key(inputs.indicator_responses, PAGE_KEY, FETCH_ORDER), PAGE_KEY
    )


def fx_source_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rate fetch against recorded responses and report the outcome of each request."""
    return fetch_rates(
        Warehouse.temporary(spark),
        *replay_rate_requests(Inputs(spark, data_dir)),
        retry_pause=0,
    )


def _replay_indicator_fetch(inputs: Inputs, all_pages: bool) -> DataFrame:
    warehouse = Warehouse.temporary(inputs.spark)
    transport = replay_indicator_pages(inputs)
    return fetch_indicators(
        warehouse, inputs.countries, inputs.indicators, transport, all_pages
    )


def indicator_source_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the first page of every series from recorded responses and report the outcome of each request."""
    return _replay_indicator_fetch(Inputs(spark, data_dir), all_pages=False).drop(
        "page"
    )


def indicator_paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages of every series from recorded responses, so long series are not truncated."""
    return _replay_indicator_fetch(Inputs(spark, data_dir), all_pages=True)
