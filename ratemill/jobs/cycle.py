"""Scheduled end-to-end pipeline: fetch from the providers, land responses, load new data and rebuild the marts."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ratemill.jobs import fetch
from ratemill.jobs.build import (
    INDICATOR_LINEAGE,
    RATE_LINEAGE,
    RAW_TABLES,
    build_models,
    prepare_warehouse,
)
from ratemill.jobs.indicator_refresh import append_indicators
from ratemill.jobs.rate_refresh import rate_batch, upsert_rates
from ratemill.operators.frames import create_local_frame
from ratemill.sources.inputs import Inputs
from ratemill.sources.requests import INDICATOR_API, RATE_API
from ratemill.sources.transports import Transport
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import (
    COUNTRIES,
    INDICATOR_LIST,
    LANDED_INDICATOR_RESPONSES,
    LANDED_RATE_RESPONSES,
    LOADED_INDICATOR_FETCHES,
    LOADED_RATE_FETCHES,
)

# Audit tables for the failed requests and missing pages of the latest cycle.
FAILED_RATE_REQUESTS = Table(
    "audit",
    "failed_rate_requests",
    "request_id bigint, url string, attempts int, response_id bigint, http_status int",
)
MISSING_PAGES = Table(
    "audit",
    "missing_indicator_pages",
    "country_code string, indicator_code string, page int, url string, http_status int, outcome string",
)


@dataclass(frozen=True)
class Providers:
    """Transports, API endpoints and retry delay for the rate and indicator providers."""

    rates: Transport
    indicators: Transport
    rate_api: str = RATE_API
    indicator_api: str = INDICATOR_API
    retry_pause: float = fetch.RETRY_PAUSE_SECONDS


def run_feeds_concurrently(warehouse: Warehouse, *feeds: Callable[[], None]) -> None:
    """Run feeds concurrently and raise any errors once all have finished. Feeds must not write to the same table."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(warehouse.spark)(feed))
            for feed in feeds
        ]
    if errors := [future.exception() for future in futures if future.exception()]:
        raise ExceptionGroup("Not every feed could be refreshed.", errors)


def _get_pending_loads(
    warehouse: Warehouse, landing: Table, load_log: Table, since: date | None = None
) -> list[str]:
    """Return the IDs of landed loads not yet in the raw table. Each fetch since the last run adds only a few."""
    landed = warehouse.read_loads(landing)
    landed = landed.filter(col("fetched_at") >= since) if since else landed
    load_ids = landed.selectExpr("load_id AS landed_load").distinct()
    return sorted(
        load_id
        for [load_id] in load_ids.join(
            warehouse.read(load_log), "landed_load", "left_anti"
        ).collect()
    )


def _mark_loaded(warehouse: Warehouse, load_log: Table, load_ids: list[str]) -> None:
    warehouse.append(
        load_log,
        create_local_frame(warehouse.spark, zip(load_ids), load_log.ddl).coalesce(1),
    )


def load_landed_rates(warehouse: Warehouse) -> None:
    """Upsert pending landed rate fetches. The upsert is idempotent, so an interrupted run is safe to retry."""
    if pending_ids := _get_pending_loads(
        warehouse, LANDED_RATE_RESPONSES, LOADED_RATE_FETCHES
    ):
        with rate_batch(
            warehouse, warehouse.read(LANDED_RATE_RESPONSES, pending_ids)
        ) as batch:
            upsert_rates(warehouse, batch)
        _mark_loaded(warehouse, LOADED_RATE_FETCHES, pending_ids)


def load_landed_indicators(warehouse: Warehouse, since: date | None = None) -> None:
    """Append pending landed indicator fetches, skipping any that finished before `since`.

    Each load ID is derived from the landing load ID, so a retry overwrites the load instead of duplicating it.
    """
    if pending_ids := _get_pending_loads(
        warehouse, LANDED_INDICATOR_RESPONSES, LOADED_INDICATOR_FETCHES, since
    ):
        for load_id in pending_ids:
            append_indicators(
                warehouse,
                warehouse.read(LANDED_INDICATOR_RESPONSES, [load_id]),
                f"landed-{load_id}",
            )
        _mark_loaded(warehouse, LOADED_INDICATOR_FETCHES, pending_ids)


def run_cycle(
    warehouse: Warehouse, providers: Providers, rate_requests: DataFrame
) -> None:
    """Fetch and load the requested rates and all listed indicators into a prepared warehouse, and rebuild its marts."""

    def run_rate_feed() -> None:
        report = fetch.fetch_rates(
            warehouse,
            rate_requests,
            providers.rates,
            providers.retry_pause,
            providers.rate_api,
        )
        warehouse.replace(FAILED_RATE_REQUESTS, report.filter("outcome = 'failed'"))
        load_landed_rates(warehouse)
        build_models(warehouse, RATE_LINEAGE.view)

    def run_indicator_feed() -> None:
        lookups = warehouse.read(COUNTRIES), warehouse.read(INDICATOR_LIST)
        report = fetch.fetch_indicators(
            warehouse, *lookups, providers.indicators, api=providers.indicator_api
        )
        warehouse.replace(
            MISSING_PAGES,
            report.filter(
                "outcome != 'has_data' AND (outcome != 'no_data' OR page > 1)"
            ),
        )
        load_landed_indicators(warehouse)
        build_models(warehouse, INDICATOR_LINEAGE.view)

    run_feeds_concurrently(warehouse, run_rate_feed, run_indicator_feed)


def count_fact_rows(warehouse: Warehouse) -> DataFrame:
    """Return the average rate and each feed's row count per country and year in either published fact table."""
    keys = ("country_code", "year")
    facts = warehouse.published("marts", "fct_usd_avg")
    for layer, name, count_col in (
        ("staging", RATE_LINEAGE.view, "rate_rows"),
        ("marts", "fct_indicator", "indicator_rows"),
    ):
        facts = facts.unionByName(
            warehouse.published(layer, name).select(*keys, lit(1).alias(count_col)),
            True,
        )
    counts = (count(name).alias(name) for name in ("rate_rows", "indicator_rows"))
    return facts.groupBy(*keys).agg(
        F.max("avg_usd_exchange_rate").alias("avg_usd_exchange_rate"), *counts
    )


def fetch_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two cycles on recorded responses plus an extra load, and return fact counts per country and year."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    prepare_warehouse(warehouse, inputs, *RAW_TABLES)
    requests, rate_transport = fetch.replay_rate_requests(inputs)
    for _ in range(2):
        run_cycle(
            warehouse,
            Providers(
                rate_transport, fetch.replay_indicator_pages(inputs), retry_pause=0
            ),
            requests,
        )
    load_landed_rates(warehouse)
    load_landed_indicators(warehouse)
    return count_fact_rows(warehouse)
