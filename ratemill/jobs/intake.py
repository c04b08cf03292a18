"""Parse landed responses once, and quarantine failures with their body and validation result."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill.functions.numbers import parse_finite_number
from ratemill.operators.frames import union_all
from ratemill.scratch import Scratch
from ratemill.sources.indicator_replies import indicator_rows, parse_indicator_replies
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import (
    parse_rate_replies,
    rate_rows,
    with_country_name,
)
from ratemill.sources.replies import deduplicate_replies, deduplicate_stored_replies
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import (
    FAILED_INDICATOR_RESPONSES,
    FAILED_RATE_RESPONSES,
    RAW_RATES,
)


@dataclass(frozen=True)
class Feed:
    """Ingestion config for a provider: its input table, response parser and quarantine table."""

    name: str
    input_table: str
    parse: Callable[[DataFrame], DataFrame]
    quarantine: Table


RATE_FEED = Feed("fx", "fx_responses", parse_rate_replies, FAILED_RATE_RESPONSES)
INDICATOR_FEED = Feed(
    "indicator",
    "indicator_responses",
    parse_indicator_replies,
    FAILED_INDICATOR_RESPONSES,
)
FEEDS = (RATE_FEED, INDICATOR_FEED)


def quarantine_failed(warehouse: Warehouse, feed: Feed, parsed: DataFrame) -> None:
    """Append failed responses to the feed's quarantine table, deduplicated by `response_id`."""
    warehouse.append_new(
        feed.quarantine, deduplicate_replies(parsed.filter("failed")), ["response_id"]
    )


def _ingest_responses(
    warehouse: Warehouse, feed: Feed, responses: DataFrame, scratch: Scratch
) -> DataFrame:
    parsed = scratch.keep(feed.parse(responses))
    quarantine_failed(warehouse, feed, parsed)
    return parsed


@contextmanager
def taken_in(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> Iterator[DataFrame]:
    """Yield all parsed responses, materialized for the `with` block, after copying failures to quarantine."""
    with Scratch(warehouse.spark) as scratch:
        yield _ingest_responses(warehouse, feed, responses, scratch)


@contextmanager
def taken_in_once(
    warehouse: Warehouse, feed: Feed, responses: DataFrame
) -> Iterator[DataFrame]:
    """Like `taken_in`, but deduplicate redelivered responses first."""
    with Scratch(warehouse.spark) as scratch:
        yield _ingest_responses(
            warehouse, feed, deduplicate_stored_replies(responses, scratch), scratch
        )


def _ingest_into_temp_warehouse(inputs: Inputs, feed: Feed) -> DataFrame:
    scratch = Scratch(inputs.spark)
    responses = deduplicate_stored_replies(inputs.read(feed.input_table), scratch)
    return _ingest_responses(
        Warehouse.temporary(inputs.spark), feed, responses, scratch
    )


def fx_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into raw rate rows, each with its response ID and numeric rate."""
    inputs = Inputs(spark, data_dir)
    rates = with_country_name(
        rate_rows(_ingest_into_temp_warehouse(inputs, RATE_FEED)), inputs.countries
    )
    usd_rate = parse_finite_number(col("usd_exchange_rate"))
    return rates.select(
        "response_id", *RAW_RATES.schema.names, usd_rate.alias("usd_rate")
    )


def indicator_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into raw indicator rows, dropping observations that have no value."""
    return indicator_rows(
        _ingest_into_temp_warehouse(Inputs(spark, data_dir), INDICATOR_FEED)
    )


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result of every response in both feeds, so a partial load is not mistaken for a success."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        _ingest_into_temp_warehouse(inputs, feed).select(
            lit(feed.name).alias("feed"), "response_id", "verdict", "row_count"
        )
        for feed in FEEDS
    )
