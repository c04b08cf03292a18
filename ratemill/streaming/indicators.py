"""Streaming queries over indicator responses and raw indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratemill import schemas
from ratemill.jobs.intake import INDICATOR_FEED, quarantine_failed
from ratemill.plans.indicator_series import LOAD_ORDER, SERIES_KEY, newest_readings
from ratemill.sources.indicator_replies import indicator_rows, parse_indicator_replies
from ratemill.sources.inputs import Inputs
from ratemill.sources.replies import deduplicate_replies
from ratemill.streaming.runner import start, await_streams
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import BY_LOAD

OBSERVATIONS = Table(
    "live",
    "indicator_observations",
    f"response_id bigint, {schemas.INDICATOR_RAW}",
    BY_LOAD,
)
LATEST_READINGS = Table(
    "live",
    "indicator_newest",
    "country_code string, indicator_code string, year int, indicator_value double, retrieved_at timestamp_ntz",
    BY_LOAD,
    keys=SERIES_KEY,
    precedence=("year", *LOAD_ORDER),
)


def start_indicator_appends(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each response's observations exactly once.

    Stateful deduplication drops redelivered responses, and a replayed batch overwrites its own load partition.
    """

    def write_batch(parsed_responses: DataFrame, batch_id: int) -> None:
        warehouse.append(
            OBSERVATIONS, indicator_rows(parsed_responses), f"batch-{batch_id}"
        )
        quarantine_failed(warehouse, INDICATOR_FEED, parsed_responses)

    return start(
        warehouse,
        "indicator_appends",
        parse_indicator_replies(deduplicate_replies(responses)),
        write_batch,
        every,
    )


def start_newest_readings(
    warehouse: Warehouse, raw_indicators: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per series. Late-arriving or duplicate rows never replace a newer reading."""

    def write_batch(readings: DataFrame, _: int) -> None:
        warehouse.append(LATEST_READINGS, readings)

    return start(
        warehouse,
        "newest_readings",
        newest_readings(raw_indicators),
        write_batch,
        every,
    )


def indicator_stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into an empty observations table, and return that table."""
    warehouse = Warehouse.temporary(spark)
    await_streams(
        start_indicator_appends(
            warehouse, Inputs(spark, data_dir).stream("indicator_responses")
        )
    )
    return warehouse.read(OBSERVATIONS)


def indicator_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw indicators, and return the latest reading per country and indicator."""
    warehouse = Warehouse.temporary(spark)
    await_streams(
        start_newest_readings(
            warehouse, Inputs(spark, data_dir).stream("indicator_raw")
        )
    )
    return warehouse.read(LATEST_READINGS)
