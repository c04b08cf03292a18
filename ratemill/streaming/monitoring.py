"""Streaming queries that monitor provider health from HTTP statuses, without reading response bodies."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.periods import epoch_seconds, hour_start
from ratemill.jobs.intake import FEEDS
from ratemill.operators.frames import union_all
from ratemill.operators.joins import lookup_join
from ratemill.sources.inputs import Inputs
from ratemill.sources.replies import (
    FIRST_ERROR_STATUS,
    call_succeeded,
    deduplicate_replies,
)
from ratemill.streaming.runner import start, await_streams
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import BY_LOAD, by_day, by_year

OUTAGE_MIN_RESPONSES = 3
RECOVERY_WINDOW = timedelta(minutes=20)

HOURLY_HEALTH = Table(
    "live",
    "provider_health",
    "feed string, hour_start timestamp_ntz, responses bigint, "
    "transport_errors bigint, http_errors bigint, outage boolean",
    by_year("year(hour_start)"),
)
RATE_CALLS = Table(
    "live",
    "rate_calls",
    "response_id bigint, request_id bigint, fetched_at timestamp_ntz, succeeded boolean, slot bigint",
    by_day(
        f"date_from_unix_date(int(floor(slot / {timedelta(days=1) // RECOVERY_WINDOW})))"
    ),
)
RECOVERIES = Table(
    "live",
    "rate_call_recoveries",
    "response_id bigint, request_id bigint, failed_at timestamp_ntz, recovery_id bigint, recovered_at timestamp_ntz",
    BY_LOAD,
    keys=("response_id",),
    # A late response can only add a recovery, or replace it with an earlier one or one with a smaller id.
    precedence=("failed_at - recovered_at", "~recovery_id"),
)


def hourly_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count responses and errors per feed and clock hour.

    An hour is an outage if it has at least `OUTAGE_MIN_RESPONSES` responses and at least half of them failed.
    """
    calls = union_all(
        responses.select(
            lit(name).alias("feed"), "response_id", "fetched_at", "http_status"
        )
        for name, responses in feeds.items()
    )
    status = col("http_status")
    hourly_counts = (
        calls.dropDuplicates(["feed", "response_id"])
        .groupBy("feed", hour_start(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if(status.isNull()).alias("transport_errors"),
            count_if(status >= FIRST_ERROR_STATUS).alias("http_errors"),
        )
    )
    responses = col("responses")
    errors = col("transport_errors") + col("http_errors")
    return hourly_counts.withColumn(
        "outage", (responses >= OUTAGE_MIN_RESPONSES) & (2 * errors >= responses)
    )


def start_health_watch(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], every: str | None = None
) -> StreamingQuery:
    """Maintain hourly health metrics for the given feeds. Late responses count in the hour they were fetched."""

    def write_batch(hourly_metrics: DataFrame, _: int) -> None:
        warehouse.upsert(HOURLY_HEALTH, hourly_metrics, ["feed", "hour_start"])

    return start(warehouse, "provider_health", hourly_health(feeds), write_batch, every)


def _assign_time_buckets(calls: DataFrame) -> DataFrame:
    """Assign calls to time buckets the size of the recovery window. Successes also go in the previous bucket."""
    bucket = floor(
        floor(epoch_seconds(col("fetched_at"))) / RECOVERY_WINDOW.total_seconds()
    )
    buckets = when(col("succeeded"), array(bucket - 1, bucket)).otherwise(array(bucket))
    return calls.withColumn("slot", explode(buckets))


def _match_recoveries(bucketed_calls: DataFrame) -> DataFrame:
    """Match each failure to its request's next success within the recovery window, in one reverse pass per bucket."""
    # Failures sort first on timestamp ties, so only strictly later successes precede them.
    latest_first = Window.partitionBy("request_id", "slot").orderBy(
        desc("fetched_at"), "succeeded"
    )
    success = when(col("succeeded"), struct("fetched_at", "response_id"))
    next_success = col("following")
    recovery = when(
        next_success["fetched_at"] <= col("fetched_at") + RECOVERY_WINDOW, next_success
    )
    return (
        bucketed_calls.withColumn(
            "following",
            F.min(success).over(latest_first.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .filter(~col("succeeded"))
        .select(
            "response_id",
            "request_id",
            col("fetched_at").alias("failed_at"),
            recovery["response_id"].alias("recovery_id"),
            recovery["fetched_at"].alias("recovered_at"),
        )
    )


def start_recovery_watch(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table that matches each failed rate call to its successful retry, if any.

    A stream-stream join would need a watermark and drop late responses. Instead, calls are logged to a table
    partitioned by day. Each batch reads only its own partitions and rematches only the affected time buckets.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        bucketed_calls = _assign_time_buckets(deduplicate_replies(batch))
        day_partitions = warehouse.upsert(
            RATE_CALLS, bucketed_calls, ["response_id", "slot"]
        )
        affected_keys = bucketed_calls.select("request_id", "slot").distinct()
        logged_calls = lookup_join(
            warehouse.read(RATE_CALLS, day_partitions),
            affected_keys,
            affected_keys.columns,
        )
        warehouse.append(RECOVERIES, _match_recoveries(logged_calls))

    calls = responses.select(
        "response_id", "request_id", "fetched_at", call_succeeded().alias("succeeded")
    )
    return start(warehouse, "rate_call_recoveries", calls, write_batch, every)


def source_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both providers' responses, and return their hourly failure counts with outages flagged."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    await_streams(
        start_health_watch(
            warehouse, {feed.name: inputs.stream(feed.input_table) for feed in FEEDS}
        )
    )
    return warehouse.read(HOURLY_HEALTH)


def fx_stream_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rate responses, and return each failed call with its recovery within twenty minutes, if any."""
    warehouse = Warehouse.temporary(spark)
    await_streams(
        start_recovery_watch(warehouse, Inputs(spark, data_dir).stream("fx_responses"))
    )
    return warehouse.read(RECOVERIES)
