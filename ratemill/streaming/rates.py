"""Streaming queries over rate responses and raw rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions import parsing
from ratemill.functions.numbers import percent_change
from ratemill.jobs.build import create_temp_warehouse
from ratemill.jobs.intake import RATE_FEED, quarantine_failed
from ratemill.jobs.rate_refresh import upsert_rates, with_numeric_rate
from ratemill.plans.marts import averages_from_totals, currency_year_totals
from ratemill.plans.staging import parse_raw_rates
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import (
    FETCH_ORDER,
    latest_rates,
    parse_rate_replies,
    rate_rows,
    with_country_name,
)
from ratemill.streaming.runner import start, await_streams
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import by_year
from ratemill.warehouse.tables import COUNTRIES, FCT_USD_AVG, RAW_RATES

ALERT_MOVE_PCT = 10
ALERT_KEY = ["currency_code", "month_start"]

RUNNING_TOTALS = Table(
    "live",
    "currency_year_totals",
    "country_currency_code string, year int, rate_total decimal(28,3), row_count bigint, rate_count bigint",
    by_year("year"),
)
LIVE_AVERAGES = Table(
    "live",
    "fct_usd_avg",
    f"{FCT_USD_AVG.ddl}, row_count bigint, rate_count bigint",
    by_year("year"),
)
MOVE_ALERTS = Table(
    "live",
    "rate_move_alerts",
    "currency_code string, month_start date, previous_rate decimal(8,3), rate decimal(8,3), change_pct double",
    by_year("year(month_start)"),
)


def start_rate_upserts(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into the raw rate table. State holds the latest response per key, so stale late arrivals are ignored."""

    def write_batch(updates: DataFrame, _: int) -> None:
        upsert_rates(warehouse, with_country_name(updates, warehouse.read(COUNTRIES)))

    return start(
        warehouse,
        "rate_upserts",
        latest_rates(parse_rate_replies(responses)),
        write_batch,
        every,
    )


def start_rate_quarantine(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Quarantine failed rate responses as they arrive."""

    def write_batch(failed_responses: DataFrame, _: int) -> None:
        quarantine_failed(warehouse, RATE_FEED, failed_responses)

    return start(
        warehouse,
        "rate_quarantine",
        parse_rate_replies(responses).filter("failed"),
        write_batch,
        every,
    )


def start_yearly_averages(
    warehouse: Warehouse, raw_rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain yearly averages from running totals per currency. Only affected year partitions are rewritten."""

    def write_batch(totals: DataFrame, _: int) -> None:
        years = warehouse.upsert(
            RUNNING_TOTALS, totals, ["country_currency_code", "year"], nulls_match=True
        )
        averages = averages_from_totals(
            warehouse.read(RUNNING_TOTALS, years), warehouse.read(COUNTRIES)
        )
        warehouse.replace(LIVE_AVERAGES, averages, years)

    return start(
        warehouse,
        "yearly_averages",
        currency_year_totals(parse_raw_rates(raw_rates)),
        write_batch,
        every,
    )


def start_stored_averages(
    warehouse: Warehouse, raw_rates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain yearly averages by streaming the warehouse's raw rate table, whose files are rewritten by merges.

    New files are used only to identify the changed years. Those years are recomputed from the table, so a
    rewritten rate replaces its earlier value and nothing is double-counted.
    """

    def write_batch(updates: DataFrame, _: int) -> None:
        years = warehouse.partitions_of(LIVE_AVERAGES, updates)
        # An invalid date parses to a null year, even though it is partitioned by its year prefix.
        months = {
            partition
            for partition in warehouse.partitions(RAW_RATES)
            if years & {*partition.split("/")}
        }
        totals = currency_year_totals(
            parse_raw_rates(warehouse.read(RAW_RATES, months))
        )
        averages = averages_from_totals(totals, warehouse.read(COUNTRIES))
        [(_, partition_expr)] = LIVE_AVERAGES.layout
        warehouse.replace(
            LIVE_AVERAGES,
            averages.filter(expr(partition_expr).isin(list(years))),
            years,
        )

    return start(
        warehouse,
        "stored_averages",
        parse_raw_rates(raw_rates).select("year"),
        write_batch,
        every,
    )


def month_on_month(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched `rate` and `previous_rate` per currency and month; either may be null.

    Each entry contributes to its own month and the next, so a single aggregation holds both rates
    being compared, and a correction updates both affected months.
    """

    def get_latest_raw_rate(months_back: int) -> Column:
        entry = when(
            col("months_back") == months_back, struct(*FETCH_ORDER, "usd_exchange_rate")
        )
        return F.max(entry)["usd_exchange_rate"]

    entries = rate_rows(parse_rate_replies(responses)).withColumn(
        "months_back", explode(lit([0, 1]))
    )
    grouped = entries.groupBy(
        col("country_currency_code").alias("currency_code"),
        add_months(col("date").cast("date"), "months_back").alias("month_start"),
    )
    raw_rates = grouped.agg(
        get_latest_raw_rate(1).alias("previous_rate"),
        get_latest_raw_rate(0).alias("rate"),
    )
    return raw_rates.withColumns(
        {
            column: expr(parsing.parse_rate(column))
            for column in ("previous_rate", "rate")
        }
    )


def start_move_alerts(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain alerts for large month-on-month rate changes, deleting any that a correction invalidates."""
    rate = col("rate")
    previous_rate = col("previous_rate")
    is_alert = (
        (rate > 0)
        & (previous_rate > 0)
        & (F.abs(rate - previous_rate) * 100 >= previous_rate * ALERT_MOVE_PCT)
    )

    def write_batch(updates: DataFrame, _: int) -> None:
        years = warehouse.partitions_of(MOVE_ALERTS, updates)
        unchanged_alerts = warehouse.read(MOVE_ALERTS, years).join(
            updates, ALERT_KEY, "left_anti"
        )
        new_alerts = updates.filter(is_alert).withColumn(
            "change_pct", percent_change(rate, previous_rate)
        )
        warehouse.replace(MOVE_ALERTS, unchanged_alerts.unionByName(new_alerts), years)

    return start(
        warehouse, "move_alerts", month_on_month(responses), write_batch, every
    )


def fx_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into a copy of the raw rate table, and return that table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    responses = inputs.stream("fx_responses")
    await_streams(
        start_rate_upserts(warehouse, responses),
        start_rate_quarantine(warehouse, responses),
    )
    return with_numeric_rate(warehouse.read(RAW_RATES))


def fx_stream_yearly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rates, and return the yearly averages with their row counts."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs)
    await_streams(start_yearly_averages(warehouse, inputs.stream("exchange_rate_raw")))
    return warehouse.read(LIVE_AVERAGES)


def fx_stream_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses, and return the active alerts for rate changes of at least ten percent."""
    warehouse = Warehouse.temporary(spark)
    await_streams(
        start_move_alerts(warehouse, Inputs(spark, data_dir).stream("fx_responses"))
    )
    return warehouse.read(MOVE_ALERTS)
