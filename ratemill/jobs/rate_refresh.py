"""Monthly rate refresh: upsert landed responses into the raw table, then rebuild the downstream models."""

from calendar import monthrange
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from ratemill.functions.numbers import parse_finite_number
from ratemill.jobs.build import RATE_LINEAGE, build_models, create_temp_warehouse
from ratemill.jobs.intake import RATE_FEED, taken_in
from ratemill.operators.merge import detect_changes, with_merge_action
from ratemill.plans.marts import country_dimension, yearly_averages
from ratemill.plans.staging import stage_rates
from ratemill.scratch import Scratch, cached, materialize
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import (
    RATE_KEY,
    RATE_VALUES,
    latest_rates,
    with_country_name,
)
from ratemill.warehouse import Warehouse
from ratemill.warehouse.tables import COUNTRIES, DIM_COUNTRIES, FCT_USD_AVG, RAW_RATES

AVERAGE_KEY = ("country_code", "year")


def upsert_rates(warehouse: Warehouse, batch: DataFrame) -> set[str]:
    """Upsert rates on currency and date, preserving existing country names, and return the batch's partitions.

    A month partition is rewritten only if it has a new or changed rate.
    """
    warehouse.recover(RAW_RATES)
    with cached(batch), Scratch(warehouse.spark) as scratch:
        if partitions := warehouse.partitions_of(RAW_RATES, batch):
            changes = scratch.keep(
                detect_changes(
                    batch, warehouse.read(RAW_RATES, partitions), RATE_KEY, RATE_VALUES
                )
            )
            warehouse.upsert(
                RAW_RATES,
                changes,
                RATE_KEY,
                RATE_VALUES,
                inserted=changes.filter("action = 'inserted'"),
            )
            warehouse.register(RAW_RATES)
    return partitions


def _read_year_partitions(warehouse: Warehouse, years: set[str]) -> DataFrame:
    """Read the raw rates in the given year partitions."""
    months = {
        partition
        for partition in warehouse.partitions(RAW_RATES)
        if partition.split("/")[0] in years
    }
    return warehouse.read(RAW_RATES, months)


@contextmanager
def rate_batch(warehouse: Warehouse, responses: DataFrame) -> Iterator[DataFrame]:
    """Yield the latest fetched rate per currency and month, ready to upsert. Failed responses are quarantined.

    Duplicate responses cannot change the latest rate, so deduplication is skipped to avoid shuffling their bodies.
    """
    with taken_in(warehouse, RATE_FEED, responses) as parsed:
        with cached(
            with_country_name(latest_rates(parsed), warehouse.read(COUNTRIES))
        ) as batch:
            yield batch


def _filter_to_run_month(responses: DataFrame, run_date: date | None) -> DataFrame:
    if run_date is None:
        return responses
    last_day = monthrange(run_date.year, run_date.month)[1]
    return responses.filter(
        col("run_date").between(run_date.replace(day=1), run_date.replace(day=last_day))
    )


def refresh_rates(
    warehouse: Warehouse, responses: DataFrame, run_date: date | None = None
) -> None:
    """Idempotently load responses for the month of `run_date` (all months if None) and rebuild the rate models."""
    with rate_batch(warehouse, _filter_to_run_month(responses, run_date)) as batch:
        upsert_rates(warehouse, batch)
    build_models(warehouse, RATE_LINEAGE.view)


def refresh_rates_incrementally(
    warehouse: Warehouse, responses: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Like `refresh_rates`, but update both marts from the affected rows only. Return the old and new averages."""
    for mart in (FCT_USD_AVG, DIM_COUNTRIES):
        if not warehouse.partitions(mart):
            build_models(warehouse, mart.name)
    with rate_batch(warehouse, _filter_to_run_month(responses, run_date)) as batch:
        partitions = upsert_rates(warehouse, batch)
        # The upsert never deletes rows or changes country names, so the dimension only needs inserts.
        dim_rows = country_dimension(
            warehouse.read(RAW_RATES, partitions), warehouse.read(COUNTRIES)
        )
        warehouse.upsert(DIM_COUNTRIES, dim_rows, dim_rows.columns, nulls_match=True)
        return _refresh_affected_averages(warehouse, batch)


def _refresh_affected_averages(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Recompute averages for the batch's years only, and rewrite only the mart partitions that changed."""
    countries = warehouse.read(COUNTRIES)
    join_key = struct(*AVERAGE_KEY).alias("group")
    staged = stage_rates(batch, countries)
    years = warehouse.partitions_of(FCT_USD_AVG, staged)

    old_avg = col("old_avg")
    new_avg = col("new_avg")
    average = col("avg_usd_exchange_rate")
    before = warehouse.read(FCT_USD_AVG, years).select(
        join_key, average.alias("old_avg"), lit(True).alias("known")
    )
    after = yearly_averages(_read_year_partitions(warehouse, years), countries).select(
        join_key, average.alias("new_avg")
    )
    change_type = (
        when(col("known").isNull(), "new")
        .when(old_avg.eqNullSafe(new_avg), "same")
        .otherwise("changed")
    )
    diff = (
        staged.select(join_key)
        .distinct()
        .join(after, "group")
        .join(before, "group", "left")
    )
    diff = materialize(
        diff.select("group.*", old_avg, new_avg, change_type.alias("change"))
    )

    changes = diff.filter(col("change") != "same").withColumnRenamed(
        "new_avg", "avg_usd_exchange_rate"
    )
    warehouse.upsert(FCT_USD_AVG, changes, AVERAGE_KEY, nulls_match=True)
    return diff


def with_numeric_rate(raw_rates: DataFrame) -> DataFrame:
    """Replace the rate string with a numeric `usd_rate` column, so formatting differences are ignored."""
    numeric = raw_rates.withColumn(
        "usd_exchange_rate", parse_finite_number(col("usd_exchange_rate"))
    )
    return numeric.withColumnRenamed("usd_exchange_rate", "usd_rate")


def fx_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the raw rates from all landed responses, and return the yearly averages."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    refresh_rates(warehouse, inputs.rate_responses)
    return warehouse.read(FCT_USD_AVG)


def fx_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed responses into a copy of the raw rates, marking each row inserted, updated or kept."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    with rate_batch(warehouse, inputs.rate_responses) as batch:
        actions = materialize(
            with_merge_action(batch.select(*RATE_KEY), inputs.raw_rates, RATE_KEY)
        )
        upsert_rates(warehouse, batch)
    merged = with_numeric_rate(warehouse.read(RAW_RATES))
    return (
        merged.join(actions, list(RATE_KEY), "left")
        .fillna({"action": "kept"})
        .select(*merged.columns, "action")
    )


def fct_usd_avg_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed responses into a copy of the raw rates, and return a diff of the affected averages."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    warehouse.replace(FCT_USD_AVG, yearly_averages(inputs.raw_rates, inputs.countries))
    return refresh_rates_incrementally(warehouse, inputs.rate_responses)
