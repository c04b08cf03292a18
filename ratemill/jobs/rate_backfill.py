"""Resumable multi-month rate backfill that tracks its progress in a ledger table.

Each month moves through three states: `opened` before the raw table is modified, when its original row
count is recorded; `loaded` once its responses are merged; and `published` once the marts are rebuilt.
Every step is idempotent, and landed responses are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, count_distinct, lit, xxhash64

from ratemill.functions.periods import format_month_start
from ratemill.jobs.build import RATE_LINEAGE, build_models, create_temp_warehouse
from ratemill.jobs.intake import RATE_FEED, taken_in
from ratemill.jobs.rate_refresh import upsert_rates
from ratemill.scratch import Scratch
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import RATE_KEY, latest_rates, with_country_name
from ratemill.warehouse import Warehouse
from ratemill.warehouse.tables import COUNTRIES, RATE_LEDGER, RAW_RATES

SIMULATED_INTERRUPT_DATE = "2026-01-01"


def _get_pending_months(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Return the months that were never fully loaded, or whose set of responses has changed since loading."""
    landed = (
        responses.select(
            format_month_start(col("run_date")).alias("date"), "response_id"
        )
        .distinct()
        .groupBy("date")
        .agg(
            count("*").alias("responses"),
            bit_xor(xxhash64("response_id")).alias("fingerprint"),
        )
    )
    return landed.join(
        warehouse.read(RATE_LEDGER).filter(col("state") != "opened"),
        landed.columns,
        "left_anti",
    )


def _update_ledger(
    warehouse: Warehouse, months: DataFrame, state: str, *monthly_counts: DataFrame
) -> None:
    for counts in monthly_counts:
        months = months.join(counts, "date", "left")
    months = months.fillna(0).withColumn("state", lit(state))
    # Never overwrite original_rows, or a rerun would report inserts as updates.
    update_cols = [
        column for column in months.columns if column not in ("date", "original_rows")
    ]
    warehouse.upsert(RATE_LEDGER, months, ["date"], update_cols)


def load_pending_months(warehouse: Warehouse, responses: DataFrame) -> None:
    """Upsert pending months into the raw table. `responses` must be complete for every month it covers."""
    with Scratch(warehouse.spark) as scratch:
        pending = scratch.keep(_get_pending_months(warehouse, responses))
        partitions = warehouse.partitions_of(RAW_RATES, pending)
        if not partitions:
            return
        original_counts = (
            warehouse.read(RAW_RATES, partitions)
            .groupBy("date")
            .agg(count("*").alias("original_rows"))
        )
        _update_ledger(warehouse, pending, "opened", original_counts)

        month = format_month_start(col("run_date"))
        with taken_in(
            warehouse,
            RATE_FEED,
            responses.join(pending, month == col("date"), "left_semi"),
        ) as parsed:
            batch = scratch.keep(
                with_country_name(latest_rates(parsed), warehouse.read(COUNTRIES))
            )
            upsert_rates(warehouse, batch)
            failure_counts = (
                parsed.filter("failed")
                .groupBy(month.alias("date"))
                .agg(count_distinct("response_id").alias("failed_responses"))
            )
            stored_counts = (
                warehouse.read(RAW_RATES, partitions)
                .join(batch.select(*RATE_KEY, "response_id"), list(RATE_KEY), "left")
                .groupBy("date")
                .agg(
                    count("response_id").alias("merged_rows"),
                    count("*").alias("stored_rows"),
                )
            )
            _update_ledger(warehouse, pending, "loaded", failure_counts, stored_counts)


def publish_loaded_months(warehouse: Warehouse) -> None:
    """Rebuild the rate view and marts if any loaded month is not yet published."""
    unpublished = (
        warehouse.read(RATE_LEDGER).filter(col("state") == "loaded").select("date")
    )
    if not unpublished.isEmpty():
        build_models(warehouse, RATE_LINEAGE.view)
        _update_ledger(warehouse, unpublished, "published")


def backfill_rates(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Start or resume the backfill, and return the ledger with row counts relative to the original table."""
    load_pending_months(warehouse, responses)
    publish_loaded_months(warehouse)
    rows_inserted = col("stored_rows") - col("original_rows")
    return warehouse.read(RATE_LEDGER).select(
        col("date").cast("date").alias("month_start"),
        "responses",
        "failed_responses",
        rows_inserted.alias("rows_inserted"),
        (col("merged_rows") - rows_inserted).alias("rows_updated"),
        "stored_rows",
    )


def fx_refresh_restart(
    spark: SparkSession, data_dir: str, stop_before: str = SIMULATED_INTERRUPT_DATE
) -> DataFrame:
    """Simulate a restart: load the earlier months without publishing, resume the backfill, and return the ledger."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    load_pending_months(
        warehouse, inputs.rate_responses.filter(col("run_date") < stop_before)
    )
    return backfill_rates(warehouse, inputs.rate_responses)
