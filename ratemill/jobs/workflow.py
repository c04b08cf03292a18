"""Entry point for the end-to-end workflow: set up, refresh both feeds, run quality checks and report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from ratemill.jobs.build import (
    INDICATOR_LINEAGE,
    RATE_LINEAGE,
    build_models,
    summarize_relations,
    prepare_warehouse,
    seed_raw,
)
from ratemill.jobs.cycle import (
    load_landed_indicators,
    load_landed_rates,
    run_feeds_concurrently,
)
from ratemill.jobs.indicator_refresh import append_indicators
from ratemill.jobs.rate_refresh import rate_batch, upsert_rates
from ratemill.quality.checks import all_passed
from ratemill.quality.suites import rate_report
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.tables import COUNTRIES, RAW_INDICATORS, RAW_RATES

RATE_CHECK_REPORT = Table(
    "audit",
    "rate_checks",
    "column_name string, check_name string, failing_rows bigint, status string",
)


def check_rates(warehouse: Warehouse) -> bool:
    """Write the rate quality report and return whether all checks passed. Published models are not modified."""
    warehouse.replace(
        RATE_CHECK_REPORT,
        rate_report(warehouse.read(RAW_RATES), warehouse.read(COUNTRIES)),
    )
    return all_passed(warehouse.read(RATE_CHECK_REPORT))


def refresh_all_feeds(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Refresh both feeds and return the row count per relation and the failing row count per check.

    Each feed loads the responses in `inputs`, followed by any landed responses not yet loaded.
    """

    def refresh_rate_feed() -> None:
        seed_raw(warehouse, inputs, RAW_RATES)
        with rate_batch(warehouse, inputs.rate_responses) as batch:
            upsert_rates(warehouse, batch)
        load_landed_rates(warehouse)
        build_models(warehouse, RATE_LINEAGE.view)
        check_rates(warehouse)

    def refresh_indicator_feed() -> None:
        seed_raw(warehouse, inputs, RAW_INDICATORS)
        append_indicators(warehouse, inputs.indicator_responses)
        load_landed_indicators(warehouse)
        build_models(warehouse, INDICATOR_LINEAGE.view)

    prepare_warehouse(warehouse, inputs)
    run_feeds_concurrently(warehouse, refresh_rate_feed, refresh_indicator_feed)

    relation_counts = summarize_relations(warehouse).selectExpr(
        "'relation' AS kind", "relation AS item", "row_count"
    )
    check_id = concat_ws(".", "column_name", "check_name")
    return relation_counts.union(
        warehouse.read(RATE_CHECK_REPORT).select(lit("check"), check_id, "failing_rows")
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on a temporary warehouse and report on its eight relations and sixteen checks."""
    return refresh_all_feeds(Warehouse.temporary(spark), Inputs(spark, data_dir))
