"""Yearly indicator refresh: append to the raw table, or upsert into the current values table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from ratemill import schemas
from ratemill.jobs.build import INDICATOR_LINEAGE, build_models, create_temp_warehouse
from ratemill.jobs.intake import INDICATOR_FEED, taken_in_once
from ratemill.operators.merge import latest_per_key
from ratemill.plans.indicator_series import (
    LOAD_ORDER,
    VALUE_KEY,
    is_valid_reading,
    latest_values,
    valid_readings,
)
from ratemill.scratch import materialize
from ratemill.sources.indicator_replies import indicator_rows
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import BY_LOAD
from ratemill.warehouse.tables import FCT_INDICATOR, RAW_INDICATORS

CURRENT_VALUES = Table(
    "marts",
    "indicator_current",
    "country_code string, indicator_code string, year int, indicator_value double, "
    "retrieved_at timestamp_ntz, response_id bigint",
    BY_LOAD,
    keys=VALUE_KEY,
    # Break ties in favor of rows seeded from the raw table, which have a null response_id.
    precedence=(*LOAD_ORDER, "response_id IS NULL", "response_id"),
)
MISSING_KEY_OBSERVATIONS = Table(
    "audit",
    "unkeyed_observations",
    f"response_id bigint, {schemas.INDICATOR_RAW}",
    BY_LOAD,
)


def append_indicators(
    warehouse: Warehouse, responses: DataFrame, load_id: str | None = None
) -> None:
    """Append the observations in `responses` to the raw table as one load. Failed responses are quarantined."""
    with taken_in_once(warehouse, INDICATOR_FEED, responses) as parsed:
        warehouse.append(RAW_INDICATORS, indicator_rows(parsed), load_id)


def refresh_indicators(
    warehouse: Warehouse, responses: DataFrame, load_id: str | None = None
) -> None:
    """Append all observations as one load, then rebuild the indicator models, even if the load is empty.

    Each run appends a new load. To make retries idempotent, a scheduler should pass its run ID as `load_id`.
    """
    append_indicators(warehouse, responses, load_id)
    build_models(warehouse, INDICATOR_LINEAGE.view)


def _get_rows_to_upsert(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch rows that are new or supersede all existing rows for their key, with their merge `action`."""
    precedence = struct(*map(expr, CURRENT_VALUES.precedence))
    existing_precedence = col("standing")
    matched_by_key = existing.join(batch, list(VALUE_KEY), "left_semi").groupBy(
        *VALUE_KEY
    )
    joined = batch.join(
        matched_by_key.agg(F.max(precedence).alias("standing")), list(VALUE_KEY), "left"
    )
    action = when(existing_precedence.isNull(), "inserted").when(
        precedence > existing_precedence, "updated"
    )
    return joined.withColumn("action", action).dropna(subset="action").drop("standing")


def merge_indicators(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Idempotently upsert responses into the current values table and return the changed rows.

    The table is seeded with the raw table's latest values. A stale response never overwrites a newer value.
    Observations without a valid key, such as quarterly ones, are quarantined.
    """
    if not warehouse.partitions(CURRENT_VALUES):
        initial_values = latest_values(warehouse.read(RAW_INDICATORS))
        warehouse.append(
            CURRENT_VALUES, initial_values.withColumn("response_id", lit(None))
        )
    with taken_in_once(warehouse, INDICATOR_FEED, responses) as parsed:
        rows = indicator_rows(parsed)
        warehouse.append_new(
            MISSING_KEY_OBSERVATIONS, rows.filter(~is_valid_reading()), ["response_id"]
        )
        batch = latest_per_key(
            valid_readings(rows, "response_id"), VALUE_KEY, (*LOAD_ORDER, "response_id")
        )
        changes = materialize(
            _get_rows_to_upsert(batch, warehouse.read_loads(CURRENT_VALUES))
        )
    warehouse.append(CURRENT_VALUES, changes)
    return changes


def indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed responses to a copy of the raw indicators, and return the rebuilt fact table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_INDICATORS)
    refresh_indicators(warehouse, inputs.indicator_responses)
    return warehouse.read(FCT_INDICATOR)


def indicator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed responses and return the current values with their response ID and merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs)
    actions = merge_indicators(warehouse, inputs.indicator_responses).select(
        *VALUE_KEY, "action"
    )
    return (
        warehouse.read(CURRENT_VALUES)
        .join(actions, list(VALUE_KEY), "left")
        .fillna({"action": "kept"})
    )
