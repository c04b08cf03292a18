"""Set up the warehouse and publish its models: staging as views, marts as tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ratemill import folders
from ratemill.operators.frames import union_all
from ratemill.plans import marts, staging
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import BY_LOAD
from ratemill.warehouse.tables import (
    COUNTRIES,
    DIM_COUNTRIES,
    DIM_INDICATORS,
    FCT_INDICATOR,
    FCT_USD_AVG,
    INDICATOR_LIST,
    LOADED_INDICATOR_FETCHES,
    LOADED_RATE_FETCHES,
    MERGED_RATE_FILES,
    RATE_LEDGER,
    RAW_INDICATORS,
    RAW_RATES,
)

LAYERS = ("raw", "staging", "marts")
RAW_TABLES = (RAW_RATES, RAW_INDICATORS)

_UNPARSEABLE_SCHEMA = "column_name string, text string, row_count bigint"
UNPARSEABLE_RATES = Table("audit", "unreadable_rates", _UNPARSEABLE_SCHEMA)
UNPARSEABLE_INDICATORS = Table("audit", "unreadable_indicators", _UNPARSEABLE_SCHEMA)


@dataclass(frozen=True)
class Mart:
    """A table that is fully rebuilt from a raw table and the country lookup table."""

    table: Table
    plan: Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class ModelLineage:
    """A raw table, its staging view and the downstream marts."""

    raw: Table
    view: str
    view_sql: Callable[[Warehouse], str]
    marts: tuple[Mart, ...]


RATE_LINEAGE = ModelLineage(
    RAW_RATES,
    "stg_exchange_rate",
    lambda warehouse: staging.stage_rates_sql(
        warehouse.register(RAW_RATES), warehouse.register(COUNTRIES)
    ),
    (
        Mart(FCT_USD_AVG, marts.yearly_averages),
        Mart(DIM_COUNTRIES, marts.country_dimension),
    ),
)
INDICATOR_LINEAGE = ModelLineage(
    RAW_INDICATORS,
    "stg_indicator",
    lambda warehouse: staging.stage_indicators_sql(warehouse.register(RAW_INDICATORS)),
    (
        Mart(
            FCT_INDICATOR,
            lambda raw_df, _: marts.indicator_facts(staging.stage_indicators(raw_df)),
        ),
        Mart(
            DIM_INDICATORS,
            lambda raw_df, _: marts.indicator_dimension(
                staging.stage_indicators(raw_df)
            ),
        ),
    ),
)
LINEAGES = (RATE_LINEAGE, INDICATOR_LINEAGE)
MODELS = tuple(
    name
    for lineage in LINEAGES
    for name in (lineage.view, *(mart.table.name for mart in lineage.marts))
)


def init_warehouse(warehouse: Warehouse) -> None:
    """Create the layers and the typed raw tables, preserving existing data."""
    for layer in LAYERS:
        warehouse.create_layer(layer)
    for table in RAW_TABLES:
        warehouse.register(table)


def reset_raw(warehouse: Warehouse) -> None:
    """Truncate the raw tables and their load-tracking tables."""
    warehouse.recover(RAW_RATES)
    for table in (
        RATE_LEDGER,
        MERGED_RATE_FILES,
        LOADED_RATE_FETCHES,
        LOADED_INDICATOR_FETCHES,
        *RAW_TABLES,
    ):
        warehouse.truncate(table)


def seed_raw(warehouse: Warehouse, inputs: Inputs, *tables: Table) -> None:
    """Seed raw tables from the inputs, skipping tables that already contain data."""
    for table in tables:
        if warehouse.partitions(table):
            continue
        if table.layout == BY_LOAD:
            warehouse.append(table, inputs.read(table.name), "initial")
        else:
            warehouse.replace(table, inputs.read(table.name))


def prepare_warehouse(warehouse: Warehouse, inputs: Inputs, *raw_tables: Table) -> None:
    """Prepare a new or existing warehouse for a load: create layers, refresh lookup tables and seed raw tables."""
    init_warehouse(warehouse)
    warehouse.replace(COUNTRIES, inputs.countries)
    if folders.exists(inputs.spark, inputs.path(INDICATOR_LIST.name)):
        warehouse.replace(INDICATOR_LIST, inputs.indicators)
    seed_raw(warehouse, inputs, *raw_tables)


def publish_view(warehouse: Warehouse, lineage: ModelLineage) -> None:
    """Publish the staging view for a lineage."""
    warehouse.publish_view("staging", lineage.view, lineage.view_sql(warehouse))


def build_models(warehouse: Warehouse, select: str | None = None) -> None:
    """Build all models, or only the selected model and its downstream models."""
    if select is not None and select not in MODELS:
        raise ValueError(
            f"There is no model {select!r}; choose from {', '.join(MODELS)}."
        )
    for lineage in LINEAGES:
        build_full_lineage = select in (None, lineage.view)
        if build_full_lineage:
            publish_view(warehouse, lineage)
        if selected_marts := [
            mart
            for mart in lineage.marts
            if build_full_lineage or select == mart.table.name
        ]:
            raw_df = warehouse.read(lineage.raw)
            countries_df = warehouse.read(COUNTRIES)
            for mart in selected_marts:
                warehouse.replace(mart.table, mart.plan(raw_df, countries_df))


def build_warehouse(
    warehouse: Warehouse, inputs: Inputs, select: str | None = None, reset: bool = False
) -> None:
    """Set up a warehouse, seed empty raw tables and build the selected models."""
    if reset:
        reset_raw(warehouse)
    prepare_warehouse(warehouse, inputs, *RAW_TABLES)
    build_models(warehouse, select)


def register_warehouse(warehouse: Warehouse) -> None:
    """Register an existing warehouse's tables and views, which may be missing from a new session's catalog."""
    for lineage in LINEAGES:
        publish_view(warehouse, lineage)
        for mart in lineage.marts:
            warehouse.register(mart.table)


def report_unparseable_rates(warehouse: Warehouse) -> None:
    """Write the rate and date strings that staging parses as null to an audit table."""
    warehouse.replace(
        UNPARSEABLE_RATES, staging.find_unparseable_rates(warehouse.read(RAW_RATES))
    )


def report_unparseable_indicators(warehouse: Warehouse) -> None:
    """Write the year strings that staging parses as null to an audit table."""
    warehouse.replace(
        UNPARSEABLE_INDICATORS,
        staging.find_unparseable_indicators(warehouse.read(RAW_INDICATORS)),
    )


def summarize_relations(warehouse: Warehouse) -> DataFrame:
    """Return the row count and column names of each raw table, staging view and mart in the catalog."""

    def summarize_relation(layer: str, name: str) -> DataFrame:
        relation = warehouse.published(layer, name)
        return relation.agg(
            lit(layer).alias("layer"),
            lit(name).alias("relation"),
            lit("view" if warehouse.is_view(layer, name) else "table").alias("kind"),
            count("*").alias("row_count"),
            lit(",".join(relation.columns)).alias("column_names"),
        )

    return union_all(
        summarize_relation(layer, name)
        for lineage in LINEAGES
        for layer, name in (
            ("raw", lineage.raw.name),
            ("staging", lineage.view),
            *(("marts", mart.table.name) for mart in lineage.marts),
        )
    )


def create_temp_warehouse(inputs: Inputs, *tables_to_copy: Table) -> Warehouse:
    """Create a temporary warehouse that reads inputs in place, copying only `tables_to_copy` so a job can modify them."""
    warehouse = Warehouse.temporary(inputs.spark)
    for table in {COUNTRIES, *RAW_TABLES}.difference(tables_to_copy):
        warehouse.link(table, inputs.path(table.name))
    seed_raw(warehouse, inputs, *tables_to_copy)
    return warehouse


def _build_and_read_mart(inputs: Inputs, table: Table) -> DataFrame:
    warehouse = create_temp_warehouse(inputs)
    build_models(warehouse, table.name)
    return warehouse.read(table)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a full warehouse from the raw inputs and return a summary of its eight relations."""
    warehouse = Warehouse.temporary(spark)
    build_warehouse(warehouse, Inputs(spark, data_dir))
    return summarize_relations(warehouse)


def stg_exchange_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view of rates: country code, typed rate and date parts."""
    warehouse = create_temp_warehouse(Inputs(spark, data_dir))
    publish_view(warehouse, RATE_LINEAGE)
    report_unparseable_rates(warehouse)
    return warehouse.published("staging", RATE_LINEAGE.view)


def stg_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the staging view of indicators: normalised name, typed year and value."""
    warehouse = create_temp_warehouse(Inputs(spark, data_dir))
    publish_view(warehouse, INDICATOR_LINEAGE)
    report_unparseable_indicators(warehouse)
    return warehouse.published("staging", INDICATOR_LINEAGE.view)


def fct_usd_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each country's average USD exchange rate per year."""
    return _build_and_read_mart(Inputs(spark, data_dir), FCT_USD_AVG)


def fct_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every loaded indicator value by country, indicator and year."""
    return _build_and_read_mart(Inputs(spark, data_dir), FCT_INDICATOR)


def dim_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the distinct country codes, names and currencies in the rate data."""
    return _build_and_read_mart(Inputs(spark, data_dir), DIM_COUNTRIES)


def dim_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the distinct indicator codes and names."""
    return _build_and_read_mart(Inputs(spark, data_dir), DIM_INDICATORS)
