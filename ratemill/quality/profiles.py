"""Data profiling for the raw tables, using single-pass aggregations and mergeable sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from ratemill.operators.frames import union_all
from ratemill.plans.indicator_series import VALUE_KEY, valid_readings
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Table, Warehouse

# A sketch with 2**14 slots has a standard error of 0.8%, regardless of cardinality.
SKETCH_BITS = 14
HEAVY_HITTER_PCT = 1

LOAD_SKETCHES = Table(
    "audit", "indicator_load_sketches", "load_month date, row_count bigint, keys binary"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column: exact null and empty-string counts, maximum length, and a distinct count within 5%."""

    def build_profile(name: str, is_string: bool) -> Column:
        value = col(name)
        # Hash the values first, because the HLL sketch does not support doubles and ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_count"),
            (count_if(value == "") if is_string else lit(None))
            .cast("long")
            .alias("empty_count"),
            (F.max(length(value)) if is_string else lit(None))
            .cast("int")
            .alias("max_length"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )

    profiles = array(
        *(build_profile(name, dtype == "string") for name, dtype in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], threshold_pct: float = HEAVY_HITTER_PCT
) -> DataFrame:
    """Return the string column values that occur in at least `threshold_pct` percent of rows, with exact counts."""
    values = df.unpivot([], list(columns), "column_name", "code").dropna()
    counts = values.groupBy("column_name", "code").agg(
        count("*").alias("estimated_rows")
    )
    return counts.filter(
        col("estimated_rows") * 100 >= df.agg(count("*")).scalar() * threshold_pct
    )


def store_load_sketches(warehouse: Warehouse, raw_indicators: DataFrame) -> None:
    """Upsert one key sketch per load month. The input must contain complete months; other months are unchanged."""
    month = trunc(col("retrieved_at").cast("date"), "month").alias("load_month")
    sketches = (
        valid_readings(raw_indicators)
        .groupBy(month)
        .agg(
            count("retrieved_at").alias("row_count"),
            # Unlike HyperLogLog's, a theta sketch's estimate depends on the set of keys alone, not on their order.
            theta_sketch_agg(xxhash64(*VALUE_KEY), SKETCH_BITS).alias("keys"),
        )
    )
    warehouse.upsert(
        LOAD_SKETCHES, sketches.filter(col("row_count") > 0), ["load_month"]
    )


def estimate_keys_loaded_between(
    warehouse: Warehouse, first_month: date, last_month: date
) -> int:
    """Estimate the number of distinct keys loaded in a month range, using only the stored sketches."""
    sketches = warehouse.read(LOAD_SKETCHES).filter(
        col("load_month").between(first_month, last_month)
    )
    return sketches.agg(
        theta_sketch_estimate(theta_union_agg("keys", SKETCH_BITS))
    ).first()[0]


def cumulative_distinct_keys(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts. The unpartitioned window has only one row per month."""
    cumulative_sketch = theta_union_agg("keys", SKETCH_BITS).over(
        Window.orderBy("load_month")
    )
    return sketches.select(
        "load_month",
        "row_count",
        theta_sketch_estimate("keys").alias("distinct_keys"),
        theta_sketch_estimate(cumulative_sketch).alias("cumulative_keys"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, empty strings, maximum length and approximate distinct count for every raw column."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        profile_columns(inputs.read(table)).select(lit(table).alias("table_name"), "*")
        for table in ("exchange_rate_raw", "indicator_raw")
    )


def indicator_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries and indicators whose repeated loads skew the append-only table."""
    return find_heavy_hitters(
        Inputs(spark, data_dir).raw_indicators, ("country_code", "indicator_code")
    )


def indicator_load_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from stored sketches how much of each month's appended indicator data is new."""
    warehouse = Warehouse.temporary(spark)
    store_load_sketches(warehouse, Inputs(spark, data_dir).raw_indicators)
    return cumulative_distinct_keys(warehouse.read(LOAD_SKETCHES))
