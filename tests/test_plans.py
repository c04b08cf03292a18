"""Test that physical plans include the optimizations needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratemill.operators.joins import lookup_join
from ratemill.operators.merge import latest_per_key, merge
from ratemill.operators.tiles import compare_in_tiles
from ratemill.plans.marts import yearly_averages
from ratemill.plans.staging import with_country_code
from ratemill.queries import QUERIES
from ratemill.sources.indicator_replies import indicator_rows, parse_indicator_replies
from ratemill.sources.inputs import Inputs
from ratemill.sources.rate_replies import parse_rate_replies, rate_rows
from ratemill.warehouse.tables import RAW_RATES
from tests.support import get_physical_plan, make_raw_rate, settings_changed, table

# Thresholds scaled down so that a few thousand rows behave like a table too large to broadcast.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def inputs(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.001"))


def get_query_plan(inputs, query_name):
    return get_physical_plan(QUERIES[query_name](inputs.spark, inputs.folder))


def test_yearly_averages_prune_columns_and_aggregate_before_join(inputs):
    plan = get_physical_plan(yearly_averages(inputs.raw_rates, inputs.countries))
    assert (
        "ReadSchema: struct<country_currency_code:string,usd_exchange_rate:string,date:string>"
        in plan
    )
    assert plan.index("Join") < plan.rindex("partial_sum")


@pytest.mark.parametrize(
    "name",
    ["fx_quality_suite", "indicator_quality_suite", "fx_returns", "fx_max_drawdown"],
)
def test_raw_table_is_scanned_once(inputs, name):
    assert get_query_plan(inputs, name).count("_raw.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "fx_rolling_volatility",
        "fx_smoothed_volatility",
        "fx_max_drawdown",
        "fx_peg_spells",
    ],
)
def test_series_window_functions_share_one_shuffle(inputs, name):
    assert get_query_plan(inputs, name).count("Exchange hashpartitioning") == 2
    with settings_changed(inputs.spark, SIMULATED_CLUSTER_CONF):
        assert "Exchange hashpartitioning(country_code" not in get_query_plan(
            inputs, name
        )


def test_rate_quality_checks_aggregate_before_join(inputs):
    plan = get_query_plan(inputs, "fx_quality_suite")
    assert plan.rindex("Join") < plan.rindex("partial_count")


@pytest.mark.parametrize(
    "name", ["fx_real_rate_index", "fx_point_in_time_join", "gdp_trend_cycle"]
)
def test_indicator_filters_are_pushed_down(inputs, name):
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(indicator_code", get_query_plan(inputs, name)
    )


def test_top_movers_apply_window_group_limit_before_shuffle(inputs):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(inputs, "fx_top_movers")
    )


@pytest.mark.parametrize(
    "name",
    [
        "staged_file_validation",
        "indicator_source_fetch",
        "indicator_coverage",
        "source_freshness",
        "fx_cross_rates",
        "fx_point_in_time_join",
        "fx_macro_regression",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(inputs, name):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_query_plan(inputs, name)
    )


def test_downstream_filters_do_not_reparse_json(inputs):
    feeds = [
        (parse_rate_replies(inputs.rate_responses), rate_rows),
        (parse_indicator_replies(inputs.indicator_responses), indicator_rows),
    ]
    for parsed_df, flatten in feeds:
        filtered_df = flatten(parsed_df.where("NOT failed AND row_count > 0"))
        assert get_physical_plan(filtered_df).count("from_json") <= get_physical_plan(
            parsed_df
        ).count("from_json")


def test_compare_in_tiles_shuffles_once(spark):
    members_df = spark.range(3_000_000).selectExpr("id", "id % 7 AS bucket")
    result_df = compare_in_tiles(
        members_df, ["bucket"], "id", lambda tile, *_: tile[["id"]], "id long"
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1


def test_warehouse_read_applies_partition_pruning(spark, warehouse):
    warehouse.replace(
        RAW_RATES,
        table(spark, "exchange_rate_raw", [make_raw_rate("EGP", "2026-04-01", 1)]),
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2026/04",
        get_physical_plan(warehouse.read(RAW_RATES, ["2026/04"])),
    )


@pytest.mark.parametrize("join", ["country lookup", "lookup in an aggregate", "merge"])
def test_hot_key_triggers_skew_join_optimization(spark, join):
    join_key = "country_currency_code"
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"IF(id % 3 = 0, 0, id) AS {join_key}", "md5(string(id)) AS payload"
    )
    countries_df = spark.range(60_000).selectExpr(
        "id AS country_code", "id + 0 AS currency_code"
    )
    join_builders = {
        "country lookup": lambda: with_country_code(skewed_df, countries_df),
        "lookup in an aggregate": lambda: lookup_join(
            skewed_df, skewed_df.groupBy(join_key).count(), join_key
        ),
        "merge": lambda: merge(
            skewed_df, latest_per_key(skewed_df, [join_key], ["payload"]), [join_key]
        ),
    }
    with settings_changed(spark, SIMULATED_CLUSTER_CONF):
        summary_df = join_builders[join]().agg(count("*"), F.max("payload"))
        assert summary_df.collect()[0][0] == 60_000
        assert "skew=true" in get_physical_plan(summary_df)
