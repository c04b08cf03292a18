"""Tests that compare approximate distinct counts and quantiles with exact results."""

from datetime import date

import numpy as np
import pytest

from ratemill.quality import profiles
from ratemill.queries import QUERIES
from ratemill.sources.inputs import Inputs
from ratemill.warehouse import Warehouse
from tests.support import (
    GDP,
    make_raw_indicator,
    collect_rows,
    run_sql,
    run_reference_query,
    table,
)


def test_approximate_quantiles_are_within_rank_error(spark, folder):
    countries = run_sql(folder, "SELECT country_code FROM countries").to_pandas()
    groups = (
        run_reference_query(folder, "indicator_latest")
        .to_pandas()
        .merge(countries)
        .groupby(["indicator_code", "year"])
    )
    quantile_rows = collect_rows(QUERIES["indicator_quantiles"](spark, folder))
    assert len(quantile_rows) == len(groups)
    for code, year, count, *estimates in quantile_rows:
        values = np.sort(groups.get_group((code, year))["indicator_value"])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.25, 0.5, 0.75, 0.95), estimates):
            assert (
                abs(np.flatnonzero(values == estimate) + 1 - quantile * count).min()
                <= 0.01 * count + 1
            )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_column_profile_matches_exact_statistics(spark, folder):
    profile_rows = collect_rows(QUERIES["raw_column_profile"](spark, folder))
    assert len(profile_rows) == 13
    for table_name, column, *exact_stats, estimate in profile_rows:
        length_sql = (
            "NULL, NULL"
            if column == "value"
            else f"count(*) FILTER ({column} = ''), max(length({column}))"
        )
        query = f"SELECT count(*), count(*) - count({column}), {length_sql}, count(DISTINCT {column}) FROM {table_name}"
        [(*expected_stats, distinct_count)] = collect_rows(run_sql(folder, query))
        assert (exact_stats, estimate) == (expected_stats, approx_count(distinct_count))


def test_load_sketches_estimate_monthly_and_cumulative_distinct_keys(spark, folder):
    readings = (
        run_reference_query(folder, "valid_readings")
        .to_pandas()
        .dropna(subset="retrieved_at")
    )
    expected, seen_keys = [], set()
    for month, rows in readings.groupby(readings["retrieved_at"].dt.to_period("M")):
        keys = set(zip(rows["country_code"], rows["indicator_code"], rows["year"]))
        seen_keys |= keys
        expected.append(
            (
                month.start_time.date(),
                len(rows),
                approx_count(len(keys)),
                approx_count(len(seen_keys)),
            )
        )
    assert (
        sorted(collect_rows(QUERIES["indicator_load_sketches"](spark, folder)))
        == expected
    )


def test_estimates_are_unaffected_by_duplicates_and_row_order(spark, data_root):
    raw_df = Inputs(spark, str(data_root / "sf0.1")).raw_indicators
    estimates = []
    for copies, input_df in [(1, raw_df), (2, raw_df.union(raw_df).repartition(5))]:
        warehouse = Warehouse.temporary(spark)
        profiles.store_load_sketches(warehouse, input_df)
        df = profiles.cumulative_distinct_keys(warehouse.read(profiles.LOAD_SKETCHES))
        estimates.append(
            sorted(
                (month, count / copies, *key_counts)
                for month, count, *key_counts in collect_rows(df)
            )
        )
    assert estimates[0] == estimates[1]
    assert estimates[0][-1][-1] == approx_count(
        run_reference_query(str(data_root / "sf0.1"), "indicator_latest").num_rows
    )


def test_stored_sketches_estimate_distinct_keys_over_month_ranges(spark, warehouse):
    for month, years in [(1, [2000, 2001]), (2, [2001, 2002, 2002]), (3, [2003])]:
        rows = [
            make_raw_indicator("EGY", GDP, year, 1.0, f"2025-0{month}-09T00:00:00")
            for year in years
        ]
        profiles.store_load_sketches(warehouse, table(spark, "indicator_raw", rows))
    month_ranges = [
        (date(2025, start, 1), date(2025, end, 1))
        for start, end in [(1, 2), (1, 3), (4, 5)]
    ]
    assert [
        profiles.estimate_keys_loaded_between(warehouse, *bounds)
        for bounds in month_ranges
    ] == [3, 4, 0]
