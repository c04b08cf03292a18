"""Test regression and trend fits against dense linear algebra reference implementations."""

import numpy as np
import pandas as pd
import pytest

from ratemill.analytics import regressions
from ratemill.operators.frames import create_local_frame
from ratemill.operators.regression import fit_huber
from ratemill.queries import QUERIES
from tests.support import GDP, assert_rows, run_reference_query

PANEL_SCHEMA = (
    "country_code string, year int, region_name string, log_change double, "
    "inflation double, unemployment double, gdp_growth_pct double"
)


def test_regressor_absorbed_by_fixed_effects_has_null_slope(spark):
    country_years = [
        (country, year) for country in range(5) for year in range(2000 + country, 2010)
    ]
    rows = [
        (str(c), y, None, float(c * y % 7), 0.1 * c + 0.3 * y**0.5, 0.1 * c, None)
        for c, y in country_years
    ]
    expected = [
        ("inflation", 40, 5, 10, None),
        ("unemployment", 40, 5, 10, None),
        ("gdp_growth_pct", 0, 0, 0, None),
    ]
    assert_rows(
        regressions.fit_fixed_effects(create_local_frame(spark, rows, PANEL_SCHEMA)),
        expected,
    )


def test_degenerate_regions_return_nulls(spark):
    samples = np.random.default_rng(1).normal(size=(30, 3)).tolist()
    rows = [
        ("A", 2000, "collinear", c, a, b, 0.1 * a - 0.7 * b + 3) for a, b, c in samples
    ]
    rows += [("A", 2000, "flat measure", c, a, 0.1, b) for a, b, c in samples]
    rows += [("A", 2000, "pegged", 0.1, a, b, c) for a, b, c in samples]
    fits_df = (
        regressions.fit_macro_regressions(create_local_frame(spark, rows, PANEL_SCHEMA))
        .where("scope = 'region'")
        .drop("scope")
    )
    singular_fits = [
        (region, 30, *[None] * 5) for region in ("collinear", "flat measure")
    ]
    assert_rows(fits_df, [*singular_fits, ("pegged", 30, 0.1, 0.0, 0.0, 0.0, None)])


def assert_huber_minimum(x, y, intercept, slope, mean_loss):
    residuals = y - intercept - slope * x
    clipped_residuals = residuals.clip(-10, 10)
    assert [
        clipped_residuals.mean(),
        (clipped_residuals * x).mean() / x.std(),
    ] == pytest.approx([0, 0], abs=1e-8)
    assert mean_loss == pytest.approx(
        np.where(
            abs(residuals) <= 10, residuals**2 / 2, 10 * abs(residuals) - 50
        ).mean()
    )


@pytest.mark.parametrize("count", [3, 200])
def test_huber_fit_converges_when_nearly_all_rows_are_outliers(spark, count):
    rng = np.random.default_rng(count)
    x = np.append(rng.normal(size=count - 1), 1e6)
    y = 500 + 300 * rng.standard_cauchy(count)
    fit = fit_huber(
        create_local_frame(spark, zip(x, y), "x double, y double").coalesce(2),
        "y",
        ["x"],
        10,
    )
    assert_huber_minimum(x, y, fit.intercept, *fit.coefficients, fit.mean_loss)


def test_constant_inflation_returns_null_coefficients(spark):
    panel_df = create_local_frame(
        spark,
        [("A", year, None, float(year), 0.1, None, None) for year in range(3)],
        PANEL_SCHEMA,
    )
    assert_rows(
        regressions.fit_robust_inflation_regression(panel_df), [(3, None, None, None)]
    )


def test_gdp_trend(spark, folder):
    gdp = (
        run_reference_query(folder, "indicator_latest")
        .to_pandas()
        .query(f"indicator_code == '{GDP}' and indicator_value > 0")
    )
    gdp = gdp.sort_values(["country_code", "year"], ignore_index=True)
    expected = []
    for (country, _), segment in gdp.groupby(["country_code", gdp["year"] - gdp.index]):
        if len(segment) >= 5:
            identity = np.eye(len(segment))
            design_matrix = np.vstack(
                [identity, 10 * (identity[2:] - 2 * identity[1:-1] + identity[:-2])]
            )
            trend = np.exp(
                np.linalg.lstsq(
                    design_matrix,
                    np.pad(np.log(segment["indicator_value"]), (0, len(segment) - 2)),
                )[0]
            )
            for year, value, trend_value in zip(
                segment["year"], segment["indicator_value"], trend
            ):
                expected.append(
                    (
                        country,
                        year,
                        min(segment["year"]),
                        value,
                        trend_value,
                        value / trend_value,
                    )
                )
    assert_rows(QUERIES["gdp_trend_cycle"](spark, folder), expected)
