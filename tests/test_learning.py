"""Test ML models for accuracy on held-out data, absence of look-ahead bias, and reproducibility."""

import math
import re
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from ratemill.learning import devaluation_warning, nowcast
from ratemill.learning.factor_model import fit_factors
from ratemill.learning.forecast import forecast_rates
from ratemill.learning.imputation import impute_series
from ratemill.learning.linear_model import LinearModel
from ratemill.learning.regimes import RegimeModel, detect_regimes
from ratemill.operators.frames import create_local_frame
from ratemill.plans.indicator_series import VALUE_KEY, read_listed_values
from ratemill.plans.panel import MACRO_MEASURES, read_panel
from ratemill.plans.rate_series import read_series
from ratemill.queries import QUERIES
from ratemill.scratch import materialize
from ratemill.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    collect_rows,
    settings_changed,
    run_reference_query,
)

MODELS = [
    name
    for name, query in QUERIES.items()
    if re.search("learning|training", query.__module__)
]


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def run(spark, query_name, input_dir):
    return QUERIES[query_name](spark, input_dir).toArrow().to_pandas()


def lag_column(panel, column, years):
    """Return a panel column lagged by the given number of years within each country."""
    lagged = panel[["country_code", "year", column]].assign(year=panel["year"] + years)
    return (
        panel[["country_code", "year"]].merge(lagged, how="left")[column].astype(float)
    )


@pytest.mark.parametrize("name", MODELS)
def test_results_are_deterministic_regardless_of_partitioning(spark, folders, name):
    baseline_rows = sorted(
        collect_rows(QUERIES[name](spark, folders["awkward"])), key=repr
    )
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings_changed(spark, conf_overrides):
        assert (
            sorted(collect_rows(QUERIES[name](spark, folders["awkward"])), key=repr)
            == baseline_rows
        )
    assert baseline_rows and all(
        math.isfinite(value)
        for row in baseline_rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize(
    ("model", "last_known_year"), [(devaluation_warning, 2020), (nowcast, 2019)]
)
def test_features_do_not_leak_future_data(spark, folders, model, last_known_year):
    panel_df = read_panel(spark, folders["awkward"])
    cutoff_years = dict.fromkeys([*MACRO_MEASURES, "gdp"], last_known_year) | {
        "log_change": 2020,
        "depreciation_pct": 2020,
    }
    perturbed_df = panel_df.withColumns(
        {
            name: expr(f"IF(year > {year}, 77, {name})")
            for name, year in cutoff_years.items()
        }
    )
    expected_df, actual_df = (
        model.examples(df).where("year = 2020").select(*model.FEATURES)
        for df in (panel_df, perturbed_df)
    )
    assert not expected_df.isEmpty()
    assert_rows(actual_df, collect_rows(expected_df))


def test_model_save_load_round_trip(warehouse):
    model = LinearModel(0.5, {"x": -2.0, "y": 0.25})
    model.save(warehouse, "example")
    assert LinearModel.load(warehouse, "example") == model
    with pytest.raises(LookupError):
        LinearModel.load(warehouse, "other")


def test_forecasts_beat_naive_baseline_with_calibrated_intervals(spark, large):
    history = (
        run_reference_query(large, "fx_monthly_series")
        .to_pandas()
        .sort_values("month_start")
    )
    by_country = history[history["month_start"] < date(2025, 1, 1)].groupby(
        "country_code"
    )
    last_rates = by_country["rate"].last()[
        (by_country.size() >= 24)
        & (by_country["month_start"].last() >= date(2024, 1, 1))
    ]
    forecasts = run(spark, "fx_forecast", large)
    assert forecasts.groupby("country_code")[
        "month_start"
    ].nunique().to_dict() == dict.fromkeys(last_rates.index, 12)
    assert forecasts.eval("0 < lower_rate <= forecast_rate <= upper_rate").all()

    forecasts = forecasts.dropna().astype({"actual_rate": float})
    assert (
        0.7 <= forecasts.eval("lower_rate <= actual_rate <= upper_rate").mean() <= 0.92
    )
    predictions = forecasts["forecast_rate"], forecasts["country_code"].map(
        last_rates
    ).astype(float)
    model_error, naive_error = (
        np.log(prediction / forecasts["actual_rate"]).abs().mean()
        for prediction in predictions
    )
    assert model_error < naive_error


def test_forecast_ignores_rates_after_training_cutoff(spark, folders):
    series_df = read_series(spark, folders["awkward"])
    actual_df, expected_df = (
        forecast_rates(df).drop("actual_rate")
        for df in (series_df, series_df.where("month_start < '2025'"))
    )
    assert_rows(actual_df, collect_rows(expected_df))


def test_imputation_beats_yearly_median_on_held_out_series(spark, large):
    inputs = Inputs(spark, large)
    values = read_listed_values(inputs)
    is_held_out = pmod(xxhash64("country_code", "indicator_code"), lit(10)) == 0
    estimates = (
        impute_series(values.where(~is_held_out), inputs.countries, inputs.indicators)
        .toArrow()
        .to_pandas()
    )
    values = values.withColumn("hidden", is_held_out).toArrow().to_pandas()
    train_set = values[~values["hidden"]]
    assert not estimates.duplicated(list(VALUE_KEY)).any()
    assert estimates.merge(
        train_set[["country_code", "indicator_code"]].drop_duplicates()
    ).empty
    assert (estimates["known_indicators"] == 0).any()

    medians = (
        train_set.groupby(["indicator_code", "year"])["indicator_value"]
        .median()
        .rename("median")
        .reset_index()
    )
    test_set = values[values["hidden"]].merge(estimates).merge(medians)
    assert len(test_set) >= 0.99 * values["hidden"].sum()
    errors = (
        test_set[["estimated_value", "median"]]
        .sub(test_set["indicator_value"], axis=0)
        .abs()
    )
    errors = errors.groupby(test_set["indicator_code"]).mean()
    assert (errors["estimated_value"] / errors["median"]).mean() <= 0.8


def test_detect_regimes_recovers_simulated_regimes(spark):
    rng = np.random.default_rng(3)
    regime_params = {
        "pegged": (0, 0.0002),
        "crawling": (0.008, 0.001),
        "floating": (0, 0.025),
        "crisis": (0.1, 0.2),
    }
    rows, true_regimes = [], {}
    for country in map(str, range(40)):
        rate, month = 50.0, 0
        for regime in rng.permutation(list(regime_params)):
            for log_return in rng.normal(
                *regime_params[regime], size=6 if regime == "crisis" else 36
            ):
                rate = rate * math.exp(log_return)
                month = month + 1
                month_start = date(2000 + month // 12, month % 12 + 1, 1)
                true_regimes[country, month_start] = regime
                if rng.random() > 0.03:
                    rows.append(
                        (country, month_start, 1200 + month, Decimal(f"{rate:.3f}"))
                    )
    series_df = create_local_frame(
        spark,
        rows,
        "country_code string, month_start date, month_number int, rate decimal(8,3)",
    )
    labels = (
        detect_regimes(series_df.withColumn("currency_code", series_df["country_code"]))
        .toArrow()
        .to_pandas()
    )
    expected = pd.Series(
        [
            true_regimes[key]
            for key in zip(labels["country_code"], labels["month_start"])
        ]
    )
    assert len(labels) >= 0.9 * len(rows)
    assert (labels["regime"] == expected).groupby(expected).mean().min() >= 0.85


def test_detect_regimes_labels_all_returns_including_outlier_in_latest_month(spark):
    rows = [
        (
            "EGY",
            "EGP",
            date(2024 + k // 12, k % 12 + 1, 1),
            k,
            Decimal(40 if k == 23 else 10),
        )
        for k in range(24)
    ]
    schema = "country_code string, currency_code string, month_start date, month_number int, rate decimal(8,3)"
    labels_df = detect_regimes(create_local_frame(spark, rows, schema)).select(
        "regime", "is_suspect"
    )
    assert_rows(labels_df, [("pegged", False)] * 22 + [("crisis", True)])


def test_factor_model_converges_on_thousands_of_variables(spark):
    rng = np.random.default_rng(0)
    names = np.array([f"V{index:04d}" for index in range(2500)])
    signs = rng.choice([-1, 1], len(names))
    observed_indices = [
        np.sort(rng.choice(len(names), 200, replace=False)) for _ in range(1000)
    ]
    rows = [
        (
            names[indices],
            0.9 * rng.normal() * signs[indices] + 0.4 * rng.normal(size=200),
        )
        for indices in observed_indices
    ]
    samples_df = create_local_frame(
        spark, rows, "positions array<string>, values array<double>"
    )
    model = fit_factors(materialize(samples_df.coalesce(2)), list(names))
    assert (
        np.sign(model.loadings @ model.loadings[0]) == signs * signs[0]
    ).mean() >= 0.99


def test_nowcast_shrinks_intercept_toward_prior_on_small_samples(spark):
    df = spark.range(5).selectExpr("0d AS previous_inflation", "1.5d AS inflation")
    model = nowcast.train(df.withColumns(dict.fromkeys(nowcast.FEATURES, lit(0.0))))
    assert model.intercept == pytest.approx(1.5 * 5 / (5 + nowcast.PRIOR_EXAMPLES))


def test_hmm_smoothing_matches_brute_force_path_enumeration():
    model = RegimeModel.initial()
    returns = np.array([0.001, np.nan, 0.01, 0.2])
    density = np.nan_to_num(
        np.exp(-(((returns[:, None] - model.mean) / model.spread) ** 2) / 2)
        / model.spread,
        nan=1,
    )
    path_probs = np.einsum(
        "a,ab,bc,cd,a,b,c,d->abcd", model.start, *[model.transition] * 3, *density
    )
    posteriors, transition_counts, log_likelihood = model.smooth(
        np.pad(returns, 2, constant_values=np.nan)[:, None]
    )
    assert log_likelihood == pytest.approx(np.log(path_probs.sum()))
    path_probs /= path_probs.sum()
    np.testing.assert_allclose(
        posteriors[2:6, 0],
        [np.einsum(f"abcd->{month}", path_probs) for month in "abcd"],
    )
    np.testing.assert_allclose(
        transition_counts,
        sum(np.einsum(f"abcd->{step}", path_probs) for step in ("ab", "bc", "cd")),
    )
