"""Tests of the currency co-movement analyses against reference results computed from dense return matrices."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from ratemill.analytics.currency_blocs import (
    find_currency_blocs,
    compute_adjacency_matrix,
)
from ratemill.analytics.similar_currencies import (
    _find_neighbours_in_tile,
    choose_lsh_params,
    find_similar_currencies,
)
from ratemill.operators.frames import create_local_frame
from ratemill.plans.rate_series import log_returns, read_series
from ratemill.queries import QUERIES
from ratemill.sources.inputs import Inputs
from tests.support import assert_matches_reference, assert_rows, run_reference_query


def build_return_matrix(folder):
    returns = (
        run_reference_query(folder, "fx_returns")
        .to_pandas()
        .dropna(subset="log_return")
    )
    return returns.pivot(
        index="country_code", columns="month_start", values="log_return"
    )


def test_common_factor_matches_numpy_svd(spark, folder):
    returns = build_return_matrix(folder)
    _, singular_values, vt = np.linalg.svd(
        returns.clip(-0.1, 0.1).fillna(0), full_matrices=False
    )
    factor = vt[0] * np.sign(vt[0][np.abs(vt[0]).argmax()])
    explained_share = singular_values[0] ** 2 / (singular_values**2).sum()
    expected = [
        (month, int(returns[month].count()), value, explained_share)
        for month, value in zip(returns, factor)
    ]
    assert_rows(QUERIES["fx_common_factor"](spark, folder), expected)


def test_blocs_match_reference_when_regions_are_split_into_tiles(spark, folder):
    blocs_df = find_currency_blocs(
        log_returns(read_series(spark, folder)),
        Inputs(spark, folder).countries,
        block_size=2,
    )
    assert_matches_reference(blocs_df, folder, "fx_currency_blocs")


def test_series_constant_over_overlapping_months_has_no_edge():
    constant_tail = np.append(np.linspace(-0.2, -0.1, 60), np.full(40, 0.013))
    late_start = np.append(np.full(60, np.nan), 0.013 + 1e-3 * np.sin(np.arange(40)))
    short_overlap = np.where(np.arange(100) < 65, np.nan, late_start)
    series = np.array([constant_tail, late_start, 2 * late_start, short_overlap])
    assert np.argwhere(
        np.triu(compute_adjacency_matrix(series, series), 1)
    ).tolist() == [[1, 2]]


def compute_exact_neighbours(returns):
    returns = returns.fillna(0)
    returns = returns[(returns != 0).sum(axis=1) >= 36]
    unit_vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    similarities = (unit_vectors @ unit_vectors.T).round(12)
    top_k = {
        code: row.drop(code).sort_values(ascending=False, kind="stable")[:5]
        for code, row in similarities.iterrows()
    }
    return similarities, [
        (code, neighbour, score)
        for code in top_k
        for neighbour, score in top_k[code].items()
        if score >= 0.8
    ]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_lsh_recall_is_at_least_90_percent_at_every_scale_factor(
    spark, data_root, size
):
    expected = {
        pair[:2]: pair[2]
        for pair in compute_exact_neighbours(build_return_matrix(data_root / size))[1]
    }
    actual = {
        pair[:2]: pair[2]
        for pair in QUERIES["fx_similar_currencies"](
            spark, str(data_root / size)
        ).collect()
    }
    assert min(choose_lsh_params(1, 1500)) > 1
    assert sum(
        actual.get(pair) == pytest.approx(score) for pair, score in expected.items()
    ) >= 0.9 * len(expected)


def test_lsh_recall_is_at_least_90_percent_with_many_duplicate_series(spark):
    rng = np.random.default_rng(2)
    correlated = np.repeat(rng.normal(size=(200, 48)), 4, axis=0) + 0.47 * rng.normal(
        size=(800, 48)
    )
    returns = pd.DataFrame(
        np.vstack([correlated, correlated[[0] * 400]]),
        [f"C{index:04d}" for index in range(1200)],
    )
    rows = [(*key, value) for key, value in returns.stack().items()]
    df = create_local_frame(
        spark, rows, "country_code string, month_number int, log_return double"
    )
    df = df.withColumn("currency_code", df["country_code"])
    assert choose_lsh_params(805, 60) == (7, 4)

    actual = find_similar_currencies(df, block_size=60).toPandas()
    similarities, expected = compute_exact_neighbours(returns)
    pairs = set(zip(actual["country_code"], actual["neighbour_code"]))
    assert (
        len(pairs) == len(actual) and actual["country_code"].value_counts().max() == 5
    )
    for code, neighbour, score in actual.values:
        assert code != neighbour and 0.8 <= score == pytest.approx(
            similarities[code][neighbour]
        )
    for is_duplicate in (False, True):
        assert (
            np.mean(
                [
                    pair[:2] in pairs
                    for pair in expected
                    if (pair[0] >= "C0800") == is_duplicate
                ]
            )
            >= 0.9
        )


@pytest.mark.parametrize("one_block", [True, False])
def test_large_tile_search_is_exact_without_materializing_similarity_matrix(one_block):
    rng = np.random.default_rng(5)
    ids = np.arange(8000)
    series = rng.normal(size=(40, 48))[rng.integers(40, size=2000)] + 0.5 * rng.normal(
        size=(2000, 48)
    )
    series = series[rng.integers(2000, size=len(ids))]
    tile = pd.DataFrame(
        {
            "country_code": ids,
            "positions": [np.arange(48)] * len(ids),
            "values": list(series),
        }
    )
    left, right = (ids, ids) if one_block else (ids[::2], ids[1::2])
    tracemalloc.start()
    actual = _find_neighbours_in_tile(tile, left, right)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 64 << 20

    unit_vectors = series / np.linalg.norm(series, axis=1, keepdims=True)
    for query_id in ids[::37]:
        candidates = np.setdiff1d(left if query_id % 2 else right, query_id)
        similarities = (unit_vectors[candidates] @ unit_vectors[query_id]).round(12)
        expected = [
            candidates[i]
            for i in np.argsort(-similarities, kind="stable")[:5]
            if similarities[i] >= 0.8
        ]
        assert (
            actual["neighbour_code"][actual["country_code"] == query_id].tolist()
            == expected
        )
