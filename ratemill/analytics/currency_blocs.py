"""Cluster the currencies of each region into blocs by return correlation.

Each correlation uses only that pair's overlapping months, so pairs cannot be pruned with an index and
must all be evaluated. This is done with tiled matrix products. Each tile emits one row per linked node,
with its degree and local connected component, so the output stays small even for a complete graph.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    first,
    lit,
    sha2,
    size,
    struct,
    to_json,
)

from ratemill.operators.components import connected_components, local_components
from ratemill.operators.joins import lookup_join
from ratemill.operators.tiles import BLOCK_SIZE, compare_in_tiles
from ratemill.operators.vectors import to_matrix
from ratemill.plans.rate_series import log_returns, read_series, return_vectors
from ratemill.scratch import materialize
from ratemill.sources.inputs import Inputs

MIN_SHARED_MONTHS = 36
MIN_CORRELATION = 0.9

_TILE_RESULT_SCHEMA = "node string, other string, links long"


def _are_linked(series: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Check which candidates meet the correlation threshold with `series`, centring on overlapping months."""
    pairs = np.where(
        np.isnan(series + candidates), np.nan, np.broadcast_arrays(series, candidates)
    )
    both_vary = (np.nanmin(pairs, axis=2) < np.nanmax(pairs, axis=2)).all(axis=0)
    x, y = np.nan_to_num(pairs - np.nanmean(pairs, axis=2, keepdims=True))
    return both_vary & (
        (x * y).sum(axis=1)
        >= MIN_CORRELATION * np.sqrt((x**2).sum(axis=1) * (y**2).sum(axis=1))
    )


def compute_adjacency_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a boolean matrix marking the correlated row pairs of two returns matrices. Missing months are NaN."""
    has_x, has_y = ((~np.isnan(matrix)).astype(float) for matrix in (left, right))
    # Centre on the median so that a pegged currency's constant returns become exactly zero.
    x, y = (
        np.nan_to_num(matrix - np.nanmedian(matrix, axis=1, keepdims=True))
        for matrix in (left, right)
    )
    overlap = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    scale_x = overlap * (x**2 @ has_y.T)
    scale_y = overlap * (has_x @ (y**2).T)
    scaled_var_x = scale_x - sum_x**2
    scaled_var_y = scale_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (overlap * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    eligible = (overlap >= MIN_SHARED_MONTHS) & (scale_x > 0) & (scale_y > 0)
    adjacency = eligible & (correlation >= MIN_CORRELATION)

    # The sum-of-squares formula is too imprecise for near-constant series or near the threshold, so recheck those.
    nearly_constant = (scaled_var_x < 1e-6 * scale_x) | (scaled_var_y < 1e-6 * scale_y)
    near_threshold = np.abs(correlation - MIN_CORRELATION) < 1e-7
    needs_recheck = eligible & (nearly_constant | near_threshold)
    for row in np.flatnonzero(needs_recheck.any(axis=1)):
        adjacency[row, needs_recheck[row]] = _are_linked(
            left[row], right[needs_recheck[row]]
        )
    return adjacency


def _find_tile_links(
    tile: pd.DataFrame, left: np.ndarray, right: np.ndarray
) -> pd.DataFrame:
    returns = to_matrix(tile, missing=np.nan)
    adjacency = compute_adjacency_matrix(returns[left], returns[right])
    rows, columns = np.nonzero(
        np.triu(adjacency, 1) if left[0] == right[0] else adjacency
    )
    src, dst = left[rows], right[columns]
    codes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    result = pd.DataFrame(
        {
            "node": codes,
            "other": codes[local_components(len(tile), src, dst)],
            "links": degrees,
        }
    )
    return result[degrees > 0].astype({"links": "int64"})


def find_currency_blocs(
    returns: DataFrame, countries: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each country's bloc ID (the smallest country code in the bloc), bloc size and link count."""
    dedup_key = ["region_name", "digest"]
    series = struct("positions", "values")
    eligible = materialize(
        return_vectors(returns)
        .where(
            (size("values") >= MIN_SHARED_MONTHS)
            & (array_min("values") < array_max("values"))
        )
        .join(countries.dropna(subset="region_name"), "country_code")
        .select(
            "country_code",
            "region_name",
            series.alias("series"),
            sha2(to_json(series), 256).alias("digest"),
        )
    )
    # Deduplicate identical series (e.g. a currency union). They are linked to each other and compared only once.
    nodes = eligible.groupBy(*dedup_key).agg(
        F.min("country_code").alias("node"),
        count("*").alias("copies"),
        first("series").alias("series"),
    )
    nodes = materialize(nodes.select(*dedup_key, "node", "copies", "series.*"))
    edges = materialize(
        compare_in_tiles(
            nodes,
            ["region_name"],
            "node",
            _find_tile_links,
            _TILE_RESULT_SCHEMA,
            block_size,
        )
    )
    node_blocs = (
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(edges), "node", "left")
        .select(
            *dedup_key,
            "copies",
            coalesce("component", "node").alias("bloc_id"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
        )
    )
    with_sizes = lookup_join(
        node_blocs,
        node_blocs.groupBy("bloc_id").agg(F.sum("copies").alias("bloc_size")),
        "bloc_id",
    )
    return (
        countries.join(
            lookup_join(eligible, with_sizes, dedup_key), "country_code", "left"
        )
        .select(
            "country_code",
            coalesce("bloc_id", "country_code").alias("bloc_id"),
            "bloc_size",
            "links",
        )
        .fillna({"bloc_size": 1, "links": 0})
    )


def fx_currency_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each region's currencies into blocs: the connected components of the correlation graph."""
    return find_currency_blocs(
        log_returns(read_series(spark, data_dir)), Inputs(spark, data_dir).countries
    )
