"""Approximate nearest-neighbour search across all currencies using random-hyperplane LSH (Charikar, 2002).

The number of hyperplanes scales with the number of currencies to keep each bucket at about one block,
and the number of hash tables scales to maintain recall. The same algorithm is used for all input sizes.
Oversized buckets are split into tiles, never truncated.

Each vector is shuffled once per table and tile, so blocks are as large as task memory allows. The full
cosine similarity matrix would not fit in memory, so it is computed in strips (batches of rows).
"""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    size,
)

from ratemill.codes import MONTH_SPAN
from ratemill.operators.tiles import compare_in_tiles
from ratemill.operators.vectors import to_matrix, used_positions
from ratemill.plans.rate_series import log_returns, read_series, return_vectors
from ratemill.scratch import materialize

MIN_NONZERO_RETURNS = 36
MIN_SIMILARITY = 0.8
MAX_NEIGHBOURS = 5
# Probability that a pair at the similarity threshold shares a bucket. Recall is higher for more similar pairs.
TARGET_RECALL = 0.97
MIN_HYPERPLANES = 4
HYPERPLANE_SEED = 20060101
# About 60 MB as a dense matrix with twenty years of monthly returns.
VECTORS_PER_BLOCK = 30_000
VECTORS_PER_STRIP = 1000
# Well above the float32 rounding error of a cosine similarity.
_SCREENING_MARGIN = 1e-3

_NEIGHBOURS_SCHEMA = "country_code string, neighbour_code string, similarity double"


def choose_lsh_params(num_vectors: int, block_size: int) -> tuple[int, int]:
    """Return the number of hash tables and hyperplanes per table for `num_vectors` vectors."""
    num_bits = max(
        MIN_HYPERPLANES, math.ceil(math.log2(max(num_vectors, 1) / block_size))
    )
    collision_probability = (1 - math.acos(MIN_SIMILARITY) / math.pi) ** num_bits
    return (
        math.ceil(math.log(1 - TARGET_RECALL) / math.log(1 - collision_probability)),
        num_bits,
    )


def _lsh_buckets(num_tables: int, num_bits: int) -> Column:
    """Hash each vector to one bucket per table, using the signs of its random projections as bits."""

    def hash_block(positions: pd.Series, values: pd.Series) -> pd.Series:
        block = pd.DataFrame({"positions": positions, "values": values})
        planes = np.random.default_rng(HYPERPLANE_SEED).standard_normal(
            (MONTH_SPAN, num_tables * num_bits), dtype=np.float32
        )
        sign_bits = (to_matrix(block) @ planes[used_positions(block)] > 0).reshape(
            len(block), num_tables, num_bits
        )
        return pd.Series(list(sign_bits @ (1 << np.arange(num_bits))))

    return pandas_udf(hash_block, "array<long>")("positions", "values")


def _split_into_strips(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / VECTORS_PER_STRIP))


def _unit_vectors(tile: pd.DataFrame) -> np.ndarray:
    strips = _split_into_strips(np.arange(len(tile)))
    positions = np.unique(
        np.concatenate([used_positions(tile.iloc[strip]) for strip in strips])
    )
    matrix = np.empty((len(tile), len(positions)))
    for strip in strips:
        dense = to_matrix(tile.iloc[strip], positions)
        matrix[strip] = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    return matrix


def _find_neighbours_in_tile(
    tile: pd.DataFrame, left: np.ndarray, right: np.ndarray
) -> pd.DataFrame:
    matrix = _unit_vectors(tile)
    codes = tile["country_code"].to_numpy()
    similarities = np.full((len(tile), MAX_NEIGHBOURS), -1.0)
    neighbours = np.zeros((len(tile), MAX_NEIGHBOURS), int)

    def update_top_k(
        cosines: np.ndarray, queries: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Merge candidates into each query's top k. They arrive in country code order, and the earliest wins ties."""
        scores = np.ascontiguousarray(np.hstack([similarities[queries], cosines]))
        previous = neighbours[queries]
        rows = np.arange(len(queries))
        for rank in range(MAX_NEIGHBOURS):
            best = scores.argmax(axis=1)
            candidate = candidates[np.maximum(best - MAX_NEIGHBOURS, 0)]
            neighbours[queries, rank] = np.where(
                best < MAX_NEIGHBOURS, previous[rows, best % MAX_NEIGHBOURS], candidate
            )
            similarities[queries, rank] = scores[rows, best]
            scores[rows, best] = -1

    matrix_f32 = matrix.astype(np.float32)
    same_block = left[0] == right[0]
    pairs = (
        combinations_with_replacement(_split_into_strips(left), 2)
        if same_block
        else product(_split_into_strips(left), _split_into_strips(right))
    )
    for left_strip, right_strip in pairs:
        is_candidate = (
            matrix_f32[left_strip] @ matrix_f32[right_strip].T
            >= MIN_SIMILARITY - _SCREENING_MARGIN
        )
        if left_strip[0] == right_strip[0]:
            np.fill_diagonal(is_candidate, False)
        rows, columns = (
            left_strip[is_candidate.any(axis=1)],
            right_strip[is_candidate.any(axis=0)],
        )
        # Round so that equal similarities tie regardless of floating-point summation order.
        cosines = (matrix[rows] @ matrix[columns].T).round(13)
        cosines[rows[:, None] == columns] = -1
        update_top_k(cosines, rows, columns)
        if left_strip[0] != right_strip[0]:
            update_top_k(cosines.T, columns, rows)
    matches = np.nonzero(similarities >= MIN_SIMILARITY)
    return pd.DataFrame(
        {
            "country_code": codes[matches[0]],
            "neighbour_code": codes[neighbours[matches]],
            "similarity": similarities[matches],
        }
    )


def find_similar_currencies(
    returns: DataFrame, block_size: int = VECTORS_PER_BLOCK
) -> DataFrame:
    """Find up to five nearest neighbours per country by cosine similarity of monthly returns."""
    sparse_vectors = return_vectors(returns.where(col("log_return") != 0))

    # Ties are broken by smallest country code, so only the first few duplicates of a series can be neighbours.
    dedup_key = ["positions", "values"]
    copy_number = row_number().over(
        Window.partitionBy(*dedup_key).orderBy("country_code")
    )
    vectors = materialize(
        sparse_vectors.where(size("values") >= MIN_NONZERO_RETURNS).withColumn(
            "copy", copy_number
        )
    )
    candidates = vectors.where(col("copy") <= MAX_NEIGHBOURS + 1)
    first_copies = candidates.where(col("copy") <= MAX_NEIGHBOURS).withColumnRenamed(
        "country_code", "neighbour_code"
    )
    duplicate_matches = vectors.where(col("copy") > MAX_NEIGHBOURS + 1).join(
        first_copies, dedup_key
    )

    buckets = _lsh_buckets(*choose_lsh_params(candidates.count(), block_size))
    hashed = materialize(candidates.withColumn("buckets", buckets))
    bucketed = hashed.select(
        "country_code", *dedup_key, posexplode("buckets").alias("table", "bucket")
    )
    matches = compare_in_tiles(
        bucketed,
        ["table", "bucket"],
        "country_code",
        _find_neighbours_in_tile,
        _NEIGHBOURS_SCHEMA,
        block_size,
    )
    rank_window = Window.partitionBy("country_code").orderBy(
        desc("similarity"), "neighbour_code"
    )
    nearest = (
        matches.groupBy("country_code", "neighbour_code")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= MAX_NEIGHBOURS)
    )
    return nearest.drop("position").union(
        duplicate_matches.select("country_code", "neighbour_code", lit(1.0))
    )


def fx_similar_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five of the most similar currencies worldwide for each currency, for use as hedging proxies."""
    return find_similar_currencies(log_returns(read_series(spark, data_dir)))
