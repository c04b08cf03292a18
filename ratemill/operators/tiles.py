"""Pairwise comparison of rows within each group, with bounded task size and no self-join."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    pmod,
    xxhash64,
)

from ratemill.operators.joins import lookup_join
from ratemill.scratch import materialize

BLOCK_SIZE = 1500

# Receives a tile's rows and the row indices of its left and right blocks (identical for a diagonal tile).
TileKernel = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def compare_in_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    kernel: TileKernel,
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply `kernel` to tiles so that every pair of rows in a group is compared in exactly one tile.

    A group of up to `block_size` rows is a single tile. Larger groups are hashed into blocks of about that
    size, and each pair of blocks forms a tile, which spreads skewed groups across the cluster without
    missing any pairs. The kernel receives rows sorted by `key_col` and returns only its matches.
    """

    def process_tile(tile_pdf: pd.DataFrame) -> pd.DataFrame:
        tile_pdf = tile_pdf.sort_values(key_col, ignore_index=True)
        left_indices, right_indices = (
            np.flatnonzero(tile_pdf["_block"] == tile_pdf[side])
            for side in ("_left", "_right")
        )
        return (
            kernel(tile_pdf, left_indices, right_indices)
            if len(left_indices) and len(right_indices)
            else pd.DataFrame()
        )

    group_sizes = df.groupBy(*group_cols).count().where(col("count") > 1)
    # Materialise so Spark knows the lookup table is small; otherwise the join adds a shuffle of the full input.
    block_counts = materialize(
        group_sizes.select(
            *group_cols, ceil(col("count") / block_size).alias("_blocks")
        )
    )
    tile_keys = [*group_cols, "_left", "_right"]
    # Tiles are small but compute-intensive, so their partitions must not be coalesced.
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        lookup_join(df, block_counts, list(group_cols))
        .withColumn("_block", pmod(xxhash64(key_col), "_blocks"))
        .withColumn("_other", explode(expr("sequence(0L, _blocks - 1)")))
        .withColumns(
            {"_left": least("_block", "_other"), "_right": greatest("_block", "_other")}
        )
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(process_tile, schema)
    )
