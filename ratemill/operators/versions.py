"""Build SCD Type 2 history (numbered versions with validity intervals) from timestamped records."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from ratemill.functions.periods import epoch_seconds
from ratemill.operators.slicing import ROWS_PER_TASK, with_slice
from ratemill.scratch import materialize

# Rows are first counted in this many hash buckets, so that no task holds a counter for every key.
KEY_BUCKETS = 1 << 16


def _versions_by_group(
    df: DataFrame, group_cols: Sequence[str], value: str, num_partitions: int
) -> DataFrame:
    """Build versions per group. All windows share one shuffle and sort, so a task holds its rows only once."""
    window = Window.partitionBy(*group_cols).orderBy("valid_from", desc(value))
    return (
        df.repartition(num_partitions, *group_cols)
        .withColumn(
            "_outranked", lag("valid_from").over(window).eqNullSafe(col("valid_from"))
        )
        .filter(~col("_outranked"))
        .withColumn("_unchanged", lag(value).over(window).eqNullSafe(col(value)))
        .filter(~col("_unchanged"))
        .select(
            *group_cols,
            row_number().over(window).alias("version"),
            value,
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def _slice_boundaries(
    slice_versions: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compute the per-slice metadata needed to merge versions across slices.

    `continued` is 1 if the slice starts with the previous slice's last value, `versions_before` counts
    the versions started in earlier slices, and `next_change` is the first change time in a later slice.
    """
    slice_stats = slice_versions.groupBy(*keys, "slice").agg(
        min_by(value, "version").alias("opening"),
        max_by(value, "version").alias("closing"),
        F.min("valid_from").alias("first_start"),
        F.min("valid_to").alias("second_start"),
        count("*").alias("changes"),
    )
    asc_window, desc_window = (
        Window.partitionBy(*keys).orderBy(order("slice")) for order in (asc, desc)
    )
    continued = col("continued")
    new_version_count = col("changes") - continued
    first_change = when(continued == 1, col("second_start")).otherwise(
        col("first_start")
    )
    matches_previous_slice = lag("closing").over(asc_window).eqNullSafe(col("opening"))
    return slice_stats.withColumn(
        "continued", matches_previous_slice.cast("int")
    ).select(
        *keys,
        "slice",
        continued,
        (F.sum(new_version_count).over(asc_window) - new_version_count).alias(
            "versions_before"
        ),
        F.min(first_change)
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("next_change"),
    )


def _deduplicate_per_partition(
    df: DataFrame, keys: Sequence[str], value: str, num_partitions: int
) -> DataFrame:
    """Keep the maximum value per key, timestamp and input partition, so that one timestamp cannot skew a slice.

    Repartition first, because an input partition may hold more rows than one task should aggregate.
    """
    group_cols = [*keys, "valid_from", "_origin"]
    repartitioned_df = df.withColumn("_origin", spark_partition_id()).repartition(
        num_partitions, *group_cols
    )
    return (
        repartitioned_df.groupBy(*group_cols)
        .agg(F.max(value).alias(value))
        .drop("_origin")
    )


def _versions_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rows_per_task: int,
    num_partitions: int,
) -> DataFrame:
    """Build versions within time slices, then merge them across slice boundaries."""
    epoch_df = df.withColumn(
        "_seconds", epoch_seconds(col("valid_from")).cast("double")
    )
    slice_keys = [*keys, "slice"]
    adjusted_version = col("version") - col("continued")
    sliced_df = with_slice(materialize(epoch_df), "_seconds", rows_per_task)
    slice_versions = materialize(
        _versions_by_group(sliced_df, slice_keys, value, num_partitions)
    )
    return (
        slice_versions.repartition(num_partitions, *slice_keys)
        .join(materialize(_slice_boundaries(slice_versions, keys, value)), slice_keys)
        .filter(adjusted_version > 0)
        .select(
            *keys,
            (col("versions_before") + adjusted_version).cast("int").alias("version"),
            value,
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )


def _count_rows_and_find_hot_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[int, DataFrame | None]:
    """Return the total row count and the keys with more than `rows_per_task` rows (None if there are none)."""
    bucketed_df = rows.select(
        *keys, pmod(xxhash64(*keys), lit(KEY_BUCKETS)).alias("_slot")
    )
    bucket_counts = materialize(bucketed_df.groupBy("_slot").count())
    exceeds_limit = col("count") > rows_per_task
    row_count, has_hot_bucket = bucket_counts.agg(
        F.sum("count"), bool_or(exceeds_limit)
    ).first()
    if not has_hot_bucket:
        return row_count or 0, None
    candidates_df = bucketed_df.join(
        bucket_counts.filter(exceeds_limit), "_slot", "left_semi"
    )
    hot_keys = materialize(candidates_df.groupBy(*keys).count().filter(exceeds_limit))
    return row_count, None if hot_keys.isEmpty() else hot_keys


def versions(
    rows: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per key and `version`, with its value, `valid_from` and exclusive `valid_to`.

    Each value change starts a new version; timestamp ties resolve to the maximum value. Keys, timestamps
    and values must not be null. Hot keys, with more rows than one task should sort, are split by time range.
    The partition count scales with the input, so that each task sorts about `rows_per_task` rows.
    """
    records_df = rows.select(*keys, col(timestamp_col).alias("valid_from"), value)
    row_count, hot_keys = _count_rows_and_find_hot_keys(rows, keys, rows_per_task)
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task),
    )
    if hot_keys is None:
        return _versions_by_group(records_df, keys, value, num_partitions)
    non_skewed_versions = _versions_by_group(
        records_df.join(hot_keys, list(keys), "left_anti"), keys, value, num_partitions
    )
    skewed_df = _deduplicate_per_partition(
        records_df.join(hot_keys, list(keys), "left_semi"), keys, value, num_partitions
    )
    return non_skewed_versions.union(
        _versions_by_slice(skewed_df, keys, value, rows_per_task, num_partitions)
    )
