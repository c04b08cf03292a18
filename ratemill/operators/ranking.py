"""Exact ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank, shiftright, struct, when

from ratemill.operators.joins import lookup_join
from ratemill.operators.slicing import ROWS_PER_TASK, with_slice
from ratemill.scratch import materialize


def _rank_locally(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    smaller_count = rank().over(window).cast("long") - 1
    return df.withColumns(
        {"smaller": smaller_count, "equal": count("*").over(window) - smaller_count}
    )


def _rank_by_slice(
    df: DataFrame, group_cols: Sequence[str], value_col: str, rows_per_task: int
) -> DataFrame:
    """Rank within slices of the value range, then offset by the row count of the group's preceding slices."""
    sliced_df = with_slice(materialize(df), value_col, rows_per_task).withColumn(
        "_group", struct(*group_cols)
    )
    slice_keys = ["_group", "slice"]
    group_window = Window.partitionBy("_group")
    slice_stats = sliced_df.groupBy(*slice_keys).agg(count("*").alias("_size"))
    rank_offset = F.sum("_size").over(group_window.orderBy("slice")) - col("_size")
    slice_stats = slice_stats.withColumns(
        {"_below": rank_offset, "group_size": F.sum("_size").over(group_window)}
    )
    # A slice of equal values may be huge, but needs no sorting.
    is_tie = col("slice") % 2 == 1
    ties_df = lookup_join(
        sliced_df.filter(is_tie), slice_stats, slice_keys
    ).withColumns({"smaller": col("_below"), "equal": col("_size")})
    ranked_df = _rank_locally(sliced_df.filter(~is_tie), slice_keys, value_col).join(
        slice_stats, slice_keys
    )
    return ties_df.unionByName(
        ranked_df.withColumn("smaller", col("smaller") + col("_below"))
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_group_size: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `group_size` and the counts of group values `smaller` than and `equal` to each row's value.

    Any ranking method can be derived from these counts. Values must be finite, non-null doubles; a null
    group key forms its own group. `max_group_size` is an upper bound on group sizes. If it fits in one
    task, each group is sorted whole; otherwise groups are split into slices that are ranked separately.
    """
    if max_group_size <= rows_per_task:
        group_size = count("*").over(Window.partitionBy(*group_cols))
        ranked_df = _rank_locally(df, group_cols, value_col).withColumn(
            "group_size", group_size
        )
    else:
        ranked_df = _rank_by_slice(df, group_cols, value_col, rows_per_task)
    return ranked_df.select(*df.columns, "group_size", "smaller", "equal")


def mean_rank() -> Column:
    """Return the 1-based ascending rank, averaged over ties. Requires the output of `rank_within_groups`."""
    return col("smaller") + (col("equal") + 1) / 2


def ranked_median(value_col: str) -> Column:
    """Aggregate the output of `rank_within_groups` to an exact median without collecting a group's values."""

    def get_value_at(position: Column) -> Column:
        covers_position = (col("smaller") <= position) & (
            position < col("smaller") + col("equal")
        )
        return F.max(when(covers_position, col(value_col)))

    group_size = col("group_size")
    return (
        get_value_at(shiftright(group_size - 1, 1)) / 2
        + get_value_at(shiftright(group_size, 1)) / 2
    )
