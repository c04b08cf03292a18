"""Joins that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame with potentially skewed keys to a lookup table that has few rows per key.

    There is no broadcast hint because the lookup table may grow: Spark broadcasts it while it is under
    the size threshold, and otherwise shuffles both sides and splits skewed partitions across tasks.
    Skew handling requires each side to have its own shuffle, which Spark would skip for a table just
    aggregated by the join key. Passing the table through a generator hides its existing partitioning.
    """
    return df.join(lookup_df.select(inline(array(struct(*lookup_df.columns)))), on, how)
