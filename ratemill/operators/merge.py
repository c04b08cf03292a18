"""Upsert a batch into a table, and deduplicate batches by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, struct, when


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    return reduce(operator.and_, (col(column).isNotNull() for column in columns))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so a skewed key is reduced to one row per task before the shuffle.
    The remaining columns break ties, so the result never depends on row order. Supports streaming DataFrames.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def _join_condition(keys: Sequence[str], struct_col: str, null_safe: bool) -> Column:
    equals = "<=>" if null_safe else "="
    return expr(" AND ".join(f"`{key}` {equals} {struct_col}.`{key}`" for key in keys))


def with_merge_action(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Add an `action` column to the batch: "updated" if the row's key exists in the target, otherwise "inserted"."""
    batch_keys = batch.select(struct(*keys).alias("_wanted"))
    matched_keys = target.select(*keys).join(
        batch_keys, _join_condition(keys, "_wanted", null_safe), "left_semi"
    )
    existing_keys = matched_keys.distinct().select(struct(*keys).alias("_stored"))
    action = when(col("_stored").isNull(), "inserted").otherwise("updated")
    joined = batch.join(
        existing_keys, _join_condition(keys, "_stored", null_safe), "left"
    )
    return joined.withColumn("action", action).drop("_stored")


def detect_changes(
    batch: DataFrame, target: DataFrame, keys: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Like `with_merge_action`, but drop rows whose target matches all have the same `update_cols` values already."""
    incoming = batch.select(struct(*keys, *update_cols).alias("_offered"))
    matches_by_key = target.join(
        incoming, _join_condition(keys, "_offered", False)
    ).groupBy(*keys)
    compared = matches_by_key.agg(
        bool_and(_join_condition(update_cols, "_offered", True)).alias("_same")
    )
    existing_keys = compared.select(struct(*keys).alias("_stored"), "_same")
    action = when(col("_same").isNull(), "inserted").when(~col("_same"), "updated")
    joined = batch.join(existing_keys, _join_condition(keys, "_stored", False), "left")
    return (
        joined.withColumn("action", action)
        .dropna(subset="action")
        .drop("_stored", "_same")
    )


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
    null_safe: bool = False,
    inserted: DataFrame | None = None,
) -> DataFrame:
    """Upsert a batch that has one row per key into the target and return the result.

    Every matching target row, including duplicates, is overwritten with the batch's `update_cols`, even
    where they are null. These default to all non-key columns that the batch and target share. Unmatched
    batch rows are inserted, and nothing is deleted. Null keys only match if `null_safe` is set.

    Uses two one-sided joins because Spark cannot apply skew handling to a full outer join. Callers that
    already have the unmatched batch rows can pass them as `inserted` to skip the second join.
    """
    if update_cols is None:
        update_cols = [
            column
            for column in target.columns
            if column in batch.columns and column not in keys
        ]
    changes = batch.select(struct(*keys, *update_cols).alias("_change"))
    change = col("_change")
    updated_target = target.join(
        changes, _join_condition(keys, "_change", null_safe), "left"
    ).withColumns(
        {
            column: when(change.isNull(), col(column)).otherwise(change[column])
            for column in update_cols
        }
    )
    if inserted is None:
        inserted = with_merge_action(batch, target, keys, null_safe).filter(
            col("action") == "inserted"
        )
    return updated_target.unionByName(inserted, allowMissingColumns=True).select(
        *target.columns
    )
