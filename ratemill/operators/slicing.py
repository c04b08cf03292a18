"""Range bucketing for groups that are too large to sort in a single task."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maximum number of rows from one group that a single task should sort.
ROWS_PER_TASK = 500_000
# Split points are embedded in the query plan, so their number is capped. Past the cap, slices grow instead.
MAX_SPLIT_POINTS = 50_000


def with_slice(df: DataFrame, value_col: str, rows_per_task: int) -> DataFrame:
    """Add a `slice` bucket index that increases with `value_col`, a finite, non-null double column.

    Split points are approximate quantiles; the approximation only affects balance. Rows equal to a split
    point get their own odd slice, which isolates very frequent values. Even slices hold the rows in between.
    Split points are fixed in the query plan, so slice assignment is deterministic when a task is recomputed.
    """
    num_splits = min(MAX_SPLIT_POINTS, df.count() // rows_per_task + 1)
    quantiles = df.approxQuantile(
        value_col,
        [split / (num_splits + 1) for split in range(1, num_splits + 1)],
        0.25 / (num_splits + 1),
    )
    boundaries = [-math.inf]
    for split in quantiles or [0.0]:
        upper_bound = math.nextafter(split, math.inf)
        if boundaries[-1] < split and upper_bound < math.inf:
            boundaries += [split + 0.0, upper_bound + 0.0]
    # Adding zero normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    bucketizer = Bucketizer(
        splits=[*boundaries, math.inf], inputCol="_position", outputCol="slice"
    )
    sliced_df = bucketizer.transform(df.withColumn("_position", col(value_col) + 0.0))
    return sliced_df.withColumn("slice", col("slice").cast("int")).drop("_position")
