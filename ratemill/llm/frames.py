"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, lit, struct, xxhash64

from ratemill.scratch import Scratch

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"
MAX_BROADCAST_BYTES = 32 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A scratch directory for steps whose shuffle data is about as large as the corpus."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame and delete its shuffle files, which Spark would retain until garbage collection."""
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame for the lifetime of the application, so that lazily evaluated results can read it."""
    return Workspace(df.sparkSession).keep(df)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most `MAX_BROADCAST_BYTES`; a larger one is shuffled."""
    total_bytes = df.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(df) if total_bytes <= MAX_BROADCAST_BYTES else df


def document_key() -> Column:
    """Build the key that identifies and sorts documents: the id (nulls last), then a hash of the text.

    Unlike `doc_id` alone, the key is never null and distinguishes different texts that share an id.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def wrap(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct to avoid name collisions, and add the given temporary columns."""
    return df.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items())
    )


def unwrap(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by `wrap` and add `results`, replacing columns of the same name in place."""
    row = col("row")
    for name in results:
        row = row.withField(name, col(name))
    results_df = df.select(
        "row", *(value.alias(name) for name, value in results.items())
    )
    return results_df.select(row.alias("row")).select("row.*")


def columns(*names: str) -> dict[str, Column]:
    """Map each name to the column of that name."""
    return {name: col(name) for name in names}


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
