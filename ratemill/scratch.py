"""Checkpointing and caching of intermediate results, resilient to executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratemill import folders


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ratemill-"))
    return context.getCheckpointDir()


class Scratch:
    """A temporary directory on shared storage, deleted after its `with` block or when the application ends.

    With `lasting=True`, it is deleted only if the block succeeds, so a later run can read it after a failure.
    """

    def __init__(
        self, spark: SparkSession, parent_dir: str | None = None, lasting: bool = False
    ):
        self._spark, self._lasting = spark, lasting
        self.name = uuid.uuid4().hex[:16]
        self.path = f"{(parent_dir or get_checkpoint_dir(spark)).rstrip('/')}/ratemill-{self.name}"
        self._storage, self._location = folders.locate(spark, self.path)
        self._storage.mkdirs(self._location)
        if not lasting:
            self._storage.deleteOnExit(self._location)

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, to truncate its lineage and give Spark size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if not (self._lasting and exc_type):
            self._storage.cancelDeleteOnExit(self._location)
            self._storage.delete(self._location, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame until the application ends, for lazy results that read it more than once."""
    return Scratch(df.sparkSession).keep(df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()
