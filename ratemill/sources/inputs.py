"""Batch and streaming readers for the input tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ratemill import folders, schemas
from ratemill.codes import HOME_COUNTRIES, MAIN_INDICATORS
from ratemill.operators.frames import create_local_frame

# Caps the micro-batch size, which also limits how much data one task can receive for a hot key.
BYTES_PER_TRIGGER = 16 << 30

# Maps input tables to the warehouse layer that stores them.
WAREHOUSE_LAYERS = {
    "countries": "lists",
    "indicators": "lists",
    "exchange_rate_raw": "raw",
    "indicator_raw": "raw",
}


def stream_files(
    spark: SparkSession,
    pattern: str,
    ddl: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    rewritten: bool = False,
) -> DataFrame:
    """Stream the Parquet files and directories that match a glob pattern, in size-limited micro-batches.

    With `rewritten=True`, missing files are skipped, because their rows will arrive in the replacement files.
    """
    reader = spark.readStream.schema(ddl).options(
        maxBytesPerTrigger=bytes_per_trigger, ignoreMissingFiles=rewritten
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.options(maxFileAge="36500d", recursiveFileLookup=True).parquet(
        pattern
    )


@dataclass(frozen=True)
class Inputs:
    """A data directory with a Parquet file or directory named `<table>.parquet` for each table that a job reads.

    A warehouse directory is also accepted. The inputs are then its reference tables, raw tables and
    landed responses, so every query can run on the data loaded so far.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def is_warehouse(self) -> bool:
        return folders.exists(self.spark, f"{self.folder}/lists/countries")

    def path(self, table: str) -> str:
        if self.is_warehouse:
            return f"{self.folder}/{WAREHOUSE_LAYERS.get(table, 'landing')}/{table}"
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        ddl = schemas.INPUTS[table]
        path = self.path(table)
        if self.is_warehouse and not folders.exists(self.spark, path):
            return create_local_frame(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(
            path, recursiveFileLookup=self.is_warehouse
        )

    def stream(
        self, table: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
    ) -> DataFrame:
        """Read a table as a stream that picks up new files."""
        # The file stream source accepts a single file only if its path is a glob pattern.
        pattern = (
            f"{self.path(table)}/*=*"
            if self.is_warehouse
            else self.path(f"{{{table}}}")
        )
        return stream_files(
            self.spark, pattern, schemas.INPUTS[table], bytes_per_trigger
        )

    def create_missing(self) -> None:
        """Create any missing tables, seeding the home countries and main indicators and leaving the rest empty."""
        seed_rows = {
            "countries": [(*country, None) for country in HOME_COUNTRIES],
            "indicators": [(code, label) for label, code in MAIN_INDICATORS.items()],
        }
        for table, ddl in schemas.INPUTS.items():
            create_local_frame(self.spark, seed_rows.get(table, []), ddl).write.parquet(
                self.path(table), mode="ignore"
            )

    @property
    def countries(self) -> DataFrame:
        return self.read("countries")

    @property
    def indicators(self) -> DataFrame:
        return self.read("indicators")

    @property
    def raw_rates(self) -> DataFrame:
        return self.read("exchange_rate_raw")

    @property
    def raw_indicators(self) -> DataFrame:
        return self.read("indicator_raw")

    @property
    def rate_responses(self) -> DataFrame:
        return self.read("fx_responses")

    @property
    def indicator_responses(self) -> DataFrame:
        return self.read("indicator_responses")

    @property
    def staged_files(self) -> DataFrame:
        return self.read("staged_files")
