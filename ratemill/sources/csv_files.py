"""Read and write CSV load files: comma-separated, one header row, quotes escaped by doubling, positional columns."""

from pyspark.sql import DataFrame, SparkSession

# Spark's defaults would escape with backslashes, drop a NUL before a quote and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A load accepts or rejects an entire file, so all of its records must fit in a single task.
RECORDS_PER_FILE = 200_000


def write_csv(
    df: DataFrame, output_dir: str, name: str, compression: str = "gzip"
) -> str:
    """Overwrite `output_dir/name` with CSV part files and return that path.

    Other contents of `output_dir` are not affected.
    """
    path = f"{output_dir}/{name}"
    writer = df.write.options(**_CSV_OPTIONS, lineSep="\n", compression=compression)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(path, mode="overwrite")
    return path


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read plain or compressed CSV by column position. Empty fields become null; a malformed record fails the read."""
    reader = spark.read.schema(ddl).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # With column pruning, a query that selects only some columns would not detect extra or missing fields.
    return reader.option("columnPruning", False).csv(path)
