"""Read a directory of load files as one text row per file, so they are validated like staged files."""

import gzip
import math
import zlib
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pandas_udf, substring_index, xxhash64

from ratemill import folders
from ratemill.operators.frames import estimate_input_bytes
from ratemill.sources.staged_files import FILE_COLUMNS

# A Parquet table of file metadata inside the load directory. `stored_as` is the file's name in that directory.
MANIFEST = "manifest.parquet"
MANIFEST_DDL = "stored_as string, file_id bigint, file_name string, target_table string, staged_at timestamp_ntz"

# Spark assumes an open cost of several megabytes per file, which would create a task for every few small files.
BYTES_PER_TASK = 4 << 20

_GZIP_MAGIC = b"\x1f\x8b"
# Matches the names that a directory listing would return: no paths and no hidden files.
_LOAD_FILE_NAME = r"\A[^/._][^/]*\.csv(\.gz)?\z"


def _decode_content(content: bytes) -> str | None:
    try:
        return (
            gzip.decompress(content) if content.startswith(_GZIP_MAGIC) else content
        ).decode("utf-8")
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def _decode_contents(contents: pd.Series) -> pd.Series:
    return contents.map(_decode_content)


def _estimate_task_count(spark: SparkSession, total_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BYTES_PER_TASK)
    )


def _list_load_files(spark: SparkSession, load_dir: str) -> DataFrame:
    """Recursively list the load files in a directory on any file system."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{csv,csv.gz}", recursiveFileLookup=True
    )
    files = reader.load(load_dir).withColumn(
        "stored_as", substring_index("path", "/", -1)
    )
    return files.coalesce(_estimate_task_count(spark, estimate_input_bytes(files)))


def _read_manifest_files(manifest: DataFrame, load_dir: str) -> DataFrame | None:
    """Read a manifest's files on the executors, avoiding a directory listing.

    Return None unless all files are non-empty and located directly in a locally mounted directory.
    """
    scheme, _, local_dir = folders.qualify_path(
        manifest.sparkSession, load_dir
    ).partition(":")
    if scheme != "file":
        return None

    @pandas_udf("long")
    def get_sizes(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: (
                file.stat().st_size if (file := Path(local_dir, name)).is_file() else 0
            )
        )

    @pandas_udf("string")
    def read_contents(names: pd.Series) -> pd.Series:
        return names.map(
            lambda name: _decode_content(Path(local_dir, name).read_bytes())
        )

    files = manifest.where(col("stored_as").rlike(_LOAD_FILE_NAME))
    min_size, total_size = (
        files.select(get_sizes("stored_as").alias("size"))
        .agg(F.min("size"), F.sum("size"))
        .first()
    )
    if not min_size:
        return None
    repartitioned = files.repartition(
        _estimate_task_count(manifest.sparkSession, total_size), "stored_as"
    )
    return repartitioned.select(
        *FILE_COLUMNS, read_contents("stored_as").alias("csv_text")
    )


def read_load_files(
    spark: SparkSession, load_dir: str, target_table: str | None = None
) -> DataFrame:
    """Read the `*.csv` and `*.csv.gz` files under a directory into the `staged_files` schema.

    Without `target_table`, only the files listed in the directory's `MANIFEST` are read. With it, all files are read:
    each is identified by a hash of its name and content, and `staged_at` is its modification time. A file with invalid
    gzip or UTF-8 gets a null `csv_text`, whereas Spark's built-in readers would fail the job or silently repair it.
    """
    if target_table:
        metadata_columns = {
            "file_id": xxhash64("stored_as", "content"),
            "file_name": col("stored_as"),
            "target_table": lit(target_table),
            "staged_at": expr(
                "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
            ),
        }
        files = (
            _list_load_files(spark, load_dir)
            .withColumns(metadata_columns)
            .dropDuplicates(["file_id"])
        )
    else:
        manifest = spark.read.schema(MANIFEST_DDL).parquet(f"{load_dir}/{MANIFEST}")
        if (manifest_files := _read_manifest_files(manifest, load_dir)) is not None:
            return manifest_files
        files = _list_load_files(spark, load_dir).join(manifest, "stored_as")
    return files.select(
        *FILE_COLUMNS,
        pandas_udf(_decode_contents, "string")("content").alias("csv_text"),
    )
