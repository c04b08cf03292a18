"""Bulk CSV loads. Invalid files are rejected in full and logged to an audit table; input files are never modified."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, inline, sha2, struct, when

from ratemill.jobs.build import build_models, create_temp_warehouse
from ratemill.operators.merge import all_not_null, merge, with_merge_action
from ratemill.scratch import Scratch
from ratemill.sources.inputs import Inputs
from ratemill.sources.load_folders import read_load_files
from ratemill.sources.rate_replies import RATE_KEY, RATE_VALUES
from ratemill.sources.staged_files import (
    find_unknown_table_files,
    parse_files,
    validate_files,
)
from ratemill.warehouse import Table, Warehouse
from ratemill.warehouse.table import BY_LOAD
from ratemill.warehouse.tables import MERGED_RATE_FILES, RAW_INDICATORS, RAW_RATES

REJECTED_FILES = Table(
    "audit",
    "rejected_files",
    "file_id bigint, file_name string, target_table string, staged_at timestamp_ntz, verdict string",
    BY_LOAD,
)
INDICATOR_FILE_CLAIMS = Table(
    "audit", "indicator_file_claims", "file_name string, digest string", BY_LOAD
)

STAGING_ORDER = ("staged_at", "file_id")


@contextmanager
def _filter_valid_files(
    warehouse: Warehouse, parsed_files: DataFrame
) -> Iterator[DataFrame]:
    """Yield the valid files, materialized for the `with` block, and log the rest to `REJECTED_FILES`."""
    with Scratch(warehouse.spark) as scratch:
        files = scratch.keep(parsed_files)
        is_valid = col("verdict") == "ok"
        warehouse.append_new(REJECTED_FILES, files.filter(~is_valid), ["file_id"])
        yield files.filter(is_valid)


def _collapse_records_by_key(records: DataFrame, merge_log: DataFrame) -> DataFrame:
    """Return each key's first country name and last values, flagging whether each supersedes all previous runs."""
    order = struct(*STAGING_ORDER)
    per_key = records.groupBy(*RATE_KEY).agg(
        F.min(struct(order.alias("staging"), "country_name")).alias("first"),
        F.max(struct(order.alias("staging"), *RATE_VALUES)).alias("last"),
    )
    history = merge_log.join(records, list(RATE_KEY), "left_semi").groupBy(*RATE_KEY)
    aggs = (
        F.min(order).alias("earliest"),
        F.max(order).alias("latest"),
        bool_or("inserted").alias("named_by_file"),
    )
    return per_key.join(history.agg(*aggs), list(RATE_KEY), "left").selectExpr(
        *RATE_KEY,
        "first.country_name",
        *(f"last.{column}" for column in RATE_VALUES),
        "latest IS NULL OR last.staging > latest AS sets_values",
        "named_by_file AND first.staging < earliest AS sets_name",
    )


def _update_country_names(raw_rates: DataFrame, updates: DataFrame) -> DataFrame:
    new_names = updates.select(*RATE_KEY, struct("country_name").alias("new"))
    country_name = when(col("new").isNull(), col("country_name")).otherwise(
        col("new.country_name")
    )
    return (
        raw_rates.join(new_names, list(RATE_KEY), "left")
        .withColumn("country_name", country_name)
        .drop("new")
    )


def load_rate_files(warehouse: Warehouse, staged_files: DataFrame) -> None:
    """Merge all pending rate files in a single pass.

    However files are split across runs, the result matches merging them sequentially in staging order: each key takes
    its values from its last file and, if a file inserted it, its country name from its first. Records with a null key
    never match and are inserted. The merge and its log entries commit atomically, so a retry creates no duplicates.
    """
    warehouse.recover(RAW_RATES)
    merge_log = warehouse.read(MERGED_RATE_FILES)
    has_key = all_not_null(RATE_KEY)
    pending = staged_files.join(
        merge_log.select("file_id").distinct(), "file_id", "left_anti"
    )
    with _filter_valid_files(
        warehouse, parse_files(pending, RAW_RATES.name)
    ) as files, Scratch(warehouse.spark) as scratch:
        records = files.select(*STAGING_ORDER, inline("records"))
        partitions = warehouse.partitions_of(RAW_RATES, records)
        if not partitions:
            return
        existing = warehouse.read(RAW_RATES, partitions)
        is_new = col("action") == "inserted"
        batch = scratch.keep(
            _collapse_records_by_key(records.filter(has_key), merge_log)
        )
        batch = scratch.keep(with_merge_action(batch, existing, RATE_KEY))
        target = _update_country_names(existing, batch.filter("sets_name"))
        changes = batch.filter("sets_values")
        merged = merge(
            target, changes, RATE_KEY, RATE_VALUES, inserted=changes.filter(is_new)
        )
        merged = merged.unionByName(records.filter(~has_key).select(*merged.columns))
        actions = batch.select(*RATE_KEY, is_new.alias("inserted"))
        log_entries = records.join(actions, list(RATE_KEY), "left").fillna(
            {"inserted": True}
        )
        warehouse.replace(
            RAW_RATES, merged, partitions, receipt=(MERGED_RATE_FILES, log_entries)
        )
    warehouse.register(MERGED_RATE_FILES)


def load_indicator_files(warehouse: Warehouse, staged_files: DataFrame) -> None:
    """Append the staged indicator files, deduplicated by file name and content hash across all runs.

    A run first claims its files under a new load ID, then appends that load. A claim is committed only once its
    load is in the raw table, so an interruption between the two steps neither loses nor duplicates a file.
    """
    dedup_keys = ["file_name", "digest"]
    committed_loads = warehouse.read_loads(RAW_INDICATORS).select("load_id").distinct()
    loaded_files = warehouse.read_loads(INDICATOR_FILE_CLAIMS).join(
        committed_loads, "load_id", "left_semi"
    )
    hashed_files = staged_files.withColumn("digest", sha2("csv_text", 256))
    pending = hashed_files.join(loaded_files, dedup_keys, "left_anti")
    with _filter_valid_files(
        warehouse, parse_files(pending, RAW_INDICATORS.name)
    ) as files:
        load_id = warehouse.append(INDICATOR_FILE_CLAIMS, files)
        warehouse.append(
            RAW_INDICATORS,
            files.dropDuplicates(dedup_keys).select(inline("records")),
            load_id,
        )


def load_files(warehouse: Warehouse, staged_files: DataFrame) -> None:
    """Load each staged file into its raw table exactly once, then rebuild and publish all models."""
    load_rate_files(warehouse, staged_files)
    load_indicator_files(warehouse, staged_files)
    warehouse.append_new(
        REJECTED_FILES, find_unknown_table_files(staged_files), ["file_id"]
    )
    build_models(warehouse)


def load_folder(
    warehouse: Warehouse, input_dir: str, target_table: str | None = None
) -> None:
    """Run `load_files` on the plain and gzip CSV files that `read_load_files` finds in `input_dir`."""
    load_files(warehouse, read_load_files(warehouse.spark, input_dir, target_table))


def staged_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged file's validation result, including any rejection reason, and its loadable record count."""
    return validate_files(Inputs(spark, data_dir).staged_files).select(
        "file_id", "target_table", "verdict", "records"
    )


def fx_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged rate files into a copy of the raw rates, and return that table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_RATES)
    load_rate_files(warehouse, inputs.staged_files)
    return warehouse.read(RAW_RATES)


def indicator_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged indicator files to a copy of the raw indicators, and return that table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_temp_warehouse(inputs, RAW_INDICATORS)
    load_indicator_files(warehouse, inputs.staged_files)
    return warehouse.read(RAW_INDICATORS)
