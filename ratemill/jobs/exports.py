"""CSV exports for consumers outside Spark."""

from pyspark.sql import DataFrame, SparkSession

from ratemill import schemas
from ratemill.jobs.intake import INDICATOR_FEED, taken_in_once
from ratemill.operators.frames import create_local_frame
from ratemill.scratch import Scratch
from ratemill.sources.csv_files import read_csv, write_csv
from ratemill.sources.indicator_replies import indicator_rows
from ratemill.sources.inputs import Inputs
from ratemill.sources.replies import call_succeeded
from ratemill.warehouse import Warehouse


def export_indicators(
    warehouse: Warehouse, responses: DataFrame, output_dir: str
) -> str | None:
    """Write observations from successful responses as uncompressed CSV under `output_dir` and return the path.

    Overwrites any previous export. If there are no observations, writes nothing and returns None.
    Failed responses are skipped and recorded in the quarantine table.
    """
    with taken_in_once(warehouse, INDICATOR_FEED, responses) as parsed:
        rows = indicator_rows(parsed.filter(call_succeeded())).drop("response_id")
        return (
            None
            if rows.isEmpty()
            else write_csv(
                rows, output_dir, "indicator_observations", compression="none"
            )
        )


def export_rates(raw_rates: DataFrame, output_dir: str) -> str:
    """Write raw rates as gzip load files under `output_dir`, overwriting any previous export, and return the path."""
    return write_csv(raw_rates, output_dir, "exchange_rate_load_files")


def indicator_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all fetched observations to CSV and read them back."""
    responses = Inputs(spark, data_dir).indicator_responses
    path = export_indicators(Warehouse.temporary(spark), responses, Scratch(spark).path)
    return (
        read_csv(spark, path, schemas.INDICATOR_RAW)
        if path
        else create_local_frame(spark, [], schemas.INDICATOR_RAW)
    )


def fx_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rates as load files and read them back. Lossless, except that empty strings become null."""
    path = export_rates(Inputs(spark, data_dir).raw_rates, Scratch(spark).path)
    return read_csv(spark, path, schemas.EXCHANGE_RATE_RAW)
