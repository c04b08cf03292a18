"""Small-file compaction for tables that append a new folder with every load or batch."""

from ratemill.jobs.file_loads import INDICATOR_FILE_CLAIMS, REJECTED_FILES
from ratemill.jobs.indicator_refresh import CURRENT_VALUES, MISSING_KEY_OBSERVATIONS
from ratemill.streaming.indicators import LATEST_READINGS, OBSERVATIONS
from ratemill.streaming.monitoring import RECOVERIES
from ratemill.warehouse import Warehouse, tables

APPENDED_TABLES = {
    f"{table.layer}.{table.name}": table
    for table in (
        tables.LANDED_RATE_RESPONSES,
        tables.LANDED_INDICATOR_RESPONSES,
        tables.RAW_INDICATORS,
        CURRENT_VALUES,
        OBSERVATIONS,
        LATEST_READINGS,
        RECOVERIES,
        tables.FAILED_RATE_RESPONSES,
        tables.FAILED_INDICATOR_RESPONSES,
        tables.LOADED_RATE_FETCHES,
        tables.LOADED_INDICATOR_FETCHES,
        tables.MERGED_RATE_FILES,
        INDICATOR_FILE_CLAIMS,
        REJECTED_FILES,
        MISSING_KEY_OBSERVATIONS,
    )
}


def compact_tables(warehouse: Warehouse, table_name: str | None = None) -> None:
    """Compact the named table, or all `APPENDED_TABLES` by default. Not safe with concurrent writers."""
    for table in (
        [APPENDED_TABLES[table_name]] if table_name else APPENDED_TABLES.values()
    ):
        warehouse.compact(table)
