"""Table definitions shared by multiple jobs. Job-specific tables are defined alongside their job."""

from ratemill import schemas
from ratemill.warehouse.table import BY_LOAD, Table, by_month, by_year

COUNTRIES = Table("lists", "countries", schemas.COUNTRIES)
INDICATOR_LIST = Table("lists", "indicators", schemas.INPUTS["indicators"])

LANDED_RATE_RESPONSES = Table("landing", "fx_responses", schemas.FX_RESPONSES, BY_LOAD)
LANDED_INDICATOR_RESPONSES = Table(
    "landing", "indicator_responses", schemas.INDICATOR_RESPONSES, BY_LOAD
)

RAW_RATES = Table(
    "raw", "exchange_rate_raw", schemas.EXCHANGE_RATE_RAW, by_month("date")
)
RAW_INDICATORS = Table("raw", "indicator_raw", schemas.INDICATOR_RAW, BY_LOAD)

# Audit tables that track what has been merged into the raw rates table.
RATE_LEDGER = Table(
    "audit",
    "rate_refresh_ledger",
    "date string, state string, responses bigint, fingerprint bigint, original_rows bigint, "
    "failed_responses bigint, merged_rows bigint, stored_rows bigint",
)
MERGED_RATE_FILES = Table(
    "audit",
    "merged_rate_files",
    "file_id bigint, staged_at timestamp_ntz, country_currency_code string, date string, inserted boolean",
    BY_LOAD,
)

# Landing-layer loads whose responses have been ingested into the raw tables.
LOADED_RATE_FETCHES = Table(
    "audit", "loaded_rate_fetches", "landed_load string", BY_LOAD
)
LOADED_INDICATOR_FETCHES = Table(
    "audit", "loaded_indicator_fetches", "landed_load string", BY_LOAD
)

FCT_USD_AVG = Table(
    "marts",
    "fct_usd_avg",
    "country_code string, avg_usd_exchange_rate decimal(10,3), year int",
    by_year("year"),
)
FCT_INDICATOR = Table(
    "marts",
    "fct_indicator",
    "country_code string, indicator_code string, year int, indicator_value double",
)
DIM_COUNTRIES = Table(
    "marts",
    "dim_countries",
    "country_code string, country_name string, country_currency_code string",
)
DIM_INDICATORS = Table(
    "marts", "dim_indicators", "indicator_code string, indicator_name string"
)

_FAILED_RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, fetched_at timestamp_ntz, verdict string, "
    "http_status int, error_text string, body string"
)
FAILED_RATE_RESPONSES = Table(
    "audit", "failed_rate_replies", _FAILED_RESPONSE_SCHEMA, BY_LOAD
)
FAILED_INDICATOR_RESPONSES = Table(
    "audit", "failed_indicator_replies", _FAILED_RESPONSE_SCHEMA, BY_LOAD
)
