"""Declared schemas of the input tables. Timestamps are timezone-naive and represent UTC."""

COUNTRIES = (
    "country_code string, country_name string, currency_code string, region_name string"
)

INDICATORS = "indicator_code string, indicator_label string"

EXCHANGE_RATE_RAW = (
    "country_name string, country_currency_code string, usd_exchange_rate string, "
    "date_timestamp string, date string, source string"
)

INDICATOR_RAW = (
    "country_code string, country_name string, indicator_code string, indicator_name string, "
    "year string, value double, date_retrieved string"
)

_REPLY = "fetched_at timestamp_ntz, http_status int, error_text string, body string"

FX_RESPONSES = f"response_id bigint, request_id bigint, run_date date, symbols array<string>, attempt int, {_REPLY}"

INDICATOR_RESPONSES = f"response_id bigint, request_id bigint, country_code string, indicator_code string, page int, {_REPLY}"

STAGED_FILES = "file_id bigint, file_name string, target_table string, staged_at timestamp_ntz, csv_text string"

INPUTS = {
    "countries": COUNTRIES,
    "indicators": INDICATORS,
    "exchange_rate_raw": EXCHANGE_RATE_RAW,
    "indicator_raw": INDICATOR_RAW,
    "fx_responses": FX_RESPONSES,
    "indicator_responses": INDICATOR_RESPONSES,
    "staged_files": STAGED_FILES,
}
