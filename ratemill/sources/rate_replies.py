"""Parse the rate provider's JSON responses into raw rate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ratemill.codes import RATE_SOURCE
from ratemill.functions import json_text
from ratemill.functions.binding import let
from ratemill.functions.periods import format_month_start
from ratemill.operators.frames import with_column_computed_once
from ratemill.operators.merge import latest_per_key
from ratemill.sources.replies import body_if_failed, call_succeeded, verdict

PAYLOAD_DDL = "timestamp string, rates map<string,string>"
RATE_KEY = ("country_currency_code", "date")
RATE_VALUES = ("usd_exchange_rate", "date_timestamp", "source")
FETCH_ORDER = ("fetched_at", "response_id")


def _deduplicate_map_entries(rates: Column) -> Column:
    """Return a decoded map's entries. JSON allows duplicate keys, so keep the last value for each key."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        deduplicated = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                get(sorted_entries, i + 1)["key"]
            ),
        )
        return transform(deduplicated, lambda entry: entry.dropFields("place"))

    def add_position(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        )

    keys = map_keys(rates)
    entries = map_entries(rates)
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(
        has_duplicates,
        let(sort_array(transform(entries, add_position)), keep_last_per_key),
    ).otherwise(entries)


def parse_rate_replies(responses: DataFrame) -> DataFrame:
    """Add `failed`, `verdict`, `row_count`, `date_timestamp` and the `rates` entries to each response.

    A response is marked failed unless the call succeeded and its body is a complete JSON object with a
    `rates` object and, if that has entries, a timestamp. Rates keep the provider's original formatting.
    """
    body = col("body")
    payload = col("_payload")
    failed = col("failed")
    parsed = with_column_computed_once(
        responses, "_is_json", json_text.is_valid_json(body)
    )
    is_object = col("_is_json") & body.rlike(r"\A\s*\{")
    decoded = json_text.decode(json_text.quote_numbers(body), PAYLOAD_DDL)
    is_valid = payload["rates"].isNotNull() & (
        (size(payload["rates"]) == 0) | payload["timestamp"].isNotNull()
    )
    parsed = with_column_computed_once(parsed, "_payload", when(is_object, decoded))
    parsed = parsed.withColumn("failed", ~(call_succeeded() & is_valid))
    return (
        with_column_computed_once(
            parsed, "rates", when(~failed, _deduplicate_map_entries(payload["rates"]))
        )
        .withColumn("row_count", when(failed, 0).otherwise(size("rates")).cast("long"))
        .withColumn("verdict", verdict(col("_is_json"), failed, col("row_count")))
        .withColumns({"date_timestamp": payload["timestamp"], "body": body_if_failed()})
        .drop("_is_json", "_payload")
    )


def rate_rows(parsed_responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per rate, dated by the requested month."""
    return parsed_responses.select(
        *FETCH_ORDER,
        inline("rates").alias("country_currency_code", "usd_exchange_rate"),
        "date_timestamp",
        format_month_start(col("run_date")).alias("date"),
        lit(RATE_SOURCE).alias("source"),
    )


def latest_rates(parsed_responses: DataFrame) -> DataFrame:
    """Return the most recently fetched rate for each currency and month."""
    return latest_per_key(rate_rows(parsed_responses), RATE_KEY, FETCH_ORDER)


def with_country_name(rates: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join `country_name` onto each rate. Unmatched currencies get a null name."""
    country_names = countries.select(
        col("currency_code").alias("country_currency_code"), "country_name"
    )
    return rates.join(country_names, "country_currency_code", "left")
