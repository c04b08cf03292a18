"""Parse the indicator provider's JSON responses into raw indicator rows.

A response body is the envelope `[metadata, [observation, ...]]`. Its two elements have different types,
so it is first split into JSON strings, and each is then decoded with its own schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    get_json_object,
    lit,
    sequence,
    sort_array,
    transform,
    when,
)

from ratemill.functions import json_text
from ratemill.functions.numbers import parse_finite_number
from ratemill.functions.periods import format_iso_timestamp
from ratemill.operators.frames import with_column_computed_once
from ratemill.sources.replies import body_if_failed, verdict

# Read `value` as a string: with a numeric type, a malformed value would be indistinguishable from a missing one.
OBSERVATION_DDL = (
    "struct<countryiso3code: string, country: struct<value: string>, "
    "indicator: struct<id: string, value: string>, date: string, value: string>"
)

# Maps the raw table's string columns to their field paths in an observation.
TEXT_FIELDS = {
    "country_code": "countryiso3code",
    "country_name": "country.value",
    "indicator_code": "indicator.id",
    "indicator_name": "indicator.value",
    "year": "date",
}

MAX_PAGES = 10_000


def _nested_element(index: int, open_bracket: str, child_path: str) -> Column:
    """Return an envelope element only if it is nested JSON, rather than a string that looks like JSON."""
    body = col("body")
    element = get(col("envelope"), index)
    is_nested = (
        ~body.contains(f'"{open_bracket}')
        | get_json_object(body, f"$[{index}]{child_path}").isNotNull()
    )
    return when(element.startswith(open_bracket) & is_nested, element)


def parse_envelopes(responses: DataFrame) -> DataFrame:
    """Add `is_json`, `has_data` and the reported number of `pages`, without decoding observations."""
    body = col("body")
    pages = json_text.decode(_nested_element(0, "{", ".pages"), "pages int")["pages"]
    return with_column_computed_once(
        responses, "envelope", json_text.parse_array_elements(body)
    ).withColumns(
        {
            "is_json": col("envelope").isNotNull() | json_text.is_valid_json(body),
            "has_data": coalesce(_nested_element(1, "[", "[0]") != "[]", lit(False)),
            "pages": pages,
        }
    )


def _decode_observations(json_array: Column) -> Column:
    """Decode a JSON array in one pass, falling back to per-element decoding if it contains non-object elements."""
    per_element = transform(
        json_text.decode(json_array, "array<string>"),
        lambda element: when(
            element.startswith("{"), json_text.decode(element, OBSERVATION_DDL)
        ),
    )
    return coalesce(
        json_text.decode(json_array, f"array<{OBSERVATION_DDL}>"), per_element
    )


def _is_malformed(observation: Column) -> Column:
    malformed = parse_finite_number(observation["value"]).isNull()
    for path in TEXT_FIELDS.values():
        field = observation
        for segment in path.split("."):
            field = field[segment]
        malformed = malformed | field.isNull()
    return malformed


def parse_indicator_replies(responses: DataFrame) -> DataFrame:
    """Add `failed`, `verdict`, `row_count` and the loadable `observations` to each response.

    Observations with a null value are dropped. If any remaining one has a missing field or a non-numeric
    value, the entire response is rejected, so a partial series is never loaded. A valid body with an
    error status is marked as failed, but its observations are still loadable.
    """
    decoded = _decode_observations(get(col("envelope"), 1))
    non_null = when(
        col("has_data"),
        F.filter(decoded, lambda observation: observation["value"].isNotNull()),
    )
    parsed = with_column_computed_once(parse_envelopes(responses), "_kept", non_null)
    return (
        with_column_computed_once(
            parsed, "_rejected", coalesce(exists("_kept", _is_malformed), lit(False))
        )
        .withColumn("observations", when(~col("_rejected"), col("_kept")))
        .withColumn(
            "row_count", coalesce(array_size("observations"), lit(0)).cast("long")
        )
        .withColumn(
            "verdict", verdict(col("is_json"), col("_rejected"), col("row_count"))
        )
        .withColumn("failed", col("verdict") != "ok")
        .withColumn("body", body_if_failed())
        .drop("envelope", "is_json", "has_data", "pages", "_kept", "_rejected")
    )


def indicator_rows(parsed_responses: DataFrame) -> DataFrame:
    """Flatten parsed responses into one raw indicator row per observation, keeping `response_id`."""
    timestamped = parsed_responses.withColumn(
        "date_retrieved", format_iso_timestamp(col("fetched_at"))
    )
    return timestamped.select(
        "response_id", "date_retrieved", explode("observations").alias("seen")
    ).selectExpr(
        "response_id",
        *(
            f"nullif(seen.{path}, '') AS {column}"
            for column, path in TEXT_FIELDS.items()
        ),
        "CAST(seen.value AS DOUBLE) AS value",
        "date_retrieved",
    )


def expected_page_counts(envelopes: DataFrame) -> DataFrame:
    """Return the maximum reported `pages` per request, considering only parsed envelopes that contain data."""
    return (
        envelopes.filter("has_data")
        .groupBy("request_id")
        .agg(F.max("pages").alias("pages"))
    )


def find_missing_pages(responses: DataFrame) -> DataFrame:
    """Return `pages_expected` and a sorted array of `missing` page numbers for each series request."""
    page = col("page")
    reported_pages = when(col("has_data"), col("pages"))
    data_pages = with_column_computed_once(
        parse_envelopes(responses), "announced", reported_pages
    )
    pages_by_request = (
        data_pages.filter(col("announced").between(1, MAX_PAGES))
        .groupBy("request_id", "country_code", "indicator_code")
        .agg(
            F.max("announced").alias("pages_expected"),
            collect_set(when(page.between(1, MAX_PAGES), page)).alias("received"),
        )
    )
    missing = array_except(sequence(lit(1), "pages_expected"), "received")
    return pages_by_request.withColumn("missing", sort_array(missing)).drop("received")
