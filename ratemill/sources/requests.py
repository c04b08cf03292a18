"""Build request DataFrames for the two providers. These URLs never contain an access key."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    format_string,
    lit,
    pmod,
    sequence,
    sort_array,
    trunc,
    when,
    xxhash64,
)

from ratemill.functions.periods import format_month_start
from ratemill.operators.joins import lookup_join

RATE_API = "https://rates.example/api"
INDICATOR_API = "https://stats.example/v2"
PAGE_SIZE = 100
SYMBOLS_PER_REQUEST = 200
INDICATORS_PER_CHUNK = 1000


def _chunk_codes(codes: DataFrame, column: str, size: int) -> tuple[DataFrame, int]:
    """Hash codes into numbered chunks. Return them as arrays of at most `size` codes, plus the chunk count."""
    num_chunks = max(1, math.ceil(codes.count() / size))
    chunk_id = pmod(xxhash64(column), lit(num_chunks)).alias("chunk")
    chunks = codes.groupBy(chunk_id).agg(
        sort_array(collect_list(column)).alias("codes")
    )
    with_offsets = chunks.withColumn(
        "start", explode(sequence(lit(1), F.size("codes"), lit(size)))
    )
    return (
        with_offsets.select("chunk", F.slice("codes", "start", size).alias("codes")),
        num_chunks,
    )


def build_rate_requests(
    countries: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Build requests for every listed currency in each month from `start_date` to `end_date`.

    Long code lists are split across several requests to stay within server URL length limits.
    """
    start, end = (
        trunc(lit(day), "month") for day in (start_date, end_date or start_date)
    )
    chunks, _ = _chunk_codes(countries, "currency_code", SYMBOLS_PER_REQUEST)
    monthly_chunks = chunks.withColumn(
        "run_date", explode(sequence(start, end, expr("INTERVAL 1 MONTH")))
    )
    request_id = xxhash64("run_date", "codes")
    return monthly_chunks.select(
        request_id.alias("request_id"), "run_date", col("codes").alias("symbols")
    )


def with_rate_url(requests: DataFrame, api: str = RATE_API) -> DataFrame:
    """Add the `url` that fetches rates for a request's symbols on the first day of its month."""
    url = format_string(
        "%s/historical/%s.json?symbols=%s",
        lit(api),
        format_month_start(col("run_date")),
        array_join("symbols", ","),
    )
    return requests.withColumn("url", url)


def build_indicator_requests(
    countries: DataFrame, indicators: DataFrame, fetch_id: str
) -> DataFrame:
    """Build a first-page request for every country and indicator pair.

    Each country is joined to chunks of the indicator list, which are then exploded, so neither
    list has to fit in one task. `fetch_id` keeps request ids distinct across fetches.
    """
    chunks, num_chunks = _chunk_codes(
        indicators, "indicator_code", INDICATORS_PER_CHUNK
    )
    country_chunks = countries.select(
        "country_code", explode(expr(f"sequence(0L, {num_chunks - 1}L)")).alias("chunk")
    )
    # Repartition because the country list is so small on disk that one task would otherwise build all requests.
    repartitioned = lookup_join(country_chunks, chunks, "chunk").repartition(
        countries.sparkSession.sparkContext.defaultParallelism
    )
    pairs = repartitioned.select(
        "country_code", explode("codes").alias("indicator_code")
    )
    request_id = xxhash64(lit(fetch_id), "country_code", "indicator_code")
    return pairs.withColumns({"request_id": request_id, "page": lit(1)})


def with_indicator_url(requests: DataFrame, api: str = INDICATOR_API) -> DataFrame:
    """Add the `url` that fetches one page of a series."""
    series_url = format_string(
        f"%s/countries/%s/indicators/%s?format=json&per_page={PAGE_SIZE}",
        lit(api),
        "country_code",
        "indicator_code",
    )
    page_param = when(col("page") > 1, format_string("page=%d", "page"))
    return requests.withColumn("url", concat_ws("&", series_url, page_param))
