"""Transports that turn a DataFrame of requests into a DataFrame of responses.

A transport takes requests with a `url` and returns them with the `REPLY_COLUMNS` added. A request
with no output row received no response. Calls are repeated whenever Spark recomputes the result, so
callers write the responses to a table before using them.
"""

import os
import secrets
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Transport = Callable[[DataFrame], DataFrame]

REPLY_DDL = "response_id bigint, fetched_at timestamp_ntz, http_status int, error_text string, body string"
REPLY_COLUMNS = ("response_id", "fetched_at", "http_status", "error_text", "body")
TIMEOUT_SECONDS = 10.0


def replay_transport(
    recorded_responses: DataFrame, keys: Sequence[str], *override_columns: str
) -> Transport:
    """Create a transport that replays recorded responses, one per key, without using the network.

    The request columns in `override_columns` are replaced with their recorded values.
    """
    responses = recorded_responses.select(*keys, *override_columns, *REPLY_COLUMNS)
    return lambda requests: requests.drop(*override_columns).join(responses, list(keys))


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses are returned, not raised."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, using `connections` tasks that share one rate limit.

    The access key is read at call time from the executor environment variable named by `key_variable`.
    It never appears in a query plan, row or error message, and is masked if a response body echoes it.
    """

    requests_per_second: float = 5.0
    connections: int = 5
    timeout: float = TIMEOUT_SECONDS
    key_variable: str | None = None
    key_parameter: str = "app_id"
    get: Callable[[str, float], tuple[int, str]] = http_get

    def __call__(self, requests: DataFrame) -> DataFrame:
        response_schema = StructType.fromDDL(REPLY_DDL)
        arrow_schema = to_arrow_schema(response_schema)

        def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                responses = pa.RecordBatch.from_pylist(
                    [self.send(url) for url in batch["url"].to_pylist()], arrow_schema
                )
                yield pa.record_batch(
                    batch.columns + responses.columns,
                    batch.column_names + responses.column_names,
                )

        output_schema = StructType(
            requests.schema.fields + response_schema.fields
        ).toNullable()
        return requests.repartition(self.connections).mapInArrow(
            send_batches, output_schema
        )

    def send(self, url: str) -> dict:
        """Send one request, sleeping first to stay within this connection's share of the rate limit."""
        access_key = os.environ[self.key_variable] if self.key_variable else ""
        request_url = quote(url, safe=":/?&=,%")
        if access_key:
            request_url += f"&{self.key_parameter}={quote(access_key, safe='')}"
        sleep(self.connections / self.requests_per_second)
        metadata = {
            "response_id": secrets.randbits(63),
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }
        try:
            status, body = self.get(request_url, self.timeout)
        except (OSError, HTTPException, ValueError) as error:
            # Record only the exception type, because the message may contain the URL and access key.
            return {**metadata, "error_text": type(error).__name__}
        if access_key:
            body = body.replace(access_key, "***").replace(
                quote(access_key, safe=""), "***"
            )
        return {**metadata, "http_status": status, "body": body}
