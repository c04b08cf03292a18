"""Deduplication and validation helpers shared by both providers' landed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, when

from ratemill.operators.frames import estimate_input_bytes
from ratemill.scratch import Scratch

FIRST_ERROR_STATUS = 400
# Batches up to this size on disk have few input splits, so the shuffle is what parallelizes their parsing.
MAX_SHUFFLE_BYTES = 256 << 20
MAX_BROADCAST_IDS = 2_000_000


def deduplicate_replies(responses: DataFrame) -> DataFrame:
    """Deduplicate on `response_id`. Rows with the same id are identical, so any one can be kept."""
    return responses.dropDuplicates(["response_id"])


def deduplicate_stored_replies(
    responses: DataFrame,
    scratch: Scratch,
    shuffled_bytes: int = MAX_SHUFFLE_BYTES,
    broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Deduplicate a stored batch like `deduplicate_replies`, shuffling only the bodies of duplicated responses.

    Duplicate ids are found from the id column alone, then broadcast. Falls back to a full shuffle if the batch is at
    most `shuffled_bytes` or has more than `broadcast_ids` duplicate ids. The result is the same either way.
    """
    if estimate_input_bytes(responses) <= shuffled_bytes:
        return deduplicate_replies(responses)
    id_counts = responses.groupBy(col("response_id").alias("_repeated")).count()
    duplicate_ids = scratch.keep(id_counts.filter("count > 1").select("_repeated"))
    if duplicate_ids.count() > broadcast_ids:
        return deduplicate_replies(responses)
    is_duplicate = col("response_id").eqNullSafe(col("_repeated"))
    unique, duplicates = (
        responses.join(broadcast(duplicate_ids), is_duplicate, how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate_replies(duplicates))


def call_succeeded() -> Column:
    """Return whether the provider responded with a non-error HTTP status; never null."""
    return col("http_status").isNotNull() & (col("http_status") < FIRST_ERROR_STATUS)


def verdict(is_json: Column, is_invalid: Column, row_count: Column) -> Column:
    """Classify a response by its first failed check, from transport through to payload, or as `ok`."""
    return (
        when(col("http_status").isNull(), "transport_error")
        .when(~call_succeeded(), "http_error")
        .when(~is_json, "not_json")
        .when(is_invalid, "invalid")
        .when(row_count == 0, "no_data")
        .otherwise("ok")
    )


def body_if_failed() -> Column:
    """Return the body of a failed response, otherwise null. Valid bodies are not needed after parsing."""
    return when(col("failed"), col("body"))
