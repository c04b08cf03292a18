"""Start streaming queries and await their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratemill.scratch import Scratch
from ratemill.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's new or updated rows to `write_batch`.

    A batch may be replayed after a crash. The stream triggers at `interval`, such as "1 minute".
    Without an interval, it processes all available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since evaluating it twice would update the stream's state twice.
        with Scratch(warehouse.spark) as scratch:
            write_batch(scratch.keep(batch), batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{name}")


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all streams to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
