"""Start and await streaming queries that write each micro-batch as a table load."""

import logging
import zlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Callback that writes a batch under a load id.
BatchWriter = Callable[[DataFrame, str], object]

_POLL_SECONDS = 1
_START_SECONDS = 600

_log = logging.getLogger(__name__)


def start_stream(
    df: DataFrame,
    name: str,
    checkpoint: str,
    write_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, with a load id that is stable across retries.

    Progress is stored in the `checkpoint` directory. With a trigger interval `every`, such as "10 seconds", the
    query keeps running; otherwise it stops after processing all available data. Load ids include the
    query id, so ids from different queries or from a new checkpoint directory cannot collide.
    """
    query_id: Future[str] = Future()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"{query_id.result(_START_SECONDS)}-{batch_id:010d}"
        write_batch(batch, load_id)
        _log.info("%s stored the load %s", name, load_id)

    writer = (
        df.writeStream.queryName(f"{name}-{zlib.crc32(str(checkpoint).encode()):08x}")
        .outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    query_id.set_result(query.id)
    return query


def start_all(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Consume a generator that starts queries. If one fails to start, stop those already started."""
    started: list[StreamingQuery] = []
    try:
        started.extend(queries)
    except BaseException:
        _stop_streams(started)
        raise
    return started


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Wait for concurrent queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        _stop_streams(queries)


def _stop_streams(queries: Iterable[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()
