"""Starting, finishing and stopping streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Process everything present at the start, in as many micro-batches as the
#: source's limits allow, then stop.
TO_END = {"availableNow": True}


def start(
    writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Start ``writer`` under ``checkpoint``.

    ``trigger`` holds the arguments of ``DataStreamWriter.trigger``.  With
    ``{"processingTime": "10 seconds"}`` the query runs until it is stopped, and a
    later start with the same checkpoint goes on where it ended; the default is
    :data:`TO_END`.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or TO_END))
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query that ends by itself; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def catch_up(query: StreamingQuery) -> StreamingQuery:
    """Let a query that runs until stopped process all that has arrived, then stop
    it; re-raise its failure."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query
