"""Streaming inspection of the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickstream.operators.wire import envelope_preview
from tickstream.streaming.runner import start


def start_preview(
    records: DataFrame, checkpoint: str, name: str, sink: str = "console", trigger: dict | None = None
) -> StreamingQuery:
    """Stream decoded topic records as JSON text to the ``console`` or to an
    in-memory table called ``name`` (``sink="memory"``), for inspection."""
    if sink not in ("console", "memory"):
        raise ValueError("sink must be 'console' or 'memory'")
    w = envelope_preview(records).writeStream.format(sink).outputMode("append")
    if sink == "console":
        w = w.option("truncate", "false")
    return start(w, checkpoint, trigger, name)
