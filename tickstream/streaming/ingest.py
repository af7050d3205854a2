"""Streaming ingest: trade topic to keyed trade table.

Per micro-batch: decode the bare Avro values, unnest one row per trade,
normalise, collapse the batch on ``(symbol, timestamp)`` keeping arrival
columns, and overwrite the batch's own partition of the table, retrying the
write.  Undecodable records either fail the query (``'fail'``, the default)
or are written to a quarantine table with partition, offset and reason
(``'quarantine'``).  In both modes, records with a trade whose time no timestamp
can hold go there too, and their other trades go to the table.

There is no watermark: a trade is kept however late it arrives, and the keyed
view decides winners by arrival order alone, so replays and restarts leave the
table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tickstream.functions.trade_fields import normalized_trade_columns
from tickstream.operators import wire
from tickstream.operators.sizing import spread
from tickstream.streaming.batch_table import BatchTable, writer_id
from tickstream.streaming.keyed_table import KeyedTradeTable
from tickstream.streaming.runner import start

QUARANTINED_RECORD = StructType(
    [
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("reason", StringType(), True),
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
    ]
)


def from_offsets(
    records: DataFrame,
    starting: str | dict[int, int] = "earliest",
    latest_offsets: DataFrame | None = None,
) -> DataFrame:
    """Records at or after the chosen start of their partition.

    ``starting`` is ``'earliest'``, ``'latest'`` or a dict of partition to
    first offset (partitions not named start at their earliest record).  A
    start below the lowest offset present is simply no filter.  For
    ``'latest'`` over an archive, ``latest_offsets`` gives each partition's
    last offset at start ``(partition, last_offset)``; only later records
    pass.  (A Kafka source takes the same choice as ``startingOffsets``.)
    """
    if starting == "earliest":
        return records
    if starting == "latest":
        if latest_offsets is None:
            raise ValueError("'latest' over an archive needs the offsets present at start")
        last = latest_offsets.select("partition", F.col("last_offset"))
        j = records.join(F.broadcast(last), "partition", "left")
        return j.where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).drop(
            "last_offset"
        )
    if not isinstance(starting, dict):
        raise ValueError(f"unknown starting position {starting!r}")
    if not starting:
        return records
    # Plain comparisons with literals reach the scan.
    named = ~F.col("partition").isin([int(p) for p in starting])
    for p, o in starting.items():
        named = named | ((F.col("partition") == int(p)) & (F.col("offset") >= F.lit(int(o)).cast("bigint")))
    return records.where(named)


def ingest_batch(
    batch: DataFrame,
    batch_id: int,
    table: KeyedTradeTable,
    writer: str,
    quarantine: BatchTable,
    mode: str = wire.FAIL,
    attempts: int = 3,
    delay_s: float = 5.0,
    sleep: Callable[[float], None] | None = None,
) -> None:
    """Write one micro-batch of topic records to the keyed table."""
    decoded = wire.decode_records(spread(batch), mode).persist()
    try:
        trades = wire.unnest_records(decoded).select(
            "partition", "offset", "pos", "record_ts", *normalized_trade_columns("trade")
        )
        table.write_batch(table.collapse(trades), writer, batch_id, attempts, delay_s, sleep)
        quarantine.write_batch(wire.set_aside(decoded), writer, batch_id, attempts, delay_s, sleep)
    finally:
        decoded.unpersist()


def start_ingest(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    checkpoint: str,
    mode: str = wire.FAIL,
    quarantine_path: str | None = None,
    namespace: str | None = None,
    table_name: str | None = None,
    attempts: int = 3,
    delay_s: float = 5.0,
    trigger: dict | None = None,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of topic records.

    ``records`` is a Kafka source or an archive read as a stream.  The
    namespace and table are created if absent.  Records set aside go to
    ``quarantine_path``, by default beside the table.  ``on_batch`` is called with
    the batch id after each batch is written, before it is committed; it must bear
    being called again for the same batch.  See
    :func:`tickstream.streaming.runner.start` for ``trigger``.
    """
    table = KeyedTradeTable(spark, table_path)
    table.ensure(namespace, table_name)
    quarantine = BatchTable(spark, quarantine_path or f"{table.path}-quarantine", QUARANTINED_RECORD)
    writer = writer_id(checkpoint)
    cols = records.select("topic", "partition", "offset", "timestamp", "key", "value")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, table, writer, quarantine, mode, attempts, delay_s)
        if on_batch is not None:
            on_batch(batch_id)

    w = cols.writeStream.foreachBatch(each_batch).outputMode("append")
    return start(w, checkpoint, trigger)
