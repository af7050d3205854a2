"""Streaming frame jobs: landing, admission, progress reports and the
subscribed-trade filter, each as a query whose micro-batches are written to
batch tables (or a file sink) under a checkpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tickstream.functions.trade_fields import lead_symbol
from tickstream.operators import frames as fr
from tickstream.operators.symbols import keep_valid_symbols
from tickstream.operators.sizing import spread, where_evaluated
from tickstream.schemas import FRAME
from tickstream.streaming.batch_table import BatchTable, writer_id
from tickstream.streaming.publish import QUARANTINED_FRAME
from tickstream.streaming.runner import start

# An admitted frame as it landed, so that the publisher can read it, and its trades.
ADMITTED_FRAME = StructType([*FRAME.fields, StructField("trades", IntegerType(), True)])

PROGRESS = StructType(
    [
        StructField("frame_id", LongType(), True),
        StructField("trades", IntegerType(), True),
        StructField("lead_symbol", StringType(), True),
    ]
)

SUBSCRIBED_TRADE = StructType(
    [
        StructField("frame_id", LongType(), True),
        StructField("pos", IntegerType(), True),
        StructField("symbol", StringType(), True),
        StructField("price", FloatType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("volume", FloatType(), True),
        StructField("trading_condition", StringType(), True),
    ]
)


def start_landing(frames: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy landed frames, unchanged, to a Parquet file sink.  The sink's
    metadata log and the source's file log make each file land exactly once."""
    w = frames.writeStream.format("parquet").option("path", out_path).outputMode("append")
    return start(w, checkpoint, trigger)


def start_admission(
    spark: SparkSession,
    frames: DataFrame,
    admitted_path: str,
    rejected_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Admit or reject frames continuously: admitted frames and rejected ones (with
    the reason) go to separate batch tables.  The admitted table can be read as a
    stream of frames, so that a publisher can follow it."""
    admitted = BatchTable(spark, admitted_path, ADMITTED_FRAME)
    rejected = BatchTable(spark, rejected_path, QUARANTINED_FRAME)
    writer = writer_id(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        checked = (
            fr.inspect_frames(spread(batch))
            .select("frame_id", "conn_id", "received_at", "raw", "admitted", "reason", "trades")
            .dropDuplicates(["frame_id"])
            .persist()
        )
        try:
            admitted.write_batch(
                checked.where(F.col("admitted")).select(*admitted.schema.names),
                writer,
                batch_id,
            )
            rejected.write_batch(
                checked.where(~F.col("admitted")).select("frame_id", "conn_id", "received_at", "raw", "reason"),
                writer,
                batch_id,
            )
        finally:
            checked.unpersist()

    return start(frames.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def start_per_batch(
    spark: SparkSession,
    source: DataFrame,
    job: Callable[[DataFrame], DataFrame],
    out_path: str,
    schema: StructType,
    checkpoint: str,
    key: list[str],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run the per-row ``job`` on every micro-batch of ``source`` and write
    its rows to a batch table, copies within a batch removed.  The job runs
    on the batch DataFrame, so it is spread over all cores like a batch job."""
    out = BatchTable(spark, out_path, schema)
    writer = writer_id(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        out.write_batch(job(spread(batch)).dropDuplicates(key), writer, batch_id)

    return start(source.writeStream.foreachBatch(each_batch), checkpoint, trigger)


def progress_rows(frames: DataFrame) -> DataFrame:
    """Per-row progress report of frames (admitted, with trades)."""
    checked = where_evaluated(fr.inspect_frames(frames), F.col("admitted") & (F.col("trades") > 0))
    return checked.select(
        "frame_id",
        F.col("trades").cast("int").alias("trades"),
        lead_symbol(F.col("data")).alias("lead_symbol"),
    )


def subscribed_rows(frames: DataFrame, valid: DataFrame) -> DataFrame:
    """Normalised trades of valid symbols from frames (a semi-join against
    the validated watchlist, broadcast after a size check)."""
    trades = fr.frame_trades(frames).select(
        "frame_id", "pos", "symbol", "price", "timestamp", "volume", "trading_condition"
    )
    return keep_valid_symbols(trades, valid)


def latest_rows(table: BatchTable, key: list[str]) -> DataFrame:
    """A batch table read as one row per ``key`` (rows for one key across
    batches are copies)."""
    cols = [f.name for f in table.schema.fields]
    return table.read().select(*cols).dropDuplicates(key)
