"""One-minute bars kept up to date by the topic ingest.

After each micro-batch is in the keyed trade table, the minutes that it touched are
computed anew from that table and written to the bars table.  Late trades and
overwritten ones thus correct their bars, and only the hours that a batch touches
are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampType

from tickstream.operators import wire
from tickstream.operators.bars import minute_bars, utc_minute
from tickstream.operators.sizing import broadcast_if_small
from tickstream.streaming.batch_table import BatchTable, writer_id
from tickstream.streaming.ingest import start_ingest
from tickstream.streaming.keyed_table import KeyedTradeTable, touched_hours

BAR = StructType(
    [
        StructField("symbol", StringType(), True),
        StructField("minute", TimestampType(), True),
        *[StructField(c, FloatType(), True) for c in ("open", "high", "low", "close")],
        StructField("volume", DoubleType(), True),
        StructField("trades", LongType(), True),
        StructField("vwap", DoubleType(), True),
    ]
)


class BarTable(BatchTable):
    """Bars as written after each micro-batch of one query.  Of a minute that several
    batches touched, the latest bar counts."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, BAR)

    def view(self) -> DataFrame:
        """One row per symbol and minute."""
        values = [c for c in BAR.names if c not in ("symbol", "minute")]
        latest = self.read().groupBy("symbol", "minute").agg(F.max(F.struct("epoch", *values)).alias("latest"))
        return latest.select("symbol", "minute", *[F.col("latest")[c].alias(c) for c in values])


def bars_of_batch(trades: KeyedTradeTable, writer: str, batch_id: int) -> DataFrame:
    """The bars of all minutes in which a batch of ``trades`` has any row."""
    minute = utc_minute(F.col("timestamp"))
    batch = trades.read().where((F.col("writer") == writer) & (F.col("epoch") == batch_id))
    touched = batch.select("symbol", minute.alias("minute")).distinct()
    rows = trades.rows(touched_hours(batch)).withColumn("minute", minute)
    rows = rows.join(broadcast_if_small(touched, 1_000_000), ["symbol", "minute"], "left_semi")
    return minute_bars(trades.collapse(rows))


def start_minute_bars(
    spark: SparkSession,
    records: DataFrame,
    table_path: str,
    bars_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    **ingest,
) -> StreamingQuery:
    """Ingest a stream of topic records into the keyed trade table and keep the bars
    of its trades.  The bars are written before a batch is committed, so a restart
    with the same checkpoint neither loses nor doubles any; a bars table belongs to
    one checkpoint.  Other arguments are those of
    :func:`tickstream.streaming.ingest.start_ingest`."""
    trades, bars, writer = KeyedTradeTable(spark, table_path), BarTable(spark, bars_path), writer_id(checkpoint)

    def update(batch_id: int) -> None:
        bars.write_batch(bars_of_batch(trades, writer, batch_id), writer, batch_id)

    ingest = {"mode": wire.QUARANTINE} | ingest
    return start_ingest(spark, records, table_path, checkpoint, trigger=trigger, on_batch=update, **ingest)
