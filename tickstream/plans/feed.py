"""Jobs over the landed feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from tickstream import sources
from tickstream.functions.avro import OK, decode_envelope, encode_envelope
from tickstream.operators import frames as fr
from tickstream.operators import symbols as sy
from tickstream.operators.sizing import spread
from tickstream.streaming.keyed_table import KeyedTradeTable
from tickstream.workspace import new_run_dir


#: What decides which of two trades with one key landed later.
FRAME_ARRIVAL = StructType(
    [
        StructField("received_at", TimestampType(), True),
        StructField("frame_id", LongType(), True),
        StructField("pos", IntegerType(), True),
    ]
)


def _frames(spark: SparkSession, base: str) -> DataFrame:
    return spread(sources.read_frames(spark, sources.table_path(base, "feed_frames")))


def parse_frames(spark: SparkSession, base: str) -> DataFrame:
    """Each frame parsed into the nested envelope, non-JSON text flagged."""
    return fr.parse_frames(_frames(spark, base))


def admit_frames(spark: SparkSession, base: str) -> DataFrame:
    """Whether each frame is published, and why not."""
    return fr.admit_frames(_frames(spark, base))


def conform_frames(spark: SparkSession, base: str) -> DataFrame:
    """Every trade field that breaks the wire schema."""
    return fr.conform_frames(_frames(spark, base))


def frame_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected frames kept with their text and reason, written to their own
    table and read back."""
    out = new_run_dir(spark, "frame_quarantine")
    fr.quarantine(_frames(spark, base)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected frames per hour and reason, for feed health."""
    return fr.rejection_summary(_frames(spark, base))


def frame_progress(spark: SparkSession, base: str) -> DataFrame:
    """Trade count and lead symbol of each published frame with trades."""
    return fr.frame_progress(_frames(spark, base))


def repeated_frames(spark: SparkSession, base: str) -> DataFrame:
    """Trade frames delivered more than once under different ids."""
    return fr.repeated_frames(_frames(spark, base))


def feed_connections(spark: SparkSession, base: str) -> DataFrame:
    """Each socket connection's life and how long the feed was dark before it."""
    return fr.connection_gaps(sources.read_frames(spark, sources.table_path(base, "feed_frames")))


def feed_to_table_batch(spark: SparkSession, base: str) -> DataFrame:
    """Landed frames straight to the keyed trade table in one batch.  Frames
    that the table cannot take whole are quarantined and the table written; the table
    is returned."""
    run = new_run_dir(spark, "feed_to_table")
    fr.inspect_for_table(_frames(spark, base)).write.parquet(f"{run}/inspected")
    checked = spark.read.parquet(f"{run}/inspected")
    fr.set_aside(checked).write.parquet(f"{run}/quarantine")
    table = KeyedTradeTable(spark, f"{run}/table", fr.FRAME_ORDER, FRAME_ARRIVAL)
    table.write_batch(table.collapse(fr.checked_trades(checked)), "backfill", 0)
    return table.view()


def encode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Each admitted frame's envelope as a bare Avro datum."""
    adm = fr.admitted_envelopes(_frames(spark, base))
    return adm.select("frame_id", encode_envelope(F.col("envelope")).alias("value")).dropDuplicates(["frame_id"])


def avro_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Admitted frames whose envelope does not survive encode then decode."""
    adm = fr.admitted_envelopes(_frames(spark, base)).select("frame_id", "envelope")
    enc = adm.withColumn("value", encode_envelope(F.col("envelope")))
    dec = enc.withColumn("back", decode_envelope(F.col("value")))
    same = (
        (F.col("back")["status"] == F.lit(OK))
        & F.col("back")["data"].eqNullSafe(F.col("envelope")["data"])
        & F.col("back")["type"].eqNullSafe(F.col("envelope")["type"])
    )
    return dec.where(~F.coalesce(same, F.lit(False))).select("frame_id").distinct()


def unsubscribed_trade_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Symbols arriving in admitted frames that are not valid watchlist
    symbols, with their trade count and first landing time."""
    trades = fr.frame_trades(_frames(spark, base)).select("frame_id", "pos", "symbol", "received_at")
    valid = sy.valid_symbols(
        sources.read_watchlist(spark, sources.table_path(base, "watchlist")),
        sources.read_symbol_lookups(spark, sources.table_path(base, "symbol_lookups")),
    )
    foreign = sy.drop_valid_symbols(trades, valid)
    return foreign.groupBy("symbol").agg(
        F.count_distinct("frame_id", "pos").alias("trades"),
        F.min("received_at").alias("first_received"),
    )
