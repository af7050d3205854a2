"""Jobs over the trade topic (an archive of its records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream import sources
from tickstream.functions.trade_fields import normalized_trade_columns
from tickstream.operators import keyed
from tickstream.operators import wire
from tickstream.operators.sizing import spread
from tickstream.streaming.keyed_table import KeyedTradeTable
from tickstream.workspace import new_run_dir


def _records(spark: SparkSession, base: str) -> DataFrame:
    return spread(sources.read_topic_records(spark, sources.table_path(base, "topic_records")))


def decode_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every record's payload decoded into the nested envelope."""
    return wire.decode_envelopes(_records(spark, base), wire.QUARANTINE)


def inspect_topic_records(spark: SparkSession, base: str) -> DataFrame:
    """Each record's key with its decoded envelope, from the earliest offset.
    The table written for inspection also shows both as JSON text."""
    out = new_run_dir(spark, "topic_inspection")
    wire.inspect_records(_records(spark, base)).write.parquet(out)
    return spark.read.parquet(out).drop("preview")


def undecodable_records(spark: SparkSession, base: str) -> DataFrame:
    """Records whose payload is missing or cannot be decoded, written to
    their own table and read back."""
    out = new_run_dir(spark, "undecodable_records")
    bad = wire.undecodable(wire.distinct_records(_records(spark, base)))
    bad.write.parquet(out)
    return spark.read.parquet(out)


def duplicate_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Trade payloads published at more than one topic position."""
    return wire.duplicate_payloads(_records(spark, base))


def unnest_trades(spark: SparkSession, base: str) -> DataFrame:
    """One flat row per trade with record position and place in frame."""
    return wire.unnest_trades(_records(spark, base))


def normalize_trades(spark: SparkSession, base: str) -> DataFrame:
    """The uncollapsed log of normalised trades with arrival columns."""
    cols = ["topic", "partition", "offset", "pos", "record_ts", "symbol", "price", "timestamp",
            "volume", "trading_condition"]
    return wire.normalize_trades(_records(spark, base)).select(*cols)


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Offset range, record count and missing offsets per topic partition."""
    return wire.offset_gaps(_records(spark, base))


def batch_ingest_topic_archive(spark: SparkSession, base: str) -> DataFrame:
    """Backfill the keyed trade table from the whole archive in one batch run.

    Records that the table cannot take whole are set aside in a quarantine table.
    The keyed table keeps arrival columns, so a stream can go on writing to it."""
    run = new_run_dir(spark, "batch_ingest")
    return backfill(_records(spark, base), f"{run}/decoded", f"{run}/quarantine", f"{run}/table").view()


def backfill(records: DataFrame, staging: str, quarantine: str, table: str) -> KeyedTradeTable:
    """Write all records to the keyed table at ``table`` as one batch.  They are
    decoded once, to ``staging``."""
    spark = records.sparkSession
    wire.decode_records(records, wire.QUARANTINE).write.parquet(staging)
    decoded = spark.read.parquet(staging)
    wire.set_aside(decoded).write.parquet(quarantine)
    keyed_table = KeyedTradeTable(spark, table)
    keyed_table.write_batch(keyed_table.collapse(arrived_trades(decoded)), "backfill", 0)
    return keyed_table


def arrived_trades(decoded: DataFrame) -> DataFrame:
    """The normalised trades of decoded records with their place in arrival order."""
    return wire.unnest_records(decoded).select("partition", "offset", "pos", "record_ts", *normalized_trade_columns("trade"))


def readmit(table: KeyedTradeTable, quarantine: DataFrame, repairs: DataFrame, staging: str, remaining: str, repair: int = 0) -> None:
    """Merge quarantined records whose repaired value can be decoded into
    ``table``, and write the quarantine without them to ``remaining``.

    Their trades take the records' original place in arrival order, so later
    trades stay.  ``repair`` numbers the repair run; the same one again overwrites
    its own batch and changes nothing.
    """
    aside = wire.distinct_records(quarantine)
    values = wire.distinct_records(repairs).select(*wire.POSITION, "value")
    undecoded = aside.where(F.col("reason") != wire.TIME_OUT_OF_RANGE).drop("value", "reason")
    wire.decode_records(undecoded.join(values, wire.POSITION), wire.QUARANTINE).write.parquet(staging)
    repaired = quarantine.sparkSession.read.parquet(staging).where("decodable")
    table.write_batch(table.collapse(arrived_trades(repaired)), "readmitted", repair)
    still = aside.join(repaired.select(*wire.POSITION), wire.POSITION, "left_anti")
    still.unionByName(wire.set_aside(repaired)).write.parquet(remaining)


def quarantine_reingest(spark: SparkSession, base: str) -> DataFrame:
    """The keyed table of the topic archive after the records set aside were
    repaired and admitted again."""
    run = new_run_dir(spark, "reingest")
    table = backfill(_records(spark, base), f"{run}/decoded", f"{run}/quarantine", f"{run}/table")
    repairs = sources.read_repaired_records(spark, sources.table_path(base, "repaired_records"))
    readmit(table, spark.read.parquet(f"{run}/quarantine"), repairs, f"{run}/repaired", f"{run}/remaining")
    return table.view()


def ingest_lag_report(spark: SparkSession, base: str) -> DataFrame:
    """How far record times trail landing times, per partition and micro-batch."""
    records = sources.read_topic_records(spark, sources.table_path(base, "topic_records"))
    return wire.ingest_lag(records, sources.read_landed_records(spark, sources.table_path(base, "landed_records")))


def topic_table_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Keys where the topic and the stored table disagree."""
    expected = wire.topic_to_table(_records(spark, base), wire.QUARANTINE)
    stored = keyed.keyed_view(
        sources.read_stored_trades(spark, sources.table_path(base, "stored_trades"))
    )
    return keyed.reconcile(expected, stored)


def trade_lateness(spark: SparkSession, base: str) -> DataFrame:
    """How late trades reach the topic, per symbol and trade date, to choose
    a watermark or size a replay window."""
    return wire.trade_lateness(wire.normalize_trades(_records(spark, base)))
