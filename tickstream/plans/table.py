"""Jobs over the appended trade table (one write per micro-batch)."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickstream import sources
from tickstream.functions.trade_fields import utc_instant
from tickstream.operators import board, keyed, outliers
from tickstream.operators import trades as tr
from tickstream.operators.symbols import keep_valid_symbols
from tickstream.plans.watchlist import valid_symbols
from tickstream.streaming.batch_table import BatchTable
from tickstream.streaming.keyed_table import create_keyed_view
from tickstream.schemas import APPENDED_TRADE, STORED_TRADE, TRADE_COLUMNS
from tickstream.streaming.keyed_store import KeyedStore, sync_changes
from tickstream.workspace import new_run_dir

# A row of the change log: a trade and the micro-batch that changed it.
CHANGE = StructType([*STORED_TRADE.fields, StructField("batch_id", LongType(), True)])

# Catalog namespace of the keyed table's view.
NAMESPACE = "trading"

# Default window of the dashboard range read: two whole UTC days (naive
# datetimes here are UTC).
SERIES_FROM = dt.datetime(2026, 3, 3, 0, 0)
SERIES_TO = dt.datetime(2026, 3, 5, 0, 0)


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return sources.read_stored_trades(spark, sources.table_path(base, "stored_trades"))


def middle_batch(stored: DataFrame) -> int:
    """The batch id halfway between the first and the last one written."""
    row = stored.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0
    return (int(row["lo"]) + int(row["hi"])) // 2


def last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    """The appended table read as the keyed table it stands for."""
    return keyed.keyed_view(_stored(spark, base))


def price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Trades of the keyed table priced far off those around them, for charts and
    bars to leave out."""
    return outliers.price_outliers(last_write_wins(spark, base))


def table_as_of_batch(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    """The keyed table right after micro-batch ``batch_id`` (default: the
    middle batch) was written."""
    stored = _stored(spark, base)
    n = middle_batch(stored) if batch_id is None else batch_id
    return keyed.table_as_of_batch(stored, n)


def compact_to(stored: DataFrame, out: str) -> None:
    """Write ``stored`` compacted to one row per key at ``out``, by trade date
    (see :func:`tickstream.operators.keyed.write_by_trade_date`).  The appended rows
    are counted from the files' metadata."""
    keyed.write_by_trade_date(keyed.compact(stored), out, stored.count())


def compact_trade_table(spark: SparkSession, base: str) -> DataFrame:
    """The appended table rewritten as one row per key to a new location,
    keeping each winner's arrival columns; the source is not touched."""
    out = new_run_dir(spark, "compacted_trades")
    compact_to(_stored(spark, base), out)
    return spark.read.parquet(out).drop("trade_date")


def merge_batch_into_table(spark: SparkSession, base: str, batch_id: int | None = None) -> DataFrame:
    """Upsert micro-batch ``batch_id`` (default: the middle batch) into the
    keyed table as it stood before it.

    The table before the batch is compacted into the table's base partition;
    the batch, collapsed on the key with its arrival columns, is then merged
    in place as one more partition (merging it again overwrites that same
    partition, so nothing changes), and the table is read through the keyed
    view."""
    stored = _stored(spark, base)
    n = middle_batch(stored) if batch_id is None else batch_id
    run = new_run_dir(spark, "merge_batch")
    table = BatchTable(spark, f"{run}/table", APPENDED_TRADE)
    before = keyed.compact(stored.where(F.col("batch_id") < n))
    table.write_batch(before, "base", n - 1)
    incoming = keyed.compact(stored.where(F.col("batch_id") == n))
    table.write_batch(incoming, "batches", n)
    return keyed.keyed_view(table.read())


def retrying_batch_write(spark: SparkSession, base: str) -> DataFrame:
    """Write the last micro-batch of the appended table to a keyed table with
    up to three attempts, five seconds apart; returns the rows written."""
    stored = _stored(spark, base)
    last = stored.agg(F.max("batch_id")).first()[0]
    run = new_run_dir(spark, "retrying_write")
    table = BatchTable(spark, f"{run}/table", APPENDED_TRADE)
    batch = keyed.compact(stored.where(F.col("batch_id") == F.lit(last)))
    table.write_batch(batch, "writer", int(last if last is not None else 0), attempts=3, delay_s=5.0)
    return table.read().drop("writer", "epoch")


def keyed_store_sync(
    spark: SparkSession, base: str, format: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """What each micro-batch changed in the keyed table, sent batch by batch to a
    store that keeps one row per key (by default files in a new folder).  Returns the
    rows sent, with their batch."""
    run = new_run_dir(spark, "store_sync")
    # Each batch goes to a few files, however many tasks find the changes.
    changes = keyed.change_log(_stored(spark, base)).hint("rebalance", "batch_id")
    changes.write.partitionBy("batch_id").parquet(f"{run}/log")
    log = spark.read.schema(CHANGE).parquet(f"{run}/log")
    sync_changes(log, KeyedStore(spark, format, options or {"path": f"{run}/store"}))
    return log.select("batch_id", *TRADE_COLUMNS)


def series_range(
    spark: SparkSession,
    base: str,
    symbols: list[str] | None = None,
    lo: dt.datetime = SERIES_FROM,
    hi: dt.datetime = SERIES_TO,
) -> DataFrame:
    """Chosen symbols' keyed trades in ``[lo, hi)``, by symbol then time.

    By default the symbols are the valid watchlist symbols, i.e. what a
    dashboard of followed symbols would show."""
    stored = _stored(spark, base)
    if symbols is None:
        rows = stored.where((F.col("timestamp") >= utc_instant(lo)) & (F.col("timestamp") < utc_instant(hi)))
        rows = keep_valid_symbols(rows, valid_symbols(spark, base))
        return keyed.keyed_view(rows).orderBy("symbol", "timestamp")
    return keyed.series_range(stored, symbols, lo, hi)


def latest_trade_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The last keyed trade of each symbol by trade time."""
    return keyed.latest_per_symbol(keyed.keyed_view(_stored(spark, base)))


def collapse_loss_report(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol, the trades and volume the keyed upsert discards."""
    return keyed.collapse_loss(_stored(spark, base))


def watchlist_board(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's watchlists with quotes, read from the keyed trade table by
    its catalog name."""
    name = f"{NAMESPACE}.stored_trades_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {NAMESPACE}")
    spark.catalog.createTable(f"{name}_rows", sources.table_path(base, "stored_trades"), "parquet", APPENDED_TRADE)
    create_keyed_view(spark, name, f"{name}_rows", keyed.STORED_ORDER)
    watchlist = sources.read_watchlist(spark, sources.table_path(base, "watchlist"))
    lookups = sources.read_symbol_lookups(spark, sources.table_path(base, "symbol_lookups"))
    return board.watchlist_board(watchlist, lookups, spark.table(name))


def subscribed_trades(spark: SparkSession, base: str) -> DataFrame:
    """Stored trades of valid watchlist symbols, not collapsed."""
    return tr.subscribed_trades(_stored(spark, base), valid_symbols(spark, base))
