"""The keyed trade table: one row per ``(symbol, timestamp)``, last write wins.

Trades are appended, never merged in place, and every row carries its arrival
position.  Reading the table applies :func:`last_write_wins`: per key, the row
latest in arrival order supplies every value, NULL condition included, and
volumes are not added.  Because the winner depends only on arrival columns,
the result does not depend on how writes were cut into batches, replays and
retried writes change nothing, and late trades are kept however old.

The collapse is one aggregation keyed by ``(symbol, timestamp)``: it shuffles
once on the full key, so a symbol that dominates the feed still spreads over
all tasks, and the partial aggregate drops repeated rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.trade_fields import utc_date, utc_instant
from tickstream.schemas import TRADE_COLUMNS, TRADE_KEY

STORED_ORDER = ["frame_id", "pos"]
STORED_ARRIVAL = ["batch_id", "frame_id", "pos"]

#: Rows that one task writes when the table is compacted, about 100 MB of Parquet.
ROWS_PER_FILE = 4_000_000


def last_write_wins(
    df: DataFrame,
    order: Sequence[str] = STORED_ORDER,
    key: Sequence[str] = TRADE_KEY,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` wins outright.

    ``keep`` lists the value columns to return (default: the stored trade
    columns outside the key).  Exact repeated rows tie on ``order`` with equal
    values, so they collapse to one row.
    """
    key = list(key)
    order = list(order)
    if keep is None:
        keep = [c for c in TRADE_COLUMNS if c not in key]
    keep = [c for c in keep if c not in key]
    carried = order + [c for c in keep if c not in order]
    latest = F.max(F.struct(*[F.col(c) for c in carried])).alias("_w")
    out = df.groupBy(*key).agg(latest)
    return out.select(*key, *[F.col("_w")[c].alias(c) for c in keep])


def keyed_view(df: DataFrame, order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """The five stored columns of the keyed table over appended rows."""
    return last_write_wins(df, order).select(*TRADE_COLUMNS)


def table_as_of_batch(stored: DataFrame, batch_id: int) -> DataFrame:
    """The keyed table right after micro-batch ``batch_id`` was written."""
    return keyed_view(stored.where(F.col("batch_id") <= F.lit(batch_id)))


def compact(stored: DataFrame, order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """One row per key keeping the winner's arrival columns, so the result can
    be merged with later batches and compacted again to the same rows."""
    arrival = [c for c in STORED_ARRIVAL if c in stored.columns]
    keep = [c for c in TRADE_COLUMNS if c not in TRADE_KEY] + [
        c for c in arrival if c not in order
    ] + list(order)
    out = last_write_wins(stored, order, keep=keep)
    return out.select(*TRADE_COLUMNS, *[c for c in STORED_ARRIVAL if c in out.columns])


def write_by_trade_date(rows: DataFrame, out: str, most: int) -> None:
    """Write keyed rows to ``out`` partitioned by UTC trade date, range-
    partitioned by ``(date, symbol, timestamp)`` and sorted within files, so
    each file holds a contiguous key range (tight min/max statistics for range
    reads) and no single task writes a whole day.

    ``most`` is how many rows there are at most; it decides the number of tasks, of
    :data:`ROWS_PER_FILE` rows each."""
    dated = rows.withColumn("trade_date", utc_date(F.col("timestamp")))
    files = max(1, -(-most // ROWS_PER_FILE))
    ranged = dated.repartitionByRange(files, "trade_date", "symbol", "timestamp")
    ranged.sortWithinPartitions("trade_date", "symbol", "timestamp").write.partitionBy(
        "trade_date"
    ).parquet(out)


def change_log(rows: DataFrame, batch: str = "batch_id", order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """What each batch changed in the keyed table, with the values after it.

    One row per batch and key that the table lacked before the batch or whose price,
    volume or condition the batch changed.  Batches count in ascending order of
    ``batch``.  A row older than the stored one, or one with equal values (NULL
    equals NULL, NaN equals NaN), changes nothing.  Applied in order of ``batch``,
    each row overwriting its key, the log gives the table after every batch.

    Rows are collapsed per key and batch before the window, so a key that is written
    again and again costs one row per batch.
    """
    values = [c for c in TRADE_COLUMNS if c not in TRADE_KEY]
    latest = F.max(F.struct(*order, *[c for c in values if c not in order])).alias("latest")
    writes = rows.where("timestamp is not null").groupBy(*TRADE_KEY, batch).agg(latest)
    batches = Window.partitionBy(*TRADE_KEY).orderBy(batch)
    states = writes.select(
        *TRADE_KEY, batch,
        F.max("latest").over(batches.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("latest").over(batches.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    same = reduce(lambda a, b: a & b, [_same(F.col("now")[c], F.col("before")[c]) for c in values])
    changed = states.where(F.col("before").isNull() | ~same)
    return changed.select(batch, *[F.col(c) if c in TRADE_KEY else F.col("now")[c].alias(c) for c in TRADE_COLUMNS])


def latest_per_symbol(view: DataFrame) -> DataFrame:
    """Per symbol, the keyed row with the greatest timestamp.  The partial
    aggregate keeps one candidate per symbol per task, so a hot symbol costs
    no more than any other."""
    values = [c for c in TRADE_COLUMNS if c != "symbol"]
    ranked = ["timestamp"] + [c for c in values if c != "timestamp"]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_w")
    return view.groupBy("symbol").agg(best).select(
        "symbol", *[F.col("_w")[c].alias(c) for c in values]
    )


def series_range(
    view_source: DataFrame, symbols: Sequence[str], lo, hi, order: Sequence[str] = STORED_ORDER
) -> DataFrame:
    """Keyed rows of the listed symbols (exact text) with ``lo <= timestamp < hi``,
    ordered by symbol then timestamp.  ``lo`` and ``hi`` are datetimes (naive
    ones in UTC) or epoch microseconds.  The predicate is on key columns, so it
    is applied before the collapse and reaches the Parquet scan."""
    wanted = view_source.where(
        F.col("symbol").isin(list(symbols))
        & (F.col("timestamp") >= utc_instant(lo))
        & (F.col("timestamp") < utc_instant(hi))
    )
    return keyed_view(wanted, order).orderBy("symbol", "timestamp")


def collapse_loss(stored: DataFrame) -> DataFrame:
    """Per symbol: trades received, keys kept, trades overwritten, and volume
    received versus volume kept by the keyed upsert.

    Three aggregations, each with a partial phase before its exchange: exact
    copies collapse per ``(symbol, timestamp, frame_id, pos)``, trades collapse
    per key, keys sum per symbol.  However many copies or trades pile onto one
    key or symbol, each task sends at most one partial row per group.
    """
    trades = stored.groupBy("symbol", "timestamp", "frame_id", "pos").agg(
        F.max("volume").alias("volume")
    )
    per_key = trades.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("volume").cast("double")).alias("vol_in"),
        F.max(F.struct("frame_id", "pos", "volume"))["volume"].cast("double").alias("vol_kept"),
    )
    out = per_key.groupBy("symbol").agg(
        F.sum("n").alias("trades"),
        F.count(F.lit(1)).alias("kept"),
        F.sum("vol_in").alias("volume_in"),
        F.sum("vol_kept").alias("volume_kept"),
    )
    return out.select(
        "symbol",
        F.col("trades").cast("bigint").alias("trades"),
        F.col("kept").cast("bigint").alias("kept"),
        (F.col("trades") - F.col("kept")).cast("bigint").alias("overwritten"),
        "volume_in",
        "volume_kept",
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys where two keyed tables disagree: ``only_topic``, ``only_table`` or
    ``differs`` (price, volume or condition; NULL equals NULL).  Both inputs
    are already clustered by the key, so the full outer join adds no shuffle."""
    e = expected.select(*TRADE_KEY, *[F.col(c).alias("e_" + c) for c in TRADE_COLUMNS[1:] if c != "timestamp"], F.lit(True).alias("e_here"))
    s = stored.select(*TRADE_KEY, *[F.col(c).alias("s_" + c) for c in TRADE_COLUMNS[1:] if c != "timestamp"], F.lit(True).alias("s_here"))
    j = e.join(s, on=list(TRADE_KEY), how="full_outer")
    status = (
        F.when(F.col("s_here").isNull(), F.lit("only_topic"))
        .when(F.col("e_here").isNull(), F.lit("only_table"))
        .when(
            ~(
                _same(F.col("e_price"), F.col("s_price"))
                & _same(F.col("e_volume"), F.col("s_volume"))
                & _same(F.col("e_trading_condition"), F.col("s_trading_condition"))
            ),
            F.lit("differs"),
        )
    )
    return (
        j.select(
            *TRADE_KEY,
            status.alias("status"),
            F.col("e_price").alias("topic_price"),
            F.col("s_price").alias("table_price"),
        )
        .where(F.col("status").isNotNull())
    )
