"""Quotes for the dashboard's watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions.trade_fields import utc_date
from tickstream.operators.symbols import keep_valid_symbols, validate_watchlist


def symbol_quotes(trades: DataFrame) -> DataFrame:
    """Per symbol its last trade, that UTC day's volume and the last price of an
    earlier day, from keyed trades.

    Trades are summed by symbol and day first, so that a busy symbol is a few rows
    when its days meet.
    """
    daily = trades.groupBy("symbol", utc_date(F.col("timestamp")).alias("day")).agg(
        F.max(F.struct("timestamp", "price")).alias("last"), F.sum(F.col("volume").cast("double")).alias("volume")
    )
    before = F.lag("last.price").over(Window.partitionBy("symbol").orderBy("day"))
    newest = daily.withColumn("before", before).groupBy("symbol").agg(F.max(F.struct("day", "last", "before", "volume")).alias("d"))
    return newest.select(
        "symbol",
        F.col("d.last.timestamp").alias("last_time"),
        F.col("d.last.price").alias("last_price"),
        F.col("d.before").alias("previous_close"),
        F.col("d.volume").alias("day_volume"),
    )


def watchlist_board(watchlist: DataFrame, lookups: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per list and symbol: whether it is valid, and its quotes, if any."""
    listed = watchlist.select("list_name", "symbol").distinct()
    valid = validate_watchlist(watchlist, lookups).select("symbol", "valid")
    quotes = symbol_quotes(keep_valid_symbols(trades, listed.select("symbol").distinct()))
    board = listed.join(valid, "symbol", "left").join(quotes, "symbol", "left")
    return board.select("list_name", "symbol", "valid", *quotes.columns[1:])
