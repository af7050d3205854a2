"""One-minute price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utc_minute(ts: Column) -> Column:
    """``ts`` truncated to the minute, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 60) * 60)


def minute_bars(trades: DataFrame) -> DataFrame:
    """Keyed trades as one row per symbol and UTC minute that has any: prices at the
    earliest and latest time, highest and lowest price (NaN ranks highest), summed
    volume, number of trades and mean price weighted by volume (NULL without volume).
    """
    volume, price = F.col("volume").cast("double"), F.col("price").cast("double")
    bars = trades.groupBy("symbol", utc_minute(F.col("timestamp")).alias("minute")).agg(
        F.min_by("price", "timestamp").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "timestamp").alias("close"),
        F.sum(volume).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(price * volume).alias("turnover"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("turnover") / F.col("volume"))
    return bars.withColumn("vwap", vwap).drop("turnover")
