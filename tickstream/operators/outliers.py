"""Trades priced far off the trades around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators.sizing import where_evaluated


#: Trades of a symbol that are judged together, plus those of one hour at most.
BLOCK_TRADES = 20_000


def median(ordered: Column, size: Column) -> Column:
    """The middle one of the first ``size`` values of an ordered array, or the mean of
    the middle two."""
    return (F.get(ordered, F.shiftright(size - 1, 1)) + F.get(ordered, F.shiftright(size, 1))) / 2


def in_blocks(trades: DataFrame) -> DataFrame:
    """``trades`` with ``block``, which numbers runs of whole hours of a symbol."""
    hours = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("n").over(hours), F.lit(0))
    counts = trades.groupBy("symbol", "hour").agg(F.count("*").alias("n"))
    blocks = counts.select(F.col("symbol").alias("of"), F.col("hour").alias("at"), F.floor(earlier / BLOCK_TRADES).alias("block"))
    same = F.col("symbol").eqNullSafe(F.col("of")) & F.col("hour").eqNullSafe(F.col("at"))
    return trades.join(blocks, same).select("symbol", "block", "timestamp", "price")


def price_outliers(trades: DataFrame, reach: int = 10, spreads: float = 5.0, percent: float = 1.0) -> DataFrame:
    """Trades of a keyed table whose price is more than ``spreads`` times the usual
    distance, and more than ``percent``, away from the median of the trade itself
    and the ``reach`` trades before and after it.

    The usual distance is the median of the distances from that median.  Prices that
    are null, NaN or infinite are left out.

    A symbol's trades are split into blocks, so that a busy one needs no task of its
    own.  Each block borrows the last trades before it and the first ones after it;
    these lie in the ``reach`` nearest blocks.
    """
    price = F.col("price").cast("double")
    finite = ~F.isnan(price) & (F.abs(price) < float("inf"))
    hour = F.floor(F.unix_micros("timestamp") / 3_600_000_000).alias("hour")
    trades = in_blocks(trades.where(finite).select("symbol", hour, "timestamp", "price"))

    within = Window.partitionBy("symbol", "block").orderBy("timestamp")
    trade = F.struct("timestamp", "price")
    ends = (
        trades.select(
            "symbol",
            "block",
            F.when(F.lag("timestamp", reach).over(within).isNull(), trade).alias("first"),
            F.when(F.lead("timestamp", reach).over(within).isNull(), trade).alias("last"),
        )
        .where("first is not null or last is not null")
        .groupBy("symbol", "block")
        .agg(F.sort_array(F.collect_list("first")).alias("first"), F.sort_array(F.collect_list("last")).alias("last"))
    )
    blocks = Window.partitionBy("symbol").orderBy("block")
    before = F.flatten(F.collect_list("last").over(blocks.rowsBetween(-reach, -1)))
    after = F.flatten(F.collect_list("first").over(blocks.rowsBetween(1, reach)))
    borrowed = (
        ends.select("symbol", "block", before.alias("before"), after.alias("after"))
        .select("symbol", "block", F.explode(F.concat(F.slice("before", F.greatest(F.size("before") - reach + 1, F.lit(1)), reach), F.slice("after", 1, reach))).alias("trade"))
        .select("symbol", "block", "trade.timestamp", "trade.price", F.lit(False).alias("own"))
    )

    # Where the series ends, NaN stands for a missing neighbour; it sorts last.
    near = [price] + [f(price, n).over(within) for f in (F.lag, F.lead) for n in range(1, reach + 1)]
    values = [F.coalesce(p, F.lit(float("nan"))) for p in near]
    place, last = F.row_number().over(within), F.count("*").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    size = F.least(place - 1, F.lit(reach)) + 1 + F.least(last - place, F.lit(reach)).cast("int")
    judged = (
        trades.withColumn("own", F.lit(True))
        .unionByName(borrowed)
        .select("*", F.sort_array(F.array(*values)).alias("around"), size.alias("size"))
        .where("own")
        .withColumn("median", median(F.col("around"), F.col("size")))
        .withColumn("distances", F.sort_array(F.transform("around", lambda p: F.abs(p - F.col("median")))))
        .withColumn("spread", median(F.col("distances"), F.col("size")))
    )
    off = F.abs(price - F.col("median"))
    far = (off > spreads * F.col("spread")) & (100 * off > percent * F.abs("median"))
    return where_evaluated(judged, far).select("symbol", "timestamp", "price", "median", "spread")
