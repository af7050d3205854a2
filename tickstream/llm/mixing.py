"""Mixing sources to target weights.

Documents are drawn from each source without replacement, the better ones
sooner (Efraimidis and Spirakis): each gets an exponential key divided by its
quality weight, and the smallest keys are taken until the source's budget of
words is spent.  A budget above the source's own size first takes every document
whole epochs over; only the rest is drawn.

The keys are never sorted as a whole.  Word counts are summed by source and key
range; the running sums show in which range each source's budget ends, and only
that range is sorted.  The documents themselves are read, not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.llm.common import WORD, Scratch, join_summary, uniform, with_outputs

#: Key ranges per source.
RANGES = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Per ``source`` its ``source_size`` and ``target``, from ``source`` and
    ``size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes.  No target exceeds ``most`` times its source; what
    is above goes to the others by weight.  A source is at its limit when its
    limit per weight lies below the level that remains for it and all those with
    higher limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    free = lambda column: F.sum(F.when(~F.col("full"), F.col(column)).otherwise(0.0)).over(everything)
    full = lambda column: F.sum(F.when(F.col("full"), F.col(column)).otherwise(0.0)).over(everything)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("limit", most * F.col("source_size").cast("double"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("full", F.col("limit") / F.col("weight") <= level)
        .withColumn("left", F.col("budget") - full("limit"))
        .withColumn("free", free("weight"))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit"))
            .otherwise(F.col("left") * F.col("weight") / F.when(F.col("free") > 0, F.col("free")))
            .alias("target"),
        )
    )


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw_number(ident: str, text: str, seed: int = 7) -> Column:
    """A row's place in the draw before its weight counts, from 0 to 1."""
    return uniform(F.lit(seed), F.col(ident), F.col(text))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    ident: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Column | None = None,
    draw: Column | None = None,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and ``taken``
    (words of the document in the mix, repeats counted); these replace columns
    of the same name.

    ``quality`` is a positive weight for each row; null, zero, negative or not
    finite counts as 1.  A null text has no words and is never taken; a null
    source is a source.  The draw depends on ids and texts alone, so reruns
    agree; repeated rows share a key and are taken or left together.  The words
    taken from a source differ from its target by at most half a document (or
    half of one group of repeated rows).

    With ``size`` and ``draw`` (see :func:`word_count` and :func:`draw_number`) the
    rows need no text, so that it isn't moved where the weights have to be joined.
    """
    weight = (quality if quality is not None else F.lit(1.0)).cast("double")
    weight = F.when((weight > 0) & (weight < float("inf")), weight).otherwise(1.0)
    key = -F.log(draw_number(ident, text) if draw is None else draw) / weight
    wrapped = docs.select(
        F.struct("*").alias("doc"),
        F.col(source).alias("source"),
        (word_count(text) if size is None else size).alias("size"),
        key.alias("key"),
    )
    place = F.floor((1 - F.exp(-F.col("key"))) * RANGES).alias("range")
    scratch = Scratch(docs.sparkSession, "source-mix")
    sizes = scratch.write(wrapped.select("source", "size", "key", place), "sizes")

    targets = scratch.write(
        source_targets(sizes, weights, share, most)
        .withColumn(
            "epochs",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
        "targets",
    )
    plan = targets.select(F.col("source").alias("of"), "source_size", "target", "epochs", "rest")
    same = F.col("source").eqNullSafe(F.col("of"))

    # The key range in which each source's budget ends, then the last key taken.
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        join_summary(sizes.groupBy("source", "range").agg(F.sum("size").alias("words")), plan, same)
        .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(F.col("source").alias("of"), F.col("range").alias("last_range"), F.col("rest") - F.col("before"))
        .toDF("of", "last_range", "room")
    )
    ends = scratch.write(ends, "ends")
    sooner = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        join_summary(sizes, ends, same & (F.col("range") == F.col("last_range")))
        .groupBy("source", "key", "room")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(sooner), F.lit(0)))
        .where(F.col("before") + F.col("words") / 2 <= F.col("room"))
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
        .withColumnRenamed("source", "of2")
    )
    plan = scratch.write(
        plan.join(ends.select(F.col("of").alias("of1"), "last_range"), F.col("of").eqNullSafe(F.col("of1")), "left")
        .join(last, F.col("of").eqNullSafe(F.col("of2")), "left")
        .select("of", "source_size", "target", "epochs", "last_range", "last_key"),
        "plan",
    )
    drawn = (place < F.col("last_range")) | ((place == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    taken = F.col("size") * (F.col("epochs") + F.when(drawn, 1).otherwise(0))
    return with_outputs(
        join_summary(wrapped, plan, same, "left"),
        "doc",
        {
            "size": F.col("size"),
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "taken": taken.cast("long"),
        },
    )
