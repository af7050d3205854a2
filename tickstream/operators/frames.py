"""Feed-frame jobs: parse, admit, check, quarantine and report on landed
JSON frames, and turn admitted frames into trades.

Every check runs per row inside one narrow stage (see
:mod:`tickstream.functions.json_frames`).  Landed copies of a frame share its
``frame_id`` and text, so each job checks rows first and removes copies after,
on its own small output columns, rather than shuffling raw text to
de-duplicate it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.functions import json_frames as jf
from tickstream.functions.trade_fields import (
    TIME_OUT_OF_RANGE,
    has_timestamp,
    lead_symbol,
    normalized_trade_columns,
    utc_hour,
)
from tickstream.operators.sizing import broadcast_if_small, where_evaluated

FRAME_ORDER = ["received_at", "frame_id", "pos"]


def inspect_frames(frames: DataFrame) -> DataFrame:
    """Frames with their admission outcome.

    Adds ``parsed`` (one JSON object), ``reason`` (first failing check, NULL
    if admitted), ``admitted``, typed ``data`` and ``type``, and ``trades``
    (length of data for admitted frames).  Keeps the frame's own columns.
    """
    # JSON allows a repeated key; its last value counts.
    frames.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    env = jf.envelope_variant(F.col("raw"))
    staged = frames.withColumn("_env", env).withColumn(
        "_items", jf.trade_variants(F.col("_env")["data"])
    )
    reason = jf.rejection_reason(F.col("_env"), F.col("_items"))
    return staged.select(
        *frames.columns,
        F.col("_env").isNotNull().alias("parsed"),
        reason.alias("reason"),
        reason.isNull().alias("admitted"),
        F.when(F.col("_env").isNotNull(), jf.typed_trades(F.col("_items"))).alias("data"),
        F.when(F.col("_env").isNotNull(), jf.string_type(F.col("_env"))).alias("type"),
        F.when(reason.isNull(), F.size(F.col("_items"))).alias("trades"),
        F.col("_items"),
    )


def parse_frames(frames: DataFrame) -> DataFrame:
    """One row per frame: ``parsed``, the typed envelope ``data`` and ``type``.

    Fields that are absent or of another JSON type are NULL; ``data`` is NULL
    unless it is an array of objects."""
    out = inspect_frames(frames).select("frame_id", "parsed", "data", "type")
    return out.dropDuplicates(["frame_id"])


def admit_frames(frames: DataFrame) -> DataFrame:
    """One row per frame: ``admitted``, the rejection ``reason`` and ``trades``."""
    out = inspect_frames(frames).select(
        "frame_id", "admitted", "reason", F.col("trades").cast("int").alias("trades")
    )
    return out.dropDuplicates(["frame_id"])


def conform_frames(frames: DataFrame) -> DataFrame:
    """Every wire-schema violation of every trade, for frames that are JSON
    objects whose ``data`` is an array: ``(frame_id, pos, field, issue)``."""
    # Outer generators with filters on their output: the optimizer would
    # otherwise infer a non-empty filter on each generator's input and push
    # it, JSON checks included, below the projection that computes them.
    checked = inspect_frames(frames)
    per_trade = checked.select(
        "frame_id", F.posexplode_outer("_items").alias("pos", "x")
    ).where(F.col("pos").isNotNull())
    issues = per_trade.select(
        "frame_id",
        F.col("pos").cast("int").alias("pos"),
        F.explode_outer(jf.trade_issues(F.col("x"))).alias("i"),
    ).where(F.col("i").isNotNull())
    out = issues.select("frame_id", "pos", F.col("i")["field"].alias("field"), F.col("i")["issue"].alias("issue"))
    return out.dropDuplicates(["frame_id", "pos", "field"])


def quarantine(frames: DataFrame) -> DataFrame:
    """Rejected frames, text unchanged, with the reason."""
    return quarantined(inspect_frames(frames))


def quarantined(checked: DataFrame) -> DataFrame:
    """Rejected frames of already inspected frames (see :func:`inspect_frames`)."""
    out = where_evaluated(checked, ~F.col("admitted"))
    out = out.select("frame_id", "conn_id", "received_at", "raw", "reason")
    return out.dropDuplicates(["frame_id"])


def untimed(data: Column) -> Column:
    """Whether the list has a trade whose time no timestamp can hold."""
    return F.coalesce(F.exists(data, lambda trade: ~has_timestamp(trade["t"])), F.lit(False))


def set_aside(checked: DataFrame) -> DataFrame:
    """Frames that the trade table cannot take whole, of those that
    :func:`inspect_for_table` checked: rejected ones, and admitted ones with a trade
    whose time no timestamp can hold (``'time_out_of_range'``)."""
    late = F.when(F.col("admitted") & untimed(F.col("data")), F.lit(TIME_OUT_OF_RANGE))
    out = where_evaluated(checked.withColumn("reason", F.coalesce("reason", late)), F.col("reason").isNotNull())
    return out.select("frame_id", "conn_id", "received_at", "raw", "reason").dropDuplicates(["frame_id"])


def inspect_for_table(frames: DataFrame) -> DataFrame:
    """The inspection columns the keyed table and the quarantine need, with
    the text kept only for frames that may be set aside: small enough to persist
    once and feed both outputs."""
    checked = inspect_frames(frames)
    return checked.select(
        "frame_id",
        "conn_id",
        "received_at",
        "admitted",
        "reason",
        "data",
        "type",
        F.when(~F.col("admitted") | untimed(F.col("data")), F.col("raw")).alias("raw"),
    )


def rejection_summary(frames: DataFrame) -> DataFrame:
    """Rejected frames per UTC hour of landing and reason."""
    rej = where_evaluated(inspect_frames(frames), ~F.col("admitted"))
    hour = utc_hour(F.col("received_at")).alias("hour")
    return (
        rej.select(hour, "reason", "frame_id")
        .groupBy("hour", "reason")
        .agg(F.count_distinct("frame_id").alias("frames"))
    )


def frame_progress(frames: DataFrame) -> DataFrame:
    """Admitted frames with trades: how many, and the first trade's symbol."""
    out = where_evaluated(inspect_frames(frames), F.col("admitted") & (F.col("trades") > 0))
    out = out.select(
        "frame_id",
        F.col("trades").cast("int").alias("trades"),
        lead_symbol(F.col("data")).alias("lead_symbol"),
    )
    return out.dropDuplicates(["frame_id"])


def repeated_frames(frames: DataFrame) -> DataFrame:
    """Admitted trade frames whose exact text landed under two or more ids.

    Texts are grouped by their SHA-256 digest, so only digests and ids are
    shuffled; a much-repeated text is one partial row per task and id.  The text
    itself is then read from the group's first frame.
    """
    admitted = where_evaluated(inspect_frames(frames), F.col("admitted") & (F.col("trades") > 0)).select(
        "frame_id", "received_at", F.sha2(F.col("raw"), 256).alias("digest")
    )
    per_frame = admitted.groupBy("digest", "frame_id").agg(F.min("received_at").alias("received_at"))
    groups = (
        per_frame.groupBy("digest")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.min(F.struct("received_at", "frame_id"))["frame_id"].alias("frame_id"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("copies") >= 2)
        .drop("digest")
    )
    found = frames.select("frame_id", "raw").join(broadcast_if_small(groups, 1_000_000), "frame_id")
    return found.dropDuplicates(["frame_id"]).select(
        "raw", "copies", F.col("frame_id").alias("first_frame_id"), "last_received_at"
    )


def frame_trades(frames: DataFrame) -> DataFrame:
    """One normalised row per trade of every admitted frame (not collapsed).

    Columns: ``frame_id, conn_id, received_at, pos`` and the stored trade
    columns.  Copies of a frame give equal rows.
    """
    return checked_trades(inspect_frames(frames))


def checked_trades(checked: DataFrame) -> DataFrame:
    """Normalised trades of already inspected frames (see :func:`frame_trades`)."""
    # Outer form, filtered on its output: see conform_frames.
    per_trade = checked.select(
        "frame_id",
        "conn_id",
        "received_at",
        F.posexplode_outer(F.when(F.col("admitted"), F.col("data"))).alias("pos", "trade"),
    ).where(F.col("pos").isNotNull())
    return per_trade.select(
        "frame_id",
        "conn_id",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        *normalized_trade_columns("trade"),
    )


def admitted_envelopes(frames: DataFrame) -> DataFrame:
    """Admitted frames with the envelope ``struct(data, type)`` to publish."""
    adm = where_evaluated(inspect_frames(frames), F.col("admitted"))
    return adm.select(
        "frame_id", "conn_id", "received_at", "raw", F.struct("data", "type").alias("envelope")
    )


def connection_gaps(frames: DataFrame) -> DataFrame:
    """Each connection's life, its frames, and how long no connection was live
    before it opened (NULL for the first).

    The latest landing before a connection opened is a running maximum: over
    whole hours first, which are few, then within the hour.
    """
    lives = (
        frames.groupBy("conn_id")
        .agg(F.min("received_at").alias("opened_at"), F.max("received_at").alias("last_at"), F.count_distinct("frame_id").alias("frames"))
        .withColumn("opened", F.unix_micros("opened_at"))
        .withColumn("hour", F.floor(F.col("opened") / 3_600_000_000))
    )
    hours = lives.groupBy("hour").agg(F.max("last_at").alias("last"))
    earlier_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("last").over(earlier_hours).alias("before"))
    same_hour = Window.partitionBy("hour").orderBy("opened").rangeBetween(Window.unboundedPreceding, -1)
    seen = F.unix_micros(F.greatest("before", F.max("last_at").over(same_hour)))
    gaps = lives.join(hours, "hour").withColumn("seen", seen)
    dark = F.when(F.col("seen").isNotNull(), F.greatest(F.col("opened") - F.col("seen"), F.lit(0)) / 1e6)
    return gaps.select("conn_id", "opened_at", "last_at", "frames", dark.alias("dark_seconds"))
