"""Topic-side jobs: decode records, quarantine undecodable ones, inspect the
topic and measure repeats and gaps, and unnest records into trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.functions import avro
from tickstream.functions.trade_fields import TIME_OUT_OF_RANGE, has_timestamp, normalized_trade_columns, utc_date
from tickstream.operators.keyed import last_write_wins
from tickstream.operators.sizing import broadcast_if_small
from tickstream.schemas import TRADE_COLUMNS

POSITION = ["topic", "partition", "offset"]
RECORD_ORDER = ["record_ts", "partition", "offset", "pos"]

FAIL = "fail"
QUARANTINE = "quarantine"


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per topic position; archived copies of a record are equal."""
    return records.dropDuplicates(POSITION)


def decode_records(records: DataFrame, mode: str = FAIL) -> DataFrame:
    """Records with their decoded envelope.

    Adds ``decodable``, ``reason`` (``'null_value'`` or ``'malformed'``) and
    the nested ``data`` and ``type``.  In ``'fail'`` mode the first
    undecodable value fails the job; ``'quarantine'`` keeps it with its reason.
    """
    if mode not in (FAIL, QUARANTINE):
        raise ValueError(f"mode must be {FAIL!r} or {QUARANTINE!r}, not {mode!r}")
    dec = records.withColumn("_dec", avro.decode_envelope(F.col("value")))
    status = F.col("_dec")["status"]
    if mode == FAIL:
        # As a filter: a column that nothing reads would be pruned, check and all.
        message = F.concat(
            F.lit("undecodable topic record at partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            status,
        )
        dec = dec.where(F.when(status == avro.OK, True).otherwise(F.raise_error(message).cast("boolean")))
    return dec.select(
        *records.columns,
        (status == avro.OK).alias("decodable"),
        F.when(status != avro.OK, status).alias("reason"),
        F.col("_dec")["data"].alias("data"),
        F.col("_dec")["type"].alias("type"),
    )


def decode_envelopes(records: DataFrame, mode: str = QUARANTINE) -> DataFrame:
    """One row per topic position: ``decodable`` and the envelope fields."""
    dec = decode_records(distinct_records(records), mode)
    return dec.select(*POSITION, "decodable", "data", "type")


def inspect_records(records: DataFrame) -> DataFrame:
    """Each record's key with its decoded, still nested envelope, plus a JSON
    ``preview`` of key and envelope for reading."""
    dec = decode_records(distinct_records(records), QUARANTINE)
    preview = F.when(
        F.col("decodable"),
        F.to_json(
            F.struct(
                F.hex(F.col("key")).alias("key"),
                F.struct("data", "type").alias("envelope"),
            ),
            {"ignoreNullFields": "false"},
        ),
    )
    return dec.select(*POSITION, "key", "decodable", "data", "type", preview.alias("preview"))


def envelope_preview(records: DataFrame) -> DataFrame:
    """Decoded records as JSON text ``{"data": [...], "type": ...}``; NULL
    when the value is missing or undecodable.  Per row, so it streams."""
    dec = decode_records(records, QUARANTINE)
    preview = F.when(
        F.col("decodable"), F.to_json(F.struct("data", "type"), {"ignoreNullFields": "false"})
    )
    return dec.select(*POSITION, preview.alias("preview"))


def set_aside(decoded: DataFrame) -> DataFrame:
    """Decoded records that the trade table cannot take whole: undecodable ones,
    and those with a trade whose time no timestamp can hold
    (``'time_out_of_range'``).  Key and value are kept, so they can be read again."""
    untimed = F.exists("data", lambda trade: ~has_timestamp(trade["t"]))
    reason = F.coalesce(F.col("reason"), F.when(untimed, F.lit(TIME_OUT_OF_RANGE)))
    kept = decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return kept.select(*POSITION, "timestamp", "reason", "key", "value")


def undecodable(records: DataFrame) -> DataFrame:
    """Records whose value is NULL or not exactly one envelope datum."""
    dec = decode_records(records, QUARANTINE).where(~F.col("decodable"))
    return dec.select(*POSITION, "timestamp", "reason")


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Values carrying trades that sit at two or more topic positions.

    Values are grouped by their SHA-256 digest, so only digests and positions are
    shuffled; a much-repeated value is one partial count per task.  The value
    itself is then read at the group's first position.
    """
    dec = decode_records(records.select(*POSITION, "timestamp", "value"), QUARANTINE)
    carrying = dec.where(F.col("decodable") & (F.size("data") > 0)).select(
        *POSITION, "timestamp", F.sha2(F.col("value"), 256).alias("digest")
    )
    groups = (
        carrying.dropDuplicates(POSITION)
        .groupBy("digest")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"),
        )
        .where(F.col("copies") >= 2)
        .select("copies", *[F.col("first")[c].alias(c) for c in POSITION])
    )
    found = records.select(*POSITION, "value").join(broadcast_if_small(groups, 1_000_000), POSITION)
    return found.dropDuplicates(POSITION).select(
        "value", "copies", F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset")
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range present, records, offsets missing."""
    pos = records.select(*POSITION)
    out = pos.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
    )
    return out.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        F.col("records").cast("bigint").alias("records"),
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).cast("bigint").alias("missing"),
    )


def unnest_records(decoded: DataFrame) -> DataFrame:
    """One row per trade of each decodable record: position, 0-based ``pos``
    in ``data`` and the trade struct.  Empty lists give no rows."""
    ok = decoded.where(F.col("decodable"))
    return ok.select(
        *POSITION,
        F.col("timestamp").alias("record_ts"),
        F.posexplode("data").alias("pos", "trade"),
    ).withColumn("pos", F.col("pos").cast("int"))


def unnest_trades(records: DataFrame) -> DataFrame:
    """Flat wire trades ``(topic, partition, offset, pos, c, s, p, t, v)``."""
    rows = unnest_records(decode_records(distinct_records(records), QUARANTINE))
    return rows.select(*POSITION, "pos", "trade.*")


def record_trades(records: DataFrame, mode: str = QUARANTINE) -> DataFrame:
    """Normalised trades with arrival columns ``record_ts, partition, offset,
    pos``, not collapsed.  Copies of a record give equal rows."""
    rows = unnest_records(decode_records(records, mode))
    return rows.select(*POSITION, "pos", "record_ts", *normalized_trade_columns("trade"))


def normalize_trades(records: DataFrame) -> DataFrame:
    """The uncollapsed log of normalised trades, one row per distinct
    ``(topic, partition, offset, pos)``."""
    return record_trades(distinct_records(records), QUARANTINE)


def topic_to_table(records: DataFrame, mode: str = QUARANTINE) -> DataFrame:
    """Topic records to the keyed trade table in one batch: the trade latest
    in ``(record_ts, partition, offset, pos)`` wins each key."""
    return decoded_to_table(decode_records(records, mode))


def decoded_to_table(decoded: DataFrame) -> DataFrame:
    """The keyed trade table of already decoded records."""
    rows = unnest_records(decoded).select(
        *POSITION, "pos", "record_ts", *normalized_trade_columns("trade")
    )
    return last_write_wins(rows.where(F.col("timestamp").isNotNull()), RECORD_ORDER).select(*TRADE_COLUMNS)


# Delay thresholds of the lateness report, in seconds: a minute, an hour, a day.
LATENESS_THRESHOLDS = {"late_1m": 60, "late_1h": 3600, "late_1d": 86400}


def trade_lateness(trades: DataFrame) -> DataFrame:
    """How late trades reach the topic, per symbol and UTC trade date.

    ``trades`` are normalised trades with ``record_ts`` (see
    :func:`record_trades`).  Delay is record time minus trade time, in
    seconds.  Trades whose time no timestamp can hold count under a NULL date,
    without a delay.  Per group: trades, how many arrived more than a minute, an hour
    and a day late, and the largest delay.  Partial aggregation keeps a hot
    symbol to one row per task before the shuffle.
    """
    delay = (
        F.unix_micros(F.col("record_ts")) - F.unix_micros(F.col("timestamp"))
    ).cast("double") / 1e6
    staged = trades.select(
        "symbol", utc_date(F.col("timestamp")).alias("trade_date"), delay.alias("delay_s")
    )
    counts = [
        F.count_if(F.col("delay_s") > F.lit(float(s))).alias(name)
        for name, s in LATENESS_THRESHOLDS.items()
    ]
    return staged.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("trades"), *counts, F.max("delay_s").alias("max_delay_s")
    )


#: Landed and archived records that one task of the lag report compares.
POSITIONS_PER_TASK = 500_000


def ingest_lag(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Per topic partition and micro-batch: the records landed, the latest landing
    time, and the shortest, mean and longest lag of a record, in seconds.

    A record that several batches landed counts in each; landed records that
    ``records`` lacks are left out.  Both inputs are shuffled once, by position.

    A log of positions takes up to a hundred times its compressed size in memory.  So
    the number of tasks follows from the number of rows, and nothing is broadcast.
    """
    tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-(records.count() + landed.count()) // POSITIONS_PER_TASK))
    times = distinct_records(records.select(*POSITION, "timestamp").repartition(tasks, *POSITION))
    both = landed.repartition(tasks, *POSITION).hint("merge").join(times, POSITION).dropDuplicates([*POSITION, "batch_id"])
    lag = F.unix_micros("landed_at") - F.unix_micros("timestamp")
    return (
        both.select("topic", "partition", "batch_id", "landed_at", lag.alias("lag"))
        .groupBy("topic", "partition", "batch_id")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("records"),
            *[(f("lag") / 1e6).alias(name) for f, name in ((F.min, "shortest_lag"), (F.avg, "mean_lag"), (F.max, "longest_lag"))],
        )
    )
